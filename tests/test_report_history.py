"""Each month's report against one made from only the rows that had landed by then."""

import datetime as dt
import os

import pytest

from tillroll.operators import report as RP
from tillroll.operators.validation import clean_all
from tillroll.plans.report_history import run_report_history, write_report_history
from tillroll.plans.report_job import write_report_parts
from tillroll.sources.raw import RAW_TABLES, raw_schema, read_raw
from tillroll.sources.report_json import read_documents


def figures(rows):
    return {(r.section, r.position, r.item, r.name, r.metric): pytest.approx(r.value) for r in rows}


def report_of(spark, raw, dest):
    paths = write_report_parts(raw, clean_all(raw), dest)
    reasons = spark.read.schema(RP.REASON_ROW_T).json(paths["refund_reasons"])
    names = spark.read.schema("uuid string, name string").json(paths["valid_names"])
    return RP.report_rows(read_documents(spark, paths["report"]), reasons, names).filter("section <> 'valid_names'").collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_months_equal_reports_over_the_rows_landed_by_then(spark, data_root, folder, scratch):
    data_dir = os.path.join(data_root, folder)
    run_report_history(spark, data_dir)
    history = run_report_history(spark, data_dir).collect()  # the second run replaces the first
    assert len(history) == len({(r.month, r.section, r.item, r.metric) for r in history})
    months = sorted({r.month for r in history})
    for month in (months[0], months[len(months) // 2], months[-1]):
        raw = {t: read_raw(spark, data_dir, t).filter(f"date_format(loaded_at, 'yyyy-MM') <= '{month}'") for t in RAW_TABLES}
        expected = report_of(spark, raw, os.path.join(scratch, month))
        assert figures(expected) == {k: v.expected for k, v in figures(r for r in history if r.month == month).items()}


def test_a_late_first_row_takes_over_in_its_own_month(spark, scratch):
    # Made-up refunds: the first in the stream lands two months after the second.
    key = "00000000-0000-0000-0000-00000000000{}".format
    refunds = [
        (2, key(1), key(2), key(3), "Damaged", "10.00", "f", dt.datetime(2024, 1, 31, 23, 59)),
        (1, key(1), key(2), key(3), "Defective", "4.00", "f", dt.datetime(2024, 3, 1)),
    ]
    raw = {t: spark.createDataFrame(refunds if t == "refunds" else [], raw_schema(t)) for t in RAW_TABLES}
    rows = write_report_history(raw, scratch + "/history").filter("metric = 'total_refund_amount'").collect()
    assert sorted((r.month, r.item, r.value) for r in rows) == [
        ("2024-01", "Damaged", 10.0), ("2024-02", "Damaged", 10.0), ("2024-03", "Defective", 4.0),
    ]
    counts = spark.read.parquet(scratch + "/history").filter("section = 'data_quality_metrics'").collect()
    assert len(counts) == 15
    assert {r.month: r.value for r in counts if r.metric == "invalid_returns_records"} == {
        "2024-01": 0, "2024-02": 0, "2024-03": 1,
    }
