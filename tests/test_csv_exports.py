"""CSV exports: whole values by header name, row order, and the report made from them."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import null_if_missing
from tillroll.operators.validation import CLEANERS
from tillroll.plans import report_queries as rq
from tillroll.plans.report_readers import csv_report
from tillroll.sources.csv import scan_csv, scan_export, scan_exports, write_csv
from tillroll.sources.raw import BUSINESS_COLUMNS, RAW_TABLES, read_raw

from .duck import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def exports(request, spark, data_root, tmp_path_factory):
    """A data folder, and its raw tables as several CSV files each."""
    data_dir, csv_dir = os.path.join(data_root, request.param), str(tmp_path_factory.mktemp("csv"))
    for table in RAW_TABLES:
        rows = read_raw(spark, data_dir, table)
        write_csv(rows.repartitionByRange(3, "rec_no").sortWithinPartitions("rec_no"), f"{csv_dir}/{table}.csv")
    return data_dir, csv_dir


def test_columns_are_found_by_each_files_header(spark, scratch):
    with open(f"{scratch}/b.csv", "w", newline="") as file:
        file.write('name,id,more\n"a ""b"", c\r\n d ",1,x\n  edge  ,2,\n')
    with open(f"{scratch}/a and %.csv", "w", newline="") as file:
        file.write('﻿id,name\n3,"NA"\n4,\n3,\\n\n')
    with open(f"{scratch}/c.csv", "w") as file:
        file.write("id,name\n")
    open(f"{scratch}/d.csv", "w").close()
    rows = scan_csv(spark, scratch, ["id", "name", "other"]).orderBy("row_no").collect()
    assert [(r.id, r.name or "", r.other) for r in rows] == [
        ("3", "NA", None), ("4", "", None), ("3", "\\n", None), ("1", 'a "b", c\r\n d ', None), ("2", "  edge  ", None),
    ]
    assert len({r.row_no for r in rows}) == 5


def test_scan_keeps_every_value_and_the_order(spark, exports):
    data_dir, csv_dir = exports
    for table in RAW_TABLES:
        columns = BUSINESS_COLUMNS[table]
        raw = read_raw(spark, data_dir, table)
        expected = raw.select("rec_no", *(null_if_missing(c).alias(c) for c in columns), "src_file", "loaded_at")
        found = scan_export(spark, csv_dir, table)
        assert rows_of(found.drop("row_no").collect()) == rows_of(expected.collect())
        order = [r.rec_no for r in found.orderBy("row_no").collect()]
        assert order == sorted(order) and found.select("row_no").distinct().count() == len(order)
        cleaned = CLEANERS[table](found.withColumn("rec_no", F.col("row_no"))).drop("rec_no")
        assert rows_of(cleaned.collect()) == rows_of(CLEANERS[table](raw).drop("rec_no").collect())
    assert scan_exports(spark, csv_dir).count() == sum(read_raw(spark, data_dir, t).count() for t in RAW_TABLES)


def test_report_from_csv_equals_the_single_queries(spark, exports):
    data_dir, csv_dir = exports
    csv_report(spark, csv_dir)
    rows = csv_report(spark, csv_dir).collect()  # a second run replaces the first
    sections = {}
    for r in rows:
        sections.setdefault(r.section, {}).setdefault((r.position, r.item, r.name), {})[r.metric] = r.value
    quality = rq.run_data_quality_metrics(spark, data_dir).first().asDict()
    assert sections["data_quality_metrics"] == {(None, None, None): quality}
    names = [(r.item, r.name) for r in rows if r.section == "valid_names"]
    assert sorted(names, key=str) == sorted(map(tuple, rq.run_valid_names(spark, data_dir).collect()), key=str)
    for section, query, key in (
        ("top_5_customers_by_total_spend", rq.run_top_customers, "rank"),
        ("top_5_products_by_revenue", rq.run_top_products, "rank"),
        ("shipping_performance_by_carrier", rq.run_shipping_performance, "carrier"),
        ("refund_reason_analysis", rq.run_refund_reason_analysis, "reason"),
    ):
        expected = [r.asDict() for r in sorted(query(spark, data_dir).collect(), key=lambda r: r[key])]
        found = sections.get(section, {})
        assert sorted(p for p, _, _ in found) == list(range(1, len(expected) + 1))
        for (position, item, name), values in found.items():
            row = expected[position - 1]
            row.pop("rank", None)
            assert (item, name) == (row.pop(next(iter(row))), row.pop("name", None))
            assert values == pytest.approx(row)
