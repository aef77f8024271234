"""Round trips of the jobs that write: report, repair, staging, dimension, partitioned orders."""

import os

from pyspark.sql import functions as F

from tillroll.operators import report as RP
from tillroll.plans.repair_job import run_repair_job
from tillroll.plans.report_job import run_report_job
from tillroll.plans.tables import Tables
from tillroll.sources.csv import read_csv
from tillroll.sources.raw import read_raw
from tillroll.sources.report_json import read_documents

from .duck import rows_of


def test_report_round_trip(spark, small_dir, scratch):
    out = run_report_job(spark, small_dir, scratch)
    docs = read_documents(spark, out["report"])
    summary = RP.scan_summary(docs).first().asDict()
    t = Tables(spark, small_dir)
    assert summary["invalid_customers_records"] == t.raw("customers").count() - t.valid("customers").count()
    assert summary["customers_entries"] == 5 and summary["products_entries"] == 5
    flat = RP.flatten_sections(docs)
    assert flat.filter(F.col("section") == "carriers").count() == summary["carriers_entries"]
    names = spark.read.json(out["valid_names"])
    assert names.count() == t.valid("customers").count()


def test_refund_reasons_stand_beside_the_report(spark, small_dir, scratch):
    out = run_report_job(spark, small_dir, scratch)
    docs, reasons = read_documents(spark, out["report"]), spark.read.schema(RP.REASON_ROW_T).json(out["refund_reasons"])
    assert "refund_reason_analysis" not in docs.first().doc
    expected = sorted(r.reason for r in Tables(spark, small_dir).valid("refunds").select("reason").distinct().collect() if r.reason)
    flat = RP.flatten_sections(docs, reasons).filter("section = 'reasons'").orderBy("position").collect()
    assert [(r.position, r.label) for r in flat] == list(enumerate(expected, 1))
    assert RP.scan_summary(docs, reasons).first().reasons_entries == len(expected)
    profile = {r.section: r for r in RP.profile_sections(docs, reasons).collect()}["refund_reason_analysis"]
    assert (profile.present, profile.entries, profile.field_names[0]) == (True, len(expected), "reason")
    bars = RP.dashboard_rows(docs, reasons).filter("chart = 'refund_amounts'").collect()
    assert sorted(r.label for r in bars) == expected and {r.position for r in bars} == set(range(1, len(bars) + 1))


def test_reader_accepts_indented_documents_and_bare_nan(spark, scratch):
    # A made-up report written the way an indented, pandas-produced document looks.
    doc = """{
  "data_quality_metrics": {"invalid_customers_records": 1, "invalid_products_records": 2,
    "invalid_orders_records": 3, "invalid_shipments_records": 4, "invalid_returns_records": 5},
  "business_metrics": {
    "top_5_customers_by_total_spend": [{"customer_id": "c", "name": NaN, "total_spent": 3}],
    "refund_reason_analysis": [{"reason": "Damaged", "total_returns": 2, "total_refund_amount": 10.5}]
  }
}
"""
    folder = os.path.join(scratch, "reports")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write(doc)
    with open(os.path.join(folder, "b.json"), "w") as fh:
        fh.write('{"data_quality_metrics": {"invalid_customers_records": 7}}\n{"business_metrics": {}}\n')
    docs = read_documents(spark, folder)
    assert docs.count() == 3
    scan = sorted(rows_of(RP.scan_summary(docs).collect()), key=lambda r: (r[0] is None, r[0]))
    assert scan[0][:5] == (1, 2, 3, 4, 5) and scan[0][5:] == (1, None, None, 1)
    flat = RP.flatten_sections(read_documents(spark, os.path.join(folder, "a.json"))).collect()
    customer = [r for r in flat if r.section == "customers"][0]
    assert customer.label is None and customer.value == 3.0
    profile = {r.section: r for r in RP.profile_sections(read_documents(spark, os.path.join(folder, "a.json"))).collect()}
    assert profile["top_5_products_by_revenue"].present is False
    assert profile["top_5_customers_by_total_spend"].field_names == ["customer_id", "name", "total_spent"]


def test_repair_job_writes_csv(spark, small_dir, scratch):
    paths = run_repair_job(spark, small_dir, scratch)
    cols = ["rec_no", "id", "order_id", "product_id", "reason", "refund_amount", "src_file", "loaded_at"]
    back = read_csv(spark, paths["refunds"], cols, {"refund_amount": "double"})
    assert back.count() > 0
    assert back.filter(F.col("refund_amount") <= 0).count() == 0
    header = open([os.path.join(paths["refunds"], f) for f in os.listdir(paths["refunds"]) if f.endswith(".csv")][0]).readline()
    assert header.strip().split(",") == cols
