"""The report job: validate the five exports and write the report that the dashboard reads.

The exports come as Parquet tables or, in :func:`run_csv_report_job`, as the
CSV files that the shop system writes.  Either way:

1. each export is validated on its own and its valid table written, so that no
   metric cleans anything again;
2. the data-quality counts and the business sections are computed from these;
3. the report document (JSON Lines), the refund reasons and the valid customer
   names are written, replacing those of the run before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import metrics as M
from tillroll.operators.report import assemble_report, reason_rows
from tillroll.operators.validation import CLEANERS
from tillroll.plans.valid_store import valid_table, write_valid_table
from tillroll.session import job_path
from tillroll.sources.csv import scan_export
from tillroll.sources.raw import RAW_TABLES, conform, read_raw
from tillroll.sources.report_json import write_report


def clean_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all five exports anew, write the valid tables that every metric then reads, and list their rows.

    The rows are (table_name, id, rec_no).
    """
    out = None
    for table in RAW_TABLES:
        part = write_valid_table(spark, data_dir, table).select(F.lit(table).alias("table_name"), "id", "rec_no")
        out = part if out is None else out.unionByName(part)
    return out


def build_report(raw: dict[str, DataFrame], valid: dict[str, DataFrame]) -> DataFrame:
    orders, customers, products = valid["shop_orders"], valid["customers"], valid["products"]
    return assemble_report(
        M.data_quality_metrics(raw, valid),
        M.top_customers(orders, customers),
        M.top_products(orders, products),
        M.shipping_performance(valid["shipments"]),
    )


def write_report_parts(raw: dict[str, DataFrame], valid: dict[str, DataFrame], dest: str) -> dict[str, str]:
    """Write the report, the refund reasons and the valid names under ``dest``; returns where each is."""
    paths = {part: os.path.join(dest, part) for part in ("report", "refund_reasons", "valid_names")}
    write_report(build_report(raw, valid), paths["report"])
    reasons = reason_rows(M.refund_reason_analysis(valid["refunds"]))
    for part, rows in (("refund_reasons", reasons), ("valid_names", M.valid_names(valid["customers"]))):
        rows.write.mode("overwrite").option("ignoreNullFields", "false").json(paths[part])
    return paths


def run_report_job(spark: SparkSession, data_dir: str, dest: str) -> dict[str, str]:
    """Report on the Parquet exports of ``data_dir``."""
    raw = {t: read_raw(spark, data_dir, t) for t in RAW_TABLES}
    return write_report_parts(raw, {t: valid_table(spark, data_dir, t) for t in RAW_TABLES}, dest)


def run_csv_report_job(spark: SparkSession, csv_dir: str, dest: str) -> dict[str, str]:
    """Report on the CSV exports ``<table>.csv`` (a file or a folder of files each) of ``csv_dir``.

    The files are parsed once, into ``dest/staged``, and the valid tables go to
    ``dest/valid``.  Of several valid rows with one id the first in the files counts.
    """
    raw, valid = {}, {}
    for table in RAW_TABLES:
        staged, cleaned = (os.path.join(dest, kind, table) for kind in ("staged", "valid"))
        rows = scan_export(spark, csv_dir, table).withColumn("rec_no", F.col("row_no"))
        conform(rows, table).write.mode("overwrite").parquet(staged)
        raw[table] = spark.read.parquet(staged)
        CLEANERS[table](raw[table]).write.mode("overwrite").parquet(cleaned)
        valid[table] = spark.read.parquet(cleaned)
    return write_report_parts(raw, valid, dest)


def report_for(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Run the report job over ``data_dir`` into its stable shared location; returns where its parts are."""
    return run_report_job(spark, data_dir, job_path(spark, "report", data_dir))
