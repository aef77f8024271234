"""Entry points that read the written report back: scan, flatten, profile and dashboard rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.labels import metric_labels
from tillroll.operators import metrics as M
from tillroll.operators import report as RP
from tillroll.plans.report_job import clean_all_tables, report_for, run_csv_report_job
from tillroll.plans.tables import Tables
from tillroll.session import job_path
from tillroll.sources.report_json import read_documents


def _report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The report document and the refund reasons beside it."""
    paths = report_for(spark, data_dir)
    return read_documents(spark, paths["report"]), spark.read.schema(RP.REASON_ROW_T).json(paths["refund_reasons"])


def csv_report(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Run the report job over the CSV exports of ``csv_dir`` and return every value of the written report."""
    paths = run_csv_report_job(spark, csv_dir, job_path(spark, "csv-report", csv_dir))
    reasons = spark.read.schema(RP.REASON_ROW_T).json(paths["refund_reasons"])
    names = spark.read.schema("uuid string, name string").json(paths["valid_names"])
    return RP.report_rows(read_documents(spark, paths["report"]), reasons, names)


def run_report_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.scan_summary(*_report(spark, data_dir))


def run_flatten_report_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.flatten_sections(*_report(spark, data_dir))


def run_profile_report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.profile_sections(*_report(spark, data_dir))


def run_dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.dashboard_rows(*_report(spark, data_dir))


def run_clean_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_all_tables(spark, data_dir)


def run_metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_labels(M.carrier_rates(M.shipping_performance(Tables(spark, data_dir).valid("shipments"))))
