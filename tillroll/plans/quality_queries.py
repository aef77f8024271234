"""Entry points for the data-quality measurements of the raw exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality as QY
from tillroll.plans.tables import Tables
from tillroll.session import job_path
from tillroll.sources.raw import RAW_TABLES, with_row_identity


def run_rejected_rows_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QY.union_all([QY.rejected_rows_by_rule(t.raw(n), n) for n in RAW_TABLES])


def write_quarantine(spark: SparkSession, data_dir: str, dest: str) -> dict[str, str]:
    """Write each table's rejected rows (original columns + first_rule) under ``dest``.

    Each table's folder is overwritten, so a rerun replaces the quarantine.
    """
    paths = {}
    for table in RAW_TABLES:
        path = os.path.join(dest, table)
        QY.quarantine(with_row_identity(spark, data_dir, table), table).write.mode("overwrite").parquet(path)
        paths[table] = path
    return paths


def run_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = write_quarantine(spark, data_dir, job_path(spark, "quarantine", data_dir))
    return QY.union_all(
        [spark.read.parquet(p).selectExpr(f"'{t}' AS table_name", "rec_no", "first_rule") for t, p in paths.items()]
    )


def run_duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QY.union_all([QY.duplicate_id_report(t.raw(n), n) for n in RAW_TABLES])


def run_exact_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QY.union_all([QY.exact_repeat_rows(t.raw(n), n) for n in RAW_TABLES])


def run_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return QY.foreign_key_violations(Tables(spark, data_dir).all_valid)


def run_raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QY.union_all([QY.raw_column_profile(t.raw(n), n) for n in RAW_TABLES])


def run_approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QY.union_all([QY.approx_column_profile(t.raw(n), n) for n in RAW_TABLES])


def run_allowed_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QY.union_all([QY.allowed_value_violations(t.raw(tb), tb, c, vals) for tb, c, vals in QY.ALLOW_LISTS])


def run_carrier_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return QY.carrier_spellings(Tables(spark, data_dir).raw("shipments"))


def run_refund_reason_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return QY.refund_reason_variants(Tables(spark, data_dir).raw("refunds"))


def run_customer_contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return QY.customer_contact_quality(Tables(spark, data_dir).valid("customers"))


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QY.late_arrivals(t.raw("shop_orders"), "shop_orders", "date").unionByName(
        QY.late_arrivals(t.raw("shipments"), "shipments", "shipment_date")
    )


def run_data_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QY.union_all([QY.data_quality_by_file(t.raw(n), t.valid(n), n) for n in RAW_TABLES])


def run_data_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QY.union_all([QY.data_quality_trend(t.raw(n), t.valid(n), n) for n in RAW_TABLES])
