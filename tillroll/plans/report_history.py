"""Writes the report of every month's end, one folder a month."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.report_history import COLUMNS, counting_rows, month_number, report_history
from tillroll.session import job_path, work_path
from tillroll.sources.raw import RAW_TABLES, read_raw


def write_report_history(raw: dict[str, DataFrame], dest: str) -> DataFrame:
    """Write the history of ``raw`` to ``dest``, replacing the one there, and return the written rows."""
    spark = raw["shop_orders"].sparkSession
    months = None
    for table in RAW_TABLES:
        month = raw[table].select(month_number("loaded_at").alias("month"))
        months = month if months is None else months.unionByName(month)
    first, last = months.agg(F.min("month"), F.max("month")).first()
    counting = {}
    for table in RAW_TABLES:
        path = work_path(spark, "counting-rows", table)
        counting_rows(raw[table], table).write.parquet(path)
        counting[table] = spark.read.parquet(path)
    if first is None:
        first, last = 0, -1  # nothing has landed: a history without months
    rows = report_history(raw, counting, first, last).filter(F.lit(last >= first))
    # The partition column comes last in files and must not be read back as a number.
    rows.withColumn("of_month", F.col("month")).write.mode("overwrite").partitionBy("of_month").parquet(dest)
    return spark.read.parquet(dest).select(COLUMNS) if last >= first else rows


def run_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's figures at the end of every month since the first row landed."""
    raw = {t: read_raw(spark, data_dir, t) for t in RAW_TABLES}
    return write_report_history(raw, os.path.join(job_path(spark, "report-history", data_dir), "months"))
