"""The landing area: listing stored files and staging the raw exports.

Listing uses Spark's binary-file source with only ``path`` and ``length``
selected, so file contents are never read; Hadoop's listing walks nested
folders and object-store prefixes without a page limit.  Hidden files
(names starting with ``_`` or ``.``) and empty files are skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import null_if_missing
from tillroll.sources.raw import BUSINESS_COLUMNS, RAW_TABLES, read_raw


def file_inventory(spark: SparkSession, location: str) -> DataFrame:
    """One row per data file under ``location``: full URI and size in bytes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    name = F.substring_index("path", "/", -1)  # Spark itself lists hidden names that hold a "="
    listed = files.filter((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))
    return listed.select("path", F.col("length").alias("size_bytes"))


def stage_table(raw: DataFrame, table: str) -> DataFrame:
    """A raw export with every missing-value token turned into null, nothing else changed."""
    business = BUSINESS_COLUMNS[table]
    return raw.select("rec_no", *[null_if_missing(c).alias(c) for c in business], "src_file", "loaded_at")


def ingest_landing(spark: SparkSession, data_dir: str, dest: str) -> dict[str, str]:
    """Copy each raw export to a staging table under ``dest`` (replacing any previous copy)."""
    out = {}
    for table in RAW_TABLES:
        path = os.path.join(dest, table)
        stage_table(read_raw(spark, data_dir, table), table).write.mode("overwrite").parquet(path)
        out[table] = path
    return out


def staging_summary(spark: SparkSession, staged: dict[str, str]) -> DataFrame:
    """Per staged table: rows and null business values."""
    out = None
    for table, path in staged.items():
        business = BUSINESS_COLUMNS[table]
        nulls = sum((F.col(c).isNull().cast("long") for c in business), F.lit(0))
        part = spark.read.parquet(path).agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("rows_staged"),
            F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_values"),
        )
        out = part if out is None else out.unionByName(part)
    return out
