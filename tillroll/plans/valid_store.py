"""Valid tables written once and read by every metric.

Cleaning an export costs more than any metric over it.  So the first reader
writes the valid table to the shared folder, with a record of the export files
it was made from, and later readers take the written one.  A record only counts
while these files are the same; a changed, added or removed file, or another
version of the rules, leads to a new table.  Written tables are never changed,
so a reader can't see one half done, and a writer that dies leaves no record.

Without a shared folder nothing can be kept and each reader cleans anew.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import __version__
from tillroll.operators.validation import CLEANERS
from tillroll.session import has_shared_dir, job_path, work_path
from tillroll.sources.raw import read_raw, table_path

RECORD = "table_name string, source string, rules string, location string, written_at timestamp"


def source_state(spark: SparkSession, data_dir: str, table: str) -> str:
    """A text that changes with the files of one export: their number, and names, sizes and times as a checksum."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, table))
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, checksum = files.agg(F.count(F.lit(1)), F.sum(file)).first()
    return f"{n}:{checksum}"


def _records(data_dir: str, spark: SparkSession) -> str:
    return os.path.join(job_path(spark, "valid-tables", data_dir), "records")


def write_valid_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Clean one export, write the result and record it for later readers."""
    state = source_state(spark, data_dir, table)
    location = work_path(spark, "valid", table)
    CLEANERS[table](read_raw(spark, data_dir, table)).write.parquet(location)
    record = spark.range(1).select(
        F.lit(table).alias("table_name"), F.lit(state).alias("source"), F.lit(__version__).alias("rules"),
        F.lit(location).alias("location"), F.current_timestamp().alias("written_at"),
    )
    record.write.mode("append").parquet(_records(data_dir, spark))
    return spark.read.parquet(location)


def valid_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The valid rows of one export, from the written table if it is up to date."""
    if not has_shared_dir(spark):
        return CLEANERS[table](read_raw(spark, data_dir, table))
    try:
        records = spark.read.schema(RECORD).parquet(_records(data_dir, spark))
    except AnalysisException:  # nothing recorded yet
        return write_valid_table(spark, data_dir, table)
    same = (F.col("source") == source_state(spark, data_dir, table)) & (F.col("rules") == __version__)
    found = records.filter((F.col("table_name") == table) & same).orderBy(F.desc("written_at")).first()
    return spark.read.parquet(found.location) if found else write_valid_table(spark, data_dir, table)
