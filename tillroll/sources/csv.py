"""CSV input and output for the exports and the repaired tables.

:func:`scan_csv` reads files whose columns may stand in a different order in
each, and numbers their rows as they stand, since the first valid row of an id
is the one that counts.

Reading binds columns by header name and keeps every value as text; the
pandas NA tokens become null.  Writing keeps values exactly as they are:
no trimming, empty strings written as quoted and nulls as unquoted empty
fields, a header line and no index column.
"""

from __future__ import annotations

import csv
import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import null_if_missing
from tillroll.sources.raw import BUSINESS_COLUMNS, META_COLUMNS, RAW_TABLES, raw_schema

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "inferSchema": "false",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header, replacing what is at ``path``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read what :func:`write_csv` wrote, all columns as text, nulls and empty texts as they were.

    An unquoted empty field takes the null marker, which therefore must be a text that no value has.
    """
    options = READ_OPTIONS | {"emptyValue": "", "nullValue": "\u0001null\u0001"}
    return spark.read.options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Read CSV with a header; ``columns`` are picked by name, NA tokens become null.

    ``types`` casts the named columns from text after null conversion.
    """
    df = spark.read.options(**READ_OPTIONS).csv(path)
    types = types or {}
    out = []
    for c in columns:
        v = null_if_missing(F.col(f"`{c}`"))
        out.append((v.cast(types[c]) if c in types else v).alias(c))
    return df.select(*out)


def header_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of every file under ``path``, in the order of their names; empty files are left out."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("place"),
    )
    first = lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return {r.file: r.header for r in sorted(first.collect())}


def scan_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``row_no`` and the named columns, as text, of all CSV files at ``path``.

    Columns are found by the header of their own file, whatever their order;
    one that a file lacks is null there.  Values keep every character, line
    breaks and edge spaces included; an empty field is null or an empty text.
    ``row_no`` rises with the files' names and, within a file, with the rows.
    It comes from these two places alone, so a repeated task gives the same.
    A file is read by one task, because a quoted line break can't be told from
    the middle.
    """
    headers = header_lines(spark, path)
    numbers = spark.createDataFrame(list(zip(headers, range(len(headers)))), "file string, number long")
    out = spark.createDataFrame([], ", ".join(["row_no long", *(f"`{c}` string" for c in columns)]))
    for header in sorted(set(headers.values())):
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        fields = ", ".join(f"c{i} string" for i in range(len(names)))
        files = [unquote(f) for f, h in headers.items() if h == header]
        rows = spark.read.options(**READ_OPTIONS, lineSep="\n").schema(fields).csv(files).select(
            F.col("_metadata.file_path").alias("file"),
            # The lower 33 bits count the rows of a task, which reads its files one after another.
            F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"),
            *((F.col(f"c{names.index(c)}") if c in names else F.lit(None).cast("string")).alias(c) for c in columns),
        )
        row_no = F.shiftleft("number", 33) + F.col("place")
        # One row a file: no more than Spark's own list of the files, which the session holds anyway.
        out = out.unionByName(rows.join(F.broadcast(numbers), "file").select(row_no.alias("row_no"), *columns))
    return out


def scan_export(spark: SparkSession, csv_dir: str, table: str) -> DataFrame:
    """One export from ``<table>.csv`` of ``csv_dir``: row_no, then its columns with missing values as null."""
    types = {f.name: f.dataType for f in raw_schema(table)}
    rows = scan_csv(spark, os.path.join(csv_dir, f"{table}.csv"), list(types))
    return rows.select(
        "row_no",
        *((F.col(c).try_cast(t) if c in META_COLUMNS else null_if_missing(c)).alias(c) for c, t in types.items()),
    )


def scan_exports(spark: SparkSession, csv_dir: str) -> DataFrame:
    """All five exports in one table, with their name; columns that an export lacks are null."""
    out = None
    for table in RAW_TABLES:
        part = scan_export(spark, csv_dir, table).withColumn("table_name", F.lit(table))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    business = dict.fromkeys(c for table in RAW_TABLES for c in BUSINESS_COLUMNS[table])
    return out.select("table_name", "row_no", "rec_no", *business, "src_file", "loaded_at")
