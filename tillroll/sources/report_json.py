"""Writing and reading report documents.

Documents are written as JSON Lines (one document per line, nulls kept as
``null``).  The reader accepts a folder or glob of files holding either
JSON Lines or one indented document per file: a file whose non-blank lines
each parse as a JSON object is JSON Lines, any other file is one document.
A bare ``NaN`` value (written by some JSON encoders for a missing value) is
read as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report(report: DataFrame, path: str) -> None:
    """Write the one-row report as a single JSON Lines file, replacing the previous one."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def _is_json_object(line):
    return F.coalesce(F.json_object_keys(line).isNotNull(), F.lit(False))


def nan_as_null(text: str | Column) -> Column:
    """JSON text with every bare ``NaN`` value as ``null``; texts inside quotes stay as they are.

    A replacement can only repeat what was matched.  So a ``null`` is put at the
    end for each ``NaN`` to take as its second group, while a quoted text takes itself.
    """
    text = F.col(text) if isinstance(text, str) else text
    quoted = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
    changed = F.regexp_replace(F.concat(text, F.lit("null")), rf"(?s){quoted}|-?\bNaN\b(?=.*(null)\z)", "$1$2")
    return F.when(text.contains("NaN"), F.substring(changed, F.lit(1), F.length(changed) - 4)).otherwise(text)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per report document found under ``path``, as JSON text in column ``doc``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    files = files.select(nan_as_null("value").alias("text"), F.input_file_name().alias("file"))
    lines = F.filter(F.split(F.col("text"), "\r?\n"), lambda s: F.trim(s) != "")
    classified = files.select(
        "text",
        lines.alias("lines"),
        F.forall(lines, _is_json_object).alias("json_lines"),
    )
    per_line = classified.filter(F.col("json_lines")).select(F.explode("lines").alias("doc"))
    whole = classified.filter(~F.col("json_lines") & (F.trim("text") != "")).select(F.col("text").alias("doc"))
    return per_line.unionByName(whole)
