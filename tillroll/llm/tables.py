"""Reading the corpus tables and cutting a job into written steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.session import work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs its running tasks and nothing before them.
    """
    path = work_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column_types(df: DataFrame, *columns: str) -> str:
    """Names and types of columns as a schema text."""
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)


def lower_ascii(text: Column | str) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` also changes letters such as É, so it is used only for texts of
    single-byte characters, where it is several times faster than ``translate``.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, ``label`` and text of at most ``most`` labelled documents, chosen by a hash of the id.

    The choice is made on ids alone and its size is bounded, so it is broadcast
    and no text is shuffled.  Rows without id or label are left out; of several
    labels of one document the largest counts.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias(label))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", label, "text")


def sampled_texts(docs: DataFrame, by: str, most: int) -> DataFrame:
    """At most ``most`` rows of ``docs`` for each value of ``by``, chosen by a hash of doc_id.

    Values with many rows are thinned by the hash first, so that no task ranks
    more than a few times ``most`` ids.
    """
    rank = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    sizes = docs.groupBy(by).agg(F.count(F.lit(1)).alias("size"))
    thinned = docs.select("doc_id", by, rank.alias("rank")).join(sizes, by).filter(F.col("rank") * F.col("size") < 2 * most)
    place = F.row_number().over(Window.partitionBy(by).orderBy("rank", "doc_id"))
    chosen = thinned.withColumn("place", place).filter(F.col("place") <= most).select("doc_id").distinct()
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")


def assigned_fold(id_col: str, folds: int) -> Column:
    """A stable fold number of a row: crc32 of its id's text modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))
