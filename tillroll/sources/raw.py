"""The five raw retail exports.

Each export carries its business columns as untouched text plus three
columns of load metadata: ``rec_no`` (position in the export stream; smaller
is earlier), ``src_file`` (landing file) and ``loaded_at`` (landing time).
Tables are read by column name, business columns as STRING, so a reordered
or widened file cannot shift values between columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

META_COLUMNS = ("rec_no", "src_file", "loaded_at")

# Business columns of each export, in their export order.
BUSINESS_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("id", "name", "email", "phone"),
    "products": ("id", "name", "category", "price", "stock"),
    "shop_orders": ("id", "customer_id", "product_id", "quantity", "date"),
    "shipments": ("id", "order_id", "carrier", "status", "shipment_date", "delivery_date"),
    "refunds": ("id", "order_id", "product_id", "reason", "refund_amount"),
}

RAW_TABLES = tuple(BUSINESS_COLUMNS)


def raw_schema(table: str) -> T.StructType:
    """Fixed schema of a raw export: rec_no, business text columns, src_file, loaded_at."""
    fields = [T.StructField("rec_no", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS[table]]
    fields += [T.StructField("src_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
    return T.StructType(fields)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a raw export's columns by name with their fixed types."""
    schema = raw_schema(table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw export stored as Parquet under ``data_dir``."""
    return conform(spark.read.parquet(table_path(data_dir, table)), table)


def with_row_identity(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw export plus ``_row_file``/``_row_pos``: where each physical row is stored.

    Identical repeated rows cannot be told apart by value; their storage
    position can, and it stays the same when a lost task is recomputed.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    return conform(df, table).select(
        "*",
        df["_metadata.file_path"].alias("_row_file"),
        df["_metadata.row_index"].alias("_row_pos"),
    )
