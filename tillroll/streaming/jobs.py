"""Streaming jobs over landing folders of raw export files.

Every job reads one or more exports with ``readStream`` and a fixed schema,
merges each micro-batch into a store (:mod:`tillroll.streaming.store`)
in ``foreachBatch``, and records progress in a checkpoint under ``root``.
``trigger(availableNow=True)`` processes everything that has landed and
stops; the same code runs continuously with a processing-time trigger.
A stopped job restarts from its checkpoint; replayed batches rewrite the
same folders, so nothing is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.rules import utc_date, utc_hour
from tillroll.operators.metrics import INVALID_FIELDS, refund_reason_analysis, shipping_performance
from tillroll.sources.raw import RAW_TABLES, raw_schema
from tillroll.streaming.store import FirstRowStore, Quarantine, batches, write_batch


def raw_stream(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The export files under ``source`` as a stream."""
    reader = spark.readStream.schema(raw_schema(table)).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def side_by_side(run: Callable[[str], object], tables: Iterable[str]) -> dict[str, object]:
    """Run the streams of several exports at the same time; returns each one's result."""
    tables = list(tables)
    with ThreadPoolExecutor(len(tables)) as pool:
        return dict(zip(tables, pool.map(run, tables)))


def stream_into_store(
    spark: SparkSession, table: str, source: str, root: str, derived=None, max_files_per_trigger: int | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> FirstRowStore:
    store = FirstRowStore(spark, os.path.join(root, table), table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch(batch, batch_id)
        store.merge(batch, batch_id, derived)

    run_until_caught_up(
        raw_stream(spark, table, source, max_files_per_trigger), handle, os.path.join(root, table, "_checkpoint")
    )
    return store


def stream_clean_orders(spark: SparkSession, source: str, root: str, max_files_per_trigger=None) -> DataFrame:
    """Keep the valid-orders table current; returns it (one row per id)."""
    store = stream_into_store(spark, "shop_orders", source, root, max_files_per_trigger=max_files_per_trigger)
    return store.kept()


STATUS_COUNTS = ["total_shipments", "on_time_deliveries", "delayed_shipments", "undelivered_shipments"]


def stream_shipping_performance(spark: SparkSession, source: str, root: str, max_files_per_trigger=None) -> DataFrame:
    store = stream_into_store(spark, "shipments", source, root, {"by_carrier": shipping_performance}, max_files_per_trigger)
    by_carrier = store.read("by_carrier")
    if by_carrier is None:
        return spark.createDataFrame([], "carrier string, " + ", ".join(f"{c} bigint" for c in STATUS_COUNTS))
    return by_carrier


_reason_totals = refund_reason_analysis


def stream_refund_reasons(spark: SparkSession, source: str, root: str, max_files_per_trigger=None) -> DataFrame:
    store = stream_into_store(spark, "refunds", source, root, {"by_reason": _reason_totals}, max_files_per_trigger)
    by_reason = store.read("by_reason")
    if by_reason is None:
        return spark.createDataFrame([], "reason string, total_returns bigint, total_refund_amount double")
    return by_reason


def stream_data_quality_counts(spark: SparkSession, sources: dict[str, str], root: str, max_files_per_trigger=None) -> DataFrame:
    """The five invalid-record counts: rows seen minus valid rows kept, per export."""

    def run(table: str) -> FirstRowStore:
        return stream_into_store(
            spark, table, sources[table], root, max_files_per_trigger=max_files_per_trigger,
            on_batch=lambda batch, n: write_batch(
                batch.agg(F.count(F.lit(1)).alias("rows")), os.path.join(root, table, "seen"), n
            ),
        )

    parts = []
    for table, store in side_by_side(run, RAW_TABLES).items():
        seen = spark.read.parquet(os.path.join(root, table, "seen")).agg(F.sum("rows").alias("n")).select(F.lit(table).alias("t"), "n")
        kept = store.ids().agg(F.count(F.lit(1)).alias("k")).select(F.lit(table).alias("t"), F.col("k").alias("n"))
        parts.append(seen.select("t", F.coalesce("n", F.lit(0)).alias("n")))
        parts.append(kept.select("t", (-F.col("n")).alias("n")))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return tagged.agg(
        *[F.coalesce(F.sum(F.when(F.col("t") == t, F.col("n"))), F.lit(0)).cast("long").alias(INVALID_FIELDS[t])
          for t in RAW_TABLES]
    )


def stream_quarantine(spark: SparkSession, sources: dict[str, str], root: str, max_files_per_trigger=None) -> DataFrame:
    """Rejected rows of all five exports: failed rules as they arrive, displaced duplicates as they happen."""

    def run(table: str) -> Quarantine:
        quarantine = Quarantine(spark, os.path.join(root, table), table)
        run_until_caught_up(
            raw_stream(spark, table, sources[table], max_files_per_trigger), quarantine.merge,
            os.path.join(root, table, "_checkpoint"),
        )
        return quarantine

    out = None
    for table, quarantine in side_by_side(run, RAW_TABLES).items():
        rows = quarantine.rows()
        if rows is not None:
            rows = rows.select(F.lit(table).alias("table_name"), "rec_no", "first_rule")
            out = rows if out is None else out.unionByName(rows)
    if out is None:
        return spark.createDataFrame([], "table_name string, rec_no bigint, first_rule string")
    return out


def stream_hourly_load_volume(spark: SparkSession, sources: dict[str, str], root: str, max_files_per_trigger=None) -> DataFrame:
    """Rows and distinct landing files per export and UTC hour of loaded_at; late rows count in their hour."""

    def run(table: str) -> str:
        path = os.path.join(root, table, "volume")

        def count(batch: DataFrame, batch_id: int) -> None:
            per_file = batch.groupBy(utc_hour("loaded_at").alias("hour_start"), "src_file")
            write_batch(per_file.agg(F.count(F.lit(1)).alias("rows")), path, batch_id)

        run_until_caught_up(
            raw_stream(spark, table, sources[table], max_files_per_trigger),
            count,
            os.path.join(root, table, "_volume_checkpoint"),
        )
        return path

    out = None
    for table, path in side_by_side(run, RAW_TABLES).items():
        if not batches(spark, path):
            continue
        part = (
            spark.read.parquet(path)
            .groupBy("hour_start")
            .agg(F.sum("rows").cast("long").alias("rows"), F.count_distinct("src_file").alias("files"))
            .select(F.lit(table).alias("table_name"), "hour_start", "rows", "files")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _daily_late(products: DataFrame, late_after_days: int):
    prices = products.select(F.col("id").alias("product_id"), "price")

    def derive(kept: DataFrame) -> DataFrame:
        late = F.datediff(utc_date("loaded_at"), F.col("date")) > late_after_days
        revenue = F.col("quantity") * F.col("price")
        return kept.join(prices, "product_id", "left").groupBy("date").agg(
            F.count_if(~late).alias("on_time_orders"),
            F.count_if(late).alias("late_orders"),
            F.coalesce(F.sum(F.when(~late, revenue)), F.lit(0.0)).alias("on_time_revenue"),
            F.coalesce(F.sum(F.when(late, revenue)), F.lit(0.0)).alias("late_revenue"),
        )

    return derive


def stream_daily_revenue_late(
    spark: SparkSession, source: str, products: DataFrame, root: str, late_after_days: int = 7, max_files_per_trigger=None
) -> DataFrame:
    """Daily orders and revenue by order date, split by whether the order landed more than a week late."""
    store = stream_into_store(
        spark, "shop_orders", source, root, {"daily": _daily_late(products, late_after_days)}, max_files_per_trigger
    )
    daily = store.read("daily")
    if daily is None:
        return spark.createDataFrame(
            [], "date date, on_time_orders bigint, late_orders bigint, on_time_revenue double, late_revenue double"
        )
    return daily
