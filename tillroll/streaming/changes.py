"""Streams whose results shrink and change as earlier rows land late.

An id's first valid row counts, but it may land after a later one.  Both
exports are kept in :class:`~tillroll.streaming.store.FirstRowStore`, which
settles that rule over all rows landed so far.  A total can fall and a pair can
vanish, and a stopped job goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.metrics import top_products
from tillroll.streaming.jobs import side_by_side, stream_into_store


def stream_top_products(
    spark: SparkSession, source: str, products: DataFrame, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The five products with the largest revenue over all orders landed so far.

    The five are written after each micro-batch.  ``products`` are the valid
    products; those without a name are left out.
    """
    derived = {"top_products": lambda orders: top_products(orders, products)}
    top = stream_into_store(spark, "shop_orders", source, root, derived, max_files_per_trigger).read("top_products")
    if top is None:
        return spark.createDataFrame([], "rank int, product_id string, name string, total_revenue double")
    return top


def stream_order_shipment_pairs(
    spark: SparkSession, orders: str, shipments: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every valid shipment with the valid order it names, over all rows landed so far.

    Both sides are kept with no cutoff, so it doesn't matter which lands first or how late.
    """
    sources = {"shop_orders": orders, "shipments": shipments}
    dated, sent = side_by_side(
        lambda t: stream_into_store(spark, t, sources[t], root, max_files_per_trigger=max_files_per_trigger).kept(), sources
    ).values()
    return sent.withColumnRenamed("id", "shipment_id").join(
        dated.select(F.col("id").alias("order_id"), F.col("date").alias("order_date")), "order_id"
    ).select("shipment_id", "order_id", "carrier", "status", "order_date")
