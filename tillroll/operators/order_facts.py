"""One wide row per valid order, for analysts who would otherwise join the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_facts(
    orders: DataFrame, customers: DataFrame, products: DataFrame, shipments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Every valid order with its customer, product, shipment and refund figures.

    Shipments and refunds are summed per order before they are joined, so they
    never multiply each other.
    """
    buyers = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    goods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category", "price")
    sent = shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.coalesce(F.bool_or(F.col("status") == "Delivered"), F.lit(False)).alias("delivered")
    )
    returned = refunds.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum("refund_amount").alias("refunded_amount")
    )
    return (
        orders.select(F.col("id").alias("order_id"), "date", "customer_id", "product_id", "quantity")
        .join(buyers, "customer_id", "left")
        .join(goods, "product_id", "left")
        .join(sent, "order_id", "left")
        .join(returned, "order_id", "left")
        .select(
            "order_id", "date", "customer_id", "customer_name", "product_id", "product_name", "category", "quantity",
            (F.col("quantity") * F.col("price")).alias("revenue"),
            F.coalesce("shipments", F.lit(0)).alias("shipments"), F.coalesce("delivered", F.lit(False)).alias("delivered"),
            F.coalesce("refunds", F.lit(0)).alias("refunds"),
            F.coalesce("refunded_amount", F.lit(0.0)).alias("refunded_amount"),
        )
    )
