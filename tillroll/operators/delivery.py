"""How long deliveries take and whether they keep what was promised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rules import is_uuid, to_business_date, year_month
from tillroll.operators.validation import keep_first


def measured_shipments(shipments: DataFrame) -> DataFrame:
    """Valid shipments with two readable dates, delivery not before shipment: order_id, carrier, shipped, delivered, days."""
    dated = shipments.select(
        "order_id", "carrier", to_business_date("shipment_date").alias("shipped"),
        to_business_date("delivery_date").alias("delivered"),
    )
    return dated.withColumn("days", F.datediff("delivered", "shipped")).filter("days >= 0")


def carrier_delivery_sla(shipments: DataFrame, limits: tuple[int, ...] = (2, 5, 10)) -> DataFrame:
    """Per carrier and month of shipment, the share of measured shipments delivered within each limit of days."""
    within = [F.avg((F.col("days") <= n).cast("double")).alias(f"within_{n}_days") for n in limits]
    return (
        measured_shipments(shipments)
        .groupBy("carrier", year_month("shipped").alias("month"))
        .agg(F.count(F.lit(1)).alias("measured_shipments"), *within)
    )


def first_promises(promises: DataFrame) -> DataFrame:
    """The first readable delivery promise of each order: order_id, promised."""
    dated = promises.select("rec_no", "order_id", to_business_date("promised_date").alias("promised"))
    return keep_first(dated.filter(is_uuid("order_id") & F.col("promised").isNotNull()), key="order_id").drop("rec_no")


def promised_delivery_rate(shipments: DataFrame, promises: DataFrame) -> DataFrame:
    """Per carrier, how many measured shipments had a promise and what share arrived by it."""
    kept = F.count_if(F.col("delivered") <= F.col("promised"))
    return (
        measured_shipments(shipments)
        .join(first_promises(promises), "order_id")
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("promised_shipments"), kept.alias("kept_promises"))
        .withColumn("on_time_rate", F.col("kept_promises") / F.col("promised_shipments"))
    )
