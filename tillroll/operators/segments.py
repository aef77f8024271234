"""Recency-frequency-monetary (RFM) segments of valid customers.

Each customer with orders gets three scores from 1 to 5: recency (days
from its last order to the latest order date in the data; recent scores
high), frequency (orders) and monetary (revenue).  Score boundaries are
approximate quintiles computed by one distributed aggregation; only the
twelve boundary values reach the driver.  Segments follow the usual RFM
reading of the recency and frequency scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUINTILES = [0.2, 0.4, 0.6, 0.8]


def _score(c: Column, bounds: list[float], higher_is_better: bool = True) -> Column:
    score = F.lit(1)
    for b in bounds:
        score = score + F.when(c > F.lit(b), 1).otherwise(0)
    return score if higher_is_better else F.lit(6) - score


def customer_segments(summary: DataFrame) -> DataFrame:
    """Segments from a per-customer summary (customer_id, name, orders, total_quantity, revenue, last_order_date)."""
    latest = summary.agg(F.max("last_order_date").alias("_ref")).first()["_ref"]
    with_orders = summary.withColumn(
        "recency_days", F.datediff(F.lit(latest), F.col("last_order_date")) if latest else F.lit(None).cast("int")
    )
    active = with_orders.filter(F.col("orders") > 0)
    bounds = active.approxQuantile(["recency_days", "orders", "revenue"], QUINTILES, 0.001) if latest else [[], [], []]
    r = _score(F.col("recency_days"), bounds[0], higher_is_better=False)
    f = _score(F.col("orders"), bounds[1])
    m = _score(F.col("revenue"), bounds[2])
    scored = with_orders.select(
        "customer_id", "name", "recency_days", "orders", "total_quantity", "revenue",
        F.when(F.col("orders") > 0, r).alias("r_score"),
        F.when(F.col("orders") > 0, f).alias("f_score"),
        F.when(F.col("orders") > 0, m).alias("m_score"),
    )
    rs, fs = F.col("r_score"), F.col("f_score")
    segment = (
        F.when(F.col("orders") == 0, "no_orders")
        .when((rs >= 4) & (fs >= 4), "champions")
        .when((rs >= 3) & (fs >= 3), "loyal")
        .when((rs >= 4) & (fs <= 2), "new")
        .when((rs <= 2) & (fs >= 3), "at_risk")
        .when((rs <= 2) & (fs <= 2), "hibernating")
        .otherwise("potential")
    )
    return scored.withColumn("segment", segment)
