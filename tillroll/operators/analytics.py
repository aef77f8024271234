"""Analytics over the valid tables: customers, products, categories, carriers.

Joins follow one pattern: the fact side (orders, shipments, refunds) is
aggregated on the join key *before* the join.  Partial aggregation collapses
hot keys -- the guest account's orders, the best-selling product -- on the
map side, so the shuffle and the join see one row per key and grouping
key.  Adaptive execution then picks broadcast or sort-merge joins from the
measured sizes, and splits any remaining skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.rules import to_business_date, year_month
from tillroll.operators.metrics import product_revenue


def one(_=None):
    return F.count(F.lit(1))


def customer_order_summary(customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per valid customer: orders, units, revenue and first/last order date (zeros without orders)."""
    per_pair = orders.groupBy("customer_id", "product_id").agg(
        one().alias("_orders"), F.sum("quantity").alias("_units"),
        F.min("date").alias("_first"), F.max("date").alias("_last"),
    )
    prices = products.select(F.col("id").alias("product_id"), "price")
    priced = per_pair.join(prices, "product_id", "left")
    per_customer = priced.groupBy("customer_id").agg(
        F.sum("_orders").alias("orders"),
        F.sum("_units").alias("total_quantity"),
        F.sum(F.coalesce(F.col("_units") * F.col("price"), F.lit(0.0))).alias("revenue"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
    )
    base = customers.select(F.col("id").alias("customer_id"), "name")
    return base.join(per_customer, "customer_id", "left").select(
        "customer_id", "name",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("total_quantity", F.lit(0.0)).alias("total_quantity"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "first_order_date", "last_order_date",
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.select(F.col("customer_id").alias("id")).distinct()
    return customers.join(buyers, "id", "left_anti").select("id", "name")


def unshipped_orders(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    shipped = shipments.select(F.col("order_id").alias("id")).distinct()
    return orders.join(shipped, "id", "left_anti").select("id", "customer_id", "date")


def refund_rate_by_product(orders: DataFrame, products: DataFrame, refunds: DataFrame) -> DataFrame:
    units = orders.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    refunded = refunds.groupBy("product_id").agg(F.sum("refund_amount").alias("_refunded"))
    base = products.select(F.col("id").alias("product_id"), "price")
    joined = base.join(units, "product_id", "left").join(refunded, "product_id", "left")
    revenue = F.coalesce(F.col("_units") * F.col("price"), F.lit(0.0))
    refunded_amount = F.coalesce(F.col("_refunded"), F.lit(0.0))
    return joined.select(
        "product_id", revenue.alias("revenue"), refunded_amount.alias("refunded_amount"),
        F.when(revenue != 0, refunded_amount / revenue).alias("refund_rate"),
    )


def refunds_by_carrier(refunds: DataFrame, shipments: DataFrame) -> DataFrame:
    """Refunds on orders each carrier shipped; a refund counts once per carrier."""
    per_order = refunds.groupBy("order_id").agg(one().alias("_n"), F.sum("refund_amount").alias("_amount"))
    carriers = shipments.select("order_id", "carrier").distinct()
    return (
        per_order.join(carriers, "order_id")
        .groupBy("carrier")
        .agg(F.sum("_n").cast("long").alias("refunds"), F.sum("_amount").alias("refund_amount"))
    )


def _orders_by_product(orders: DataFrame, *keys: str) -> DataFrame:
    return orders.groupBy(*keys, "product_id").agg(one().alias("_orders"), F.sum("quantity").alias("_units"))


def category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _orders_by_product(orders)
    cat = products.select(F.col("id").alias("product_id"), "category", "price")
    return (
        per_product.join(cat, "product_id")
        .groupBy("category")
        .agg(
            F.sum("_orders").cast("long").alias("orders"),
            F.sum("_units").alias("total_quantity"),
            F.sum(F.col("_units") * F.col("price")).alias("revenue"),
        )
    )


def monthly_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _orders_by_product(orders.withColumn("month", year_month("date")), "month")
    cat = products.select(F.col("id").alias("product_id"), "category", "price")
    return (
        per_product.join(cat, "product_id")
        .groupBy("month", "category")
        .agg(F.sum("_orders").cast("long").alias("orders"), F.sum(F.col("_units") * F.col("price")).alias("revenue"))
    )


def shipments_per_order(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    per_order = shipments.groupBy(F.col("order_id").alias("id")).agg(one().alias("_n"))
    counted = orders.select("id").join(per_order, "id", "left").select(
        F.coalesce("_n", F.lit(0)).cast("long").alias("shipment_count")
    )
    return counted.groupBy("shipment_count").agg(one().alias("orders"))


def top_per_group(df: DataFrame, group: str, value: str, key: str, k: int = 5) -> DataFrame:
    """The ``k`` largest ``value`` rows in each ``group``, ties to the smaller ``key``.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so at most ``k`` rows per group and input partition move.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_customers_per_month(orders: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    units = orders.groupBy(year_month("date").alias("month"), "customer_id").agg(F.sum("quantity").alias("total_spent"))
    named = customers.filter(F.col("name").isNotNull()).select(F.col("id").alias("customer_id"), "name")
    joined = units.join(named, "customer_id")
    return top_per_group(joined, "month", "total_spent", "customer_id", k).select(
        "month", "rank", "customer_id", "name", "total_spent"
    )


def top_products_per_category(orders: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    revenue = product_revenue(orders, products)
    cat = products.select(F.col("id").alias("product_id"), "category")
    return top_per_group(revenue.join(cat, "product_id"), "category", "total_revenue", "product_id", k).select(
        "category", "rank", "product_id", "name", "total_revenue"
    )


def refund_reason_by_category(refunds: DataFrame, products: DataFrame) -> DataFrame:
    per_product = (
        refunds.filter(F.col("reason").isNotNull())
        .groupBy("product_id", "reason")
        .agg(one().alias("_n"), F.sum("refund_amount").alias("_amount"))
    )
    cat = products.select(F.col("id").alias("product_id"), "category")
    return (
        per_product.join(cat, "product_id")
        .groupBy("category", "reason")
        .agg(F.sum("_n").cast("long").alias("total_returns"), F.sum("_amount").alias("total_refund_amount"))
    )


def _status_counts():
    return [
        one().alias("total_shipments"),
        F.count_if(F.col("status") == "Delivered").alias("on_time_deliveries"),
        F.count_if(F.col("status") == "Delayed").alias("delayed_shipments"),
        F.count_if(F.col("status") == "Unknown").alias("undelivered_shipments"),
    ]


def carrier_monthly_performance(shipments: DataFrame) -> DataFrame:
    shipped = to_business_date("shipment_date")
    return (
        shipments.filter(shipped.isNotNull())
        .groupBy("carrier", year_month(shipped).alias("month"))
        .agg(*_status_counts())
    )


def delivery_days(shipments: DataFrame) -> DataFrame:
    """Valid shipments whose two dates read, delivery not before shipment, with whole days between."""
    shipped = to_business_date("shipment_date")
    delivered = to_business_date("delivery_date")
    days = F.datediff(delivered, shipped)
    return shipments.select("carrier", days.alias("days")).filter(F.col("days") >= 0)


def avg_delivery_time(shipments: DataFrame) -> DataFrame:
    """Per carrier present in the valid shipments: mean delivery days over measured rows."""
    shipped = to_business_date("shipment_date")
    delivered = to_business_date("delivery_date")
    days = F.datediff(delivered, shipped)
    measured = F.when(days >= 0, days)
    return shipments.groupBy("carrier").agg(
        F.avg(measured).alias("average_delivery_time"),
        F.count(measured).alias("measured_shipments"),
    )


def approx_delivery_quantiles(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile delivery days per carrier (rank error 1/accuracy)."""
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (
        delivery_days(shipments)
        .groupBy("carrier")
        .agg(one().alias("measured_shipments"), q.alias("_q"))
        .select(
            "carrier", "measured_shipments",
            F.col("_q")[0].cast("double").alias("p50_days"),
            F.col("_q")[1].cast("double").alias("p90_days"),
        )
    )


def approx_distinct_customers_daily(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per order date."""
    return orders.groupBy("date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers")
    )


def approx_heavy_products(orders: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all valid orders, with their share.

    Per-product counts are exact and partially aggregated; the total is a
    one-row aggregate attached by a broadcast join, so nothing is sampled
    and no single task sees more than the per-product counts of its
    partition.
    """
    counts = orders.groupBy("product_id").agg(one().alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total")).withColumn("_k", F.lit(0))
    joined = counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return joined.select("product_id", (F.col("_n") / F.col("_total")).alias("share")).filter(
        F.col("share") >= threshold
    )
