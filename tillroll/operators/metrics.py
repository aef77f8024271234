"""Business and data-quality metrics of the report.

Every metric reads the *valid* tables produced by
:mod:`tillroll.operators.validation`.  Two project definitions are kept on
purpose and named as the report names them:

* "spend" of a customer is the number of **units** ordered, not money;
* an "on time" delivery is a shipment with status ``Delivered`` and an
  "undelivered" (lost) one has status ``Unknown``; no dates are compared.

Joins between orders and their parents aggregate the orders first (per
customer or per product), so a hot key such as the marketplace guest account
or a best-selling product is collapsed by partial aggregation before any
shuffle, and the join then sees one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import folded_text
from tillroll.operators.ordering import global_positions
from tillroll.sources.raw import RAW_TABLES

# Report field holding each table's invalid-record count.
INVALID_FIELDS = {
    "customers": "invalid_customers_records",
    "products": "invalid_products_records",
    "shop_orders": "invalid_orders_records",
    "shipments": "invalid_shipments_records",
    "refunds": "invalid_returns_records",
}


def customer_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Units ordered per valid, named customer with at least one valid order."""
    units = orders.groupBy("customer_id").agg(F.sum("quantity").alias("total_spent"))
    named = customers.filter(F.col("name").isNotNull()).select(F.col("id").alias("customer_id"), "name")
    return units.join(named, "customer_id").select("customer_id", "name", "total_spent")


def product_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue (quantity × price) per valid, named product; refunds are not subtracted.

    Quantities are summed per product before the join: with one price per
    product, sum(q × p) = p × sum(q).
    """
    units = orders.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    named = products.filter(F.col("name").isNotNull()).select(F.col("id").alias("product_id"), "name", "price")
    return units.join(named, "product_id").select(
        "product_id", "name", (F.col("_units") * F.col("price")).alias("total_revenue")
    )


def top_k(df: DataFrame, value: str, key: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties to the smaller ``key``, ranked 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best ``k``), so only ``k`` rows per partition travel; the ranking
    window then runs over at most ``k`` rows.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *df.columns
    )


def top_customers(orders: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The report's top customers by total spend (units), ranked."""
    return top_k(customer_spend(orders, customers), "total_spent", "customer_id", k)


def top_products(orders: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The report's top products by revenue, ranked."""
    return top_k(product_revenue(orders, products), "total_revenue", "product_id", k)


def shipping_performance(shipments: DataFrame) -> DataFrame:
    """Per carrier: all shipments, Delivered ("on time"), Delayed and Unknown ("undelivered")."""
    return shipments.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("status") == "Delivered").alias("on_time_deliveries"),
        F.count_if(F.col("status") == "Delayed").alias("delayed_shipments"),
        F.count_if(F.col("status") == "Unknown").alias("undelivered_shipments"),
    )


def refund_reason_analysis(refunds: DataFrame) -> DataFrame:
    """Per exact reason text: number of refunds and total amount; null reasons are left out."""
    return (
        refunds.filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("total_returns"), F.sum("refund_amount").alias("total_refund_amount"))
    )


def refund_reason_canonical(refunds: DataFrame) -> DataFrame:
    """Refund counts and amounts per reason, spellings that differ in case or white space taken as one."""
    return (
        refunds.filter("reason IS NOT NULL")
        .groupBy(folded_text("reason").alias("normalized_reason"))
        .agg(F.count(F.lit(1)).alias("total_returns"), F.sum("refund_amount").alias("total_refund_amount"))
    )


def valid_names(customers: DataFrame) -> DataFrame:
    """Every valid customer's id (as ``uuid``) and name, null names included."""
    return customers.select(F.col("id").alias("uuid"), "name")


def data_quality_metrics(raw: dict[str, DataFrame], valid: dict[str, DataFrame]) -> DataFrame:
    """One row: raw rows minus valid rows per table, so later duplicates count as invalid."""
    parts = [raw[t].select(F.lit(t).alias("t"), F.lit(1).alias("d")) for t in RAW_TABLES]
    parts += [valid[t].select(F.lit(t).alias("t"), F.lit(-1).alias("d")) for t in RAW_TABLES]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return tagged.agg(
        *[F.coalesce(F.sum(F.when(F.col("t") == t, F.col("d"))), F.lit(0)).cast("long").alias(INVALID_FIELDS[t])
          for t in RAW_TABLES]
    )


def carrier_rates(performance: DataFrame) -> DataFrame:
    """On-time (Delivered) and lost (Unknown) shares of each carrier's shipments."""
    on_time = F.try_divide(F.col("on_time_deliveries").cast("double"), F.col("total_shipments"))
    lost = F.try_divide(F.col("undelivered_shipments").cast("double"), F.col("total_shipments"))
    return performance.select(
        "carrier",
        "total_shipments",
        on_time.alias("on_time_delivery_rate"),
        lost.alias("lost_packages_rate"),
        (on_time * 100).alias("on_time_pct"),
        (lost * 100).alias("lost_pct"),
    )


def ranked(df: DataFrame, by: list, keep: list[str]) -> DataFrame:
    """Dense 1..n positions in the given order over a small, already aggregated table."""
    return df.select(F.row_number().over(Window.orderBy(*by)).cast("int").alias("rank"), *keep)


def carriers_by_volume(performance: DataFrame) -> DataFrame:
    """Carriers ranked by shipment count, largest first, ties to the smaller name."""
    return ranked(performance, [F.col("total_shipments").desc(), F.col("carrier").asc()], ["carrier", "total_shipments"])


def refund_reasons_ranked(analysis: DataFrame) -> DataFrame:
    """Reasons ranked by number of returns, fewest first, ties to the smaller text.

    Reasons are free text, so their number grows with the data; the ranking
    is computed without gathering them in one task.
    """
    order = [F.col("total_returns").asc(), F.col("reason").asc()]
    return global_positions(analysis, order, "rank").select("rank", "reason", "total_returns", "total_refund_amount")


def invalid_record_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """The data-quality row computed from the raw exports alone, one pass per table.

    A table's valid row count is the number of distinct ids among rows that
    pass every rule (deduplication keeps exactly one row per such id), so no
    deduplicated table has to be built just to be counted.
    """
    from tillroll.operators.validation import TABLE_RULES

    parts = []
    for t in RAW_TABLES:
        ok = F.lit(True)
        for _, fn in TABLE_RULES[t].rules:
            ok = ok & fn()
        parts.append(raw[t].agg(
            F.lit(t).alias("t"),
            (F.count(F.lit(1)) - F.count_distinct(F.when(ok, F.col("id")))).alias("n"),
        ))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    return tagged.agg(
        *[F.coalesce(F.sum(F.when(F.col("t") == t, F.col("n"))), F.lit(0)).cast("long").alias(INVALID_FIELDS[t])
          for t in RAW_TABLES]
    )
