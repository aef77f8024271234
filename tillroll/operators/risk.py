"""Refund risk: which valid orders get refunded, learned with Spark ML.

Label: an order is refunded when some valid refund names it.  Features come
from the order, its valid product and its valid shipments -- never from
refunds:

* quantity, log price, log order value, order weekday and month;
* product category (one-hot);
* number of shipments, whether any is Delivered, Delayed, Unknown or only
  Shipped, the carrier of the first shipment (one-hot);
* shipping lag (order date to shipment date) and delivery time in days,
  which carry the "late deliveries come back" signal;
* how many days after the order date the order row landed.

Orders whose ``rec_no`` is divisible by 10 are a fixed hold-out that is
never used for training; every valid order is scored.  Shipments are
aggregated per order before the join, so the feature table has one row
per order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.rules import to_business_date, utc_date

NUMERIC = [
    "quantity", "log_price", "log_value", "weekday", "month", "shipments", "any_delivered", "any_delayed",
    "any_unknown", "ship_lag", "delivery_days", "has_delivery", "load_lag", "price_known",
]


def order_features(orders: DataFrame, products: DataFrame, shipments: DataFrame) -> DataFrame:
    ship = shipments.select(
        "order_id", "carrier", "status", "rec_no",
        to_business_date("shipment_date").alias("_ship"), to_business_date("delivery_date").alias("_deliv"),
    ).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.max((F.col("status") == "Delivered").cast("int")).alias("any_delivered"),
        F.max((F.col("status") == "Delayed").cast("int")).alias("any_delayed"),
        F.max((F.col("status") == "Unknown").cast("int")).alias("any_unknown"),
        F.min("_ship").alias("_first_ship"),
        F.max("_deliv").alias("_last_delivery"),
        F.min_by("carrier", "rec_no").alias("carrier"),
    )
    prod = products.select(F.col("id").alias("product_id"), "price", "category")
    base = orders.select("id", "rec_no", "product_id", "quantity", "date", "loaded_at")
    joined = base.join(prod, "product_id", "left").join(ship.withColumnRenamed("order_id", "id"), "id", "left")
    delivery = F.datediff("_last_delivery", "date")
    return joined.select(
        "id", "rec_no",
        F.col("quantity").cast("double").alias("quantity"),
        F.log1p(F.coalesce("price", F.lit(0.0))).alias("log_price"),
        F.log1p(F.coalesce(F.col("price") * F.col("quantity"), F.lit(0.0))).alias("log_value"),
        F.dayofweek("date").cast("double").alias("weekday"),
        F.month("date").cast("double").alias("month"),
        F.coalesce("shipments", F.lit(0)).cast("double").alias("shipments"),
        F.coalesce("any_delivered", F.lit(0)).cast("double").alias("any_delivered"),
        F.coalesce("any_delayed", F.lit(0)).cast("double").alias("any_delayed"),
        F.coalesce("any_unknown", F.lit(0)).cast("double").alias("any_unknown"),
        F.coalesce(F.datediff("_first_ship", "date"), F.lit(-1)).cast("double").alias("ship_lag"),
        F.coalesce(delivery, F.lit(-1)).cast("double").alias("delivery_days"),
        F.col("_last_delivery").isNotNull().cast("double").alias("has_delivery"),
        F.datediff(utc_date("loaded_at"), "date").cast("double").alias("load_lag"),
        F.col("price").isNotNull().cast("double").alias("price_known"),
        F.coalesce("category", F.lit("none")).alias("category"),
        F.coalesce("carrier", F.lit("none")).alias("carrier"),
    )


def labelled(features: DataFrame, refunds: DataFrame) -> DataFrame:
    refunded = refunds.select(F.col("order_id").alias("id")).distinct().withColumn("label", F.lit(1.0))
    return features.join(refunded, "id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def is_holdout(rec_no: str = "rec_no"):
    return F.pmod(F.col(rec_no), F.lit(10)) == 0


def refund_model(max_iter: int = 40, seed: int = 7) -> Pipeline:
    stages = [
        StringIndexer(inputCols=["category", "carrier"], outputCols=["category_ix", "carrier_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_ix", "carrier_ix"], outputCols=["category_vec", "carrier_vec"]),
        VectorAssembler(inputCols=[*NUMERIC, "category_vec", "carrier_vec"], outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=4, seed=seed),
    ]
    return Pipeline(stages=stages)


def refund_risk_scores(orders: DataFrame, products: DataFrame, shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """(id, refund_probability) for every valid order, from a model trained without the hold-out."""
    data = labelled(order_features(orders, products, shipments), refunds).checkpoint()
    model = refund_model().fit(data.filter(~is_holdout()))
    scored = model.transform(data)
    return scored.select("id", vector_to_array("probability")[1].alias("refund_probability"))


def holdout_auc(scores: DataFrame, orders: DataFrame, refunds: DataFrame) -> float:
    """ROC AUC of the scores on the hold-out orders (for monitoring)."""
    truth = labelled(orders.select("id", "rec_no"), refunds)
    held = scores.join(truth.filter(is_holdout()), "id")
    return BinaryClassificationEvaluator(rawPredictionCol="refund_probability", labelCol="label").evaluate(held)
