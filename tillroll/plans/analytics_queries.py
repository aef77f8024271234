"""Entry points for analytics over the valid tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import analytics as A
from tillroll.operators import delivery as D
from tillroll.operators import segments as SG
from tillroll.operators import timeseries as TS
from tillroll.operators.metrics import refund_reason_canonical
from tillroll.operators.order_facts import order_facts
from tillroll.operators.product_history import product_history
from tillroll.plans.tables import Tables
from tillroll.session import job_path
from tillroll.sources.raw import table_path


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def run_customer_order_summary(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.customer_order_summary(t.valid("customers"), t.valid("shop_orders"), t.valid("products"))


def run_customers_without_orders(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.customers_without_orders(t.valid("customers"), t.valid("shop_orders"))


def run_unshipped_orders(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.unshipped_orders(t.valid("shop_orders"), t.valid("shipments"))


def run_refund_rate_by_product(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.refund_rate_by_product(t.valid("shop_orders"), t.valid("products"), t.valid("refunds"))


def run_refunds_by_carrier(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.refunds_by_carrier(t.valid("refunds"), t.valid("shipments"))


def run_category_revenue(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.category_revenue(t.valid("shop_orders"), t.valid("products"))


def run_monthly_category_revenue(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.monthly_category_revenue(t.valid("shop_orders"), t.valid("products"))


def run_shipments_per_order(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.shipments_per_order(t.valid("shop_orders"), t.valid("shipments"))


def run_top_customers_per_month(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.top_customers_per_month(t.valid("shop_orders"), t.valid("customers"))


def run_top_products_per_category(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.top_products_per_category(t.valid("shop_orders"), t.valid("products"))


def run_refund_reason_by_category(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return A.refund_reason_by_category(t.valid("refunds"), t.valid("products"))


def run_carrier_monthly_performance(spark, data_dir) -> DataFrame:
    return A.carrier_monthly_performance(_t(spark, data_dir).valid("shipments"))


def run_avg_delivery_time(spark, data_dir) -> DataFrame:
    return A.avg_delivery_time(_t(spark, data_dir).valid("shipments"))


def run_approx_delivery_quantiles(spark, data_dir) -> DataFrame:
    return A.approx_delivery_quantiles(_t(spark, data_dir).valid("shipments"))


def run_approx_distinct_customers_daily(spark, data_dir) -> DataFrame:
    return A.approx_distinct_customers_daily(_t(spark, data_dir).valid("shop_orders"))


def run_approx_heavy_products(spark, data_dir) -> DataFrame:
    return A.approx_heavy_products(_t(spark, data_dir).valid("shop_orders"))


def _daily(t: Tables) -> DataFrame:
    return TS.daily_metrics(t.valid("shop_orders"), t.valid("products"), t.valid("shipments"), t.valid("refunds"))


def run_daily_metrics(spark, data_dir) -> DataFrame:
    return _daily(_t(spark, data_dir))


def run_daily_metric_anomalies(spark, data_dir) -> DataFrame:
    return TS.zscore_anomalies(_daily(_t(spark, data_dir)), TS.METRICS)


def run_running_daily_revenue(spark, data_dir) -> DataFrame:
    t = _t(spark, data_dir)
    return TS.running_daily_revenue(t.valid("shop_orders"), t.valid("products"))


def run_daily_spend_forecast(spark, data_dir) -> DataFrame:
    return TS.forecast(_daily(_t(spark, data_dir)), TS.METRICS)


def run_customer_segments(spark, data_dir) -> DataFrame:
    return SG.customer_segments(run_customer_order_summary(spark, data_dir))


def run_customer_identity_clusters(spark, data_dir) -> DataFrame:
    from tillroll.operators.identity import identity_clusters

    return identity_clusters(_t(spark, data_dir).valid("customers"))


def run_refund_risk_model(spark, data_dir) -> DataFrame:
    from tillroll.operators.risk import refund_risk_scores

    t = _t(spark, data_dir)
    return refund_risk_scores(t.valid("shop_orders"), t.valid("products"), t.valid("shipments"), t.valid("refunds"))


def run_carrier_delivery_sla(spark, data_dir) -> DataFrame:
    return D.carrier_delivery_sla(_t(spark, data_dir).valid("shipments"))


def run_promised_delivery_rate(spark, data_dir) -> DataFrame:
    promises = spark.read.parquet(table_path(data_dir, "delivery_promises"))
    return D.promised_delivery_rate(_t(spark, data_dir).valid("shipments"), promises)


def run_refund_reason_canonical(spark, data_dir) -> DataFrame:
    return refund_reason_canonical(_t(spark, data_dir).valid("refunds"))


def _replaced(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` in place of the previous run's table, and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_order_facts(spark, data_dir) -> DataFrame:
    """Write one row per valid order with everything known about it; a rerun replaces the table."""
    t = _t(spark, data_dir)
    tables = (t.valid(name) for name in ("shop_orders", "customers", "products", "shipments", "refunds"))
    return _replaced(order_facts(*tables), job_path(spark, "order_facts", data_dir))


def run_product_history(spark, data_dir) -> DataFrame:
    """Write all versions of all products; a rerun over the same files gives the same table."""
    return _replaced(product_history(_t(spark, data_dir).raw("products")), job_path(spark, "product_history", data_dir))
