"""Entry points for the validation job's tables and the report's metrics.

Each ``run_*`` function reads the raw exports under ``data_dir`` and returns
the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import metrics as M
from tillroll.operators.validation import clean_customers, clean_orders, clean_products, clean_refunds, clean_shipments
from tillroll.plans.tables import Tables
from tillroll.sources.raw import read_raw


def run_clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(read_raw(spark, data_dir, "customers"))


def run_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_products(read_raw(spark, data_dir, "products"))


def run_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(read_raw(spark, data_dir, "shop_orders"))


def run_clean_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_shipments(read_raw(spark, data_dir, "shipments"))


def run_clean_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_refunds(read_raw(spark, data_dir, "refunds"))


def run_valid_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.valid_names(Tables(spark, data_dir).valid("customers"))


def run_data_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.invalid_record_counts(Tables(spark, data_dir).all_raw)


def run_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.customer_spend(t.valid("shop_orders"), t.valid("customers"))


def run_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.top_customers(t.valid("shop_orders"), t.valid("customers"))


def run_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.product_revenue(t.valid("shop_orders"), t.valid("products"))


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return M.top_products(t.valid("shop_orders"), t.valid("products"))


def run_shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.shipping_performance(Tables(spark, data_dir).valid("shipments"))


def run_refund_reason_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.refund_reason_analysis(Tables(spark, data_dir).valid("refunds"))


def run_carrier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.carrier_rates(M.shipping_performance(Tables(spark, data_dir).valid("shipments")))


def run_carriers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.carriers_by_volume(M.shipping_performance(Tables(spark, data_dir).valid("shipments")))


def run_refund_reasons_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.refund_reasons_ranked(M.refund_reason_analysis(Tables(spark, data_dir).valid("refunds")))
