"""Validation tables and report metrics against reference SQL in DuckDB."""

import os

import pytest

from tillroll.plans import report_queries as Q
from tillroll.plans import report_sql as S

from .duck import assert_same, connect

CASES = [
    (Q.run_clean_customers, S.VALID_CUSTOMERS_SQL),
    (Q.run_clean_products, S.VALID_PRODUCTS_SQL),
    (Q.run_clean_orders, S.VALID_ORDERS_SQL),
    (Q.run_clean_shipments, S.VALID_SHIPMENTS_SQL),
    (Q.run_clean_refunds, S.VALID_REFUNDS_SQL),
    (Q.run_valid_names, S.VALID_NAMES_SQL),
    (Q.run_customer_spend, S.CUSTOMER_SPEND_SQL),
    (Q.run_top_customers, S.TOP_CUSTOMERS_SQL),
    (Q.run_product_revenue, S.PRODUCT_REVENUE_SQL),
    (Q.run_top_products, S.TOP_PRODUCTS_SQL),
    (Q.run_shipping_performance, S.SHIPPING_PERFORMANCE_SQL),
    (Q.run_refund_reason_analysis, S.REFUND_REASON_ANALYSIS_SQL),
    (Q.run_data_quality_metrics, S.DATA_QUALITY_METRICS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, run, sql):
    assert_same(run(spark, small_dir), connect(small_dir), sql)


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, data_root, run, sql):
    """The small table copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables in the test data folder")
    assert_same(run(spark, odd), connect(odd), sql)
