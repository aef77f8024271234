"""Analytics and foreign-key checks against reference SQL in DuckDB."""

import pytest

from tillroll.plans import analytics_queries as A
from tillroll.plans import quality_queries as QQ
from tillroll.plans import report_sql as S

from .duck import assert_same, connect

CASES = [
    (A.run_customers_without_orders, S.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (A.run_unshipped_orders, S.UNSHIPPED_ORDERS_SQL),
    (A.run_category_revenue, S.CATEGORY_REVENUE_SQL),
    (A.run_shipments_per_order, S.SHIPMENTS_PER_ORDER_SQL),
    (QQ.run_foreign_key_violations, S.FOREIGN_KEY_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, run, sql):
    assert_same(run(spark, small_dir), connect(small_dir), sql)
