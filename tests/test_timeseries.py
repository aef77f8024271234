"""Daily series and carrier figures on small made-up tables with values worked out by hand."""

from datetime import date, timedelta

import pytest

from tillroll.operators.metrics import carrier_rates, carriers_by_volume
from tillroll.operators.timeseries import daily_metrics, running_daily_revenue, zscore_anomalies

DAY = date(2024, 1, 1)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [("a", "p", 3.0, DAY), ("b", "unknown", 9.0, DAY + timedelta(2)), ("c", "p", 1.0, DAY + timedelta(2))]
    return spark.createDataFrame(rows, "id string, product_id string, quantity double, date date")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("p", 2.0)], "id string, price double")


def test_empty_days_have_no_delivery_rate_but_zero_amounts(spark, orders, products):
    shipments = spark.createDataFrame([("a", "Delivered"), ("a", "Shipped"), ("gone", "Delivered")], "order_id string, status string")
    refunds = spark.createDataFrame([("b", 4.5), ("b", 1.0), ("gone", 7.0)], "order_id string, refund_amount double")
    rows = daily_metrics(orders, products, shipments, refunds).orderBy("date").collect()
    assert [tuple(r) for r in rows] == [
        (DAY, 6.0, 50.0, 0.0), (DAY + timedelta(1), 0.0, None, 0.0), (DAY + timedelta(2), 2.0, None, 5.5),
    ]
    assert daily_metrics(orders.limit(0), products, shipments, refunds).isEmpty()


def test_running_revenue_covers_empty_days(orders, products):
    rows = running_daily_revenue(orders, products).orderBy("date").collect()
    assert [(r.revenue, r.cumulative_revenue) for r in rows] == [(6.0, 6.0), (0.0, 6.0), (2.0, 8.0)]
    assert rows[2].avg_7d == pytest.approx(8 / 3)


def test_anomalies_skip_nulls_and_constant_series(spark):
    rows = [(DAY + timedelta(i), 10.0 if i == 4 else 0.0, 5.0) for i in range(10)] + [(DAY + timedelta(10), None, 5.0)]
    series = spark.createDataFrame(rows, "date date, spend double, refunds double")
    found = {(r.metric, r.date): r for r in zscore_anomalies(series, ["spend", "refunds"]).collect()}
    assert len(found) == 22
    assert [k for k, r in found.items() if r.is_anomaly] == [("spend", DAY + timedelta(4))]
    assert found["spend", DAY + timedelta(4)].z_score == pytest.approx(3.0)
    assert found["spend", DAY + timedelta(10)].z_score is None and found["refunds", DAY].z_score is None


def test_carrier_rates_and_ranks(spark):
    performance = spark.createDataFrame(
        [("UPS", 4, 3, 0, 1), ("DHL", 8, 2, 6, 0), ("FedEx", 4, 0, 4, 0)],
        "carrier string, total_shipments long, on_time_deliveries long, delayed_shipments long, undelivered_shipments long",
    )
    rates = {r.carrier: (r.on_time_delivery_rate, r.lost_packages_rate, r.on_time_pct, r.lost_pct)
             for r in carrier_rates(performance).collect()}
    assert rates == {"UPS": (0.75, 0.25, 75.0, 25.0), "DHL": (0.25, 0.0, 25.0, 0.0), "FedEx": (0.0, 0.0, 0.0, 0.0)}
    assert [tuple(r) for r in carriers_by_volume(performance).orderBy("rank").collect()] == [
        (1, "DHL", 8), (2, "FedEx", 4), (3, "UPS", 4),
    ]
