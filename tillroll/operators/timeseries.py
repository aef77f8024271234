"""Daily series by order date: metrics, z-score anomalies, running totals, forecasts.

A daily series has one row per calendar day between the first and last
valid order date, so its size is bounded by the date span, not by the
data volume.  The facts behind it are aggregated per day (and per product
for spend) before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["spend", "shipping_performance", "refunds"]


def calendar(orders: DataFrame) -> DataFrame:
    """Every date from the earliest to the latest valid order date."""
    bounds = orders.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    return bounds.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def daily_spend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per order date over orders whose product is a valid product."""
    per_product = orders.groupBy("date", "product_id").agg(F.sum("quantity").alias("_units"))
    prices = products.select(F.col("id").alias("product_id"), "price")
    return (
        per_product.join(prices, "product_id")
        .groupBy("date")
        .agg(F.sum(F.col("_units") * F.col("price")).alias("spend"))
    )


def daily_metrics(orders: DataFrame, products: DataFrame, shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Gap-free daily spend, percent of shipments delivered, and refunded amount by order date."""
    order_dates = orders.select(F.col("id").alias("order_id"), "date")
    ship = (
        shipments.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == "Delivered").alias("_delivered"))
        .join(order_dates, "order_id")
        .groupBy("date")
        .agg((F.sum("_delivered") * 100.0 / F.sum("_n")).alias("shipping_performance"))
    )
    refunded = (
        refunds.groupBy("order_id")
        .agg(F.sum("refund_amount").alias("_amount"))
        .join(order_dates, "order_id")
        .groupBy("date")
        .agg(F.sum("_amount").alias("refunds"))
    )
    return (
        calendar(orders)
        .join(daily_spend(orders, products), "date", "left")
        .join(ship, "date", "left")
        .join(refunded, "date", "left")
        .select(
            "date",
            F.coalesce("spend", F.lit(0.0)).alias("spend"),
            "shipping_performance",
            F.coalesce("refunds", F.lit(0.0)).alias("refunds"),
        )
    )


def zscore_anomalies(series: DataFrame, metrics: list[str], threshold: float = 2.5) -> DataFrame:
    """Long form (date, metric, value, z_score, is_anomaly) with population-deviation z-scores.

    Nulls are ignored by the statistics and never flagged; a constant
    series (deviation 0) flags nothing.  The statistics table has one row
    per metric and is broadcast.
    """
    long = series.unpivot(["date"], metrics, "metric", "value")
    stats = long.groupBy("metric").agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std"))
    z = F.when(F.col("value").isNotNull() & (F.col("_std") != 0), (F.col("value") - F.col("_mean")) / F.col("_std"))
    return long.join(F.broadcast(stats), "metric").select(
        "date", "metric", "value", z.alias("z_score"), F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly")
    )


def running_daily_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Daily revenue, its running total and the trailing seven-day mean over the calendar."""
    series = calendar(orders).join(daily_spend(orders, products), "date", "left").select(
        "date", F.coalesce("spend", F.lit(0.0)).alias("revenue")
    )
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    week = Window.orderBy("date").rowsBetween(-6, 0)
    return series.select(
        "date", "revenue",
        F.sum("revenue").over(upto).alias("cumulative_revenue"),
        F.avg("revenue").over(week).alias("avg_7d"),
    )


FORECAST_SCHEMA = "metric string, date date, forecast double, lower double, upper double"


def _fit_and_project(horizon: int, z: float):
    def project(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.dropna(subset=["value"]).sort_values("date")
        metric = pdf["metric"].iloc[0] if len(pdf) else None
        if len(pdf) == 0:
            return pd.DataFrame(columns=["metric", "date", "forecast", "lower", "upper"])
        dates = pd.to_datetime(pdf["date"])
        t = (dates - dates.iloc[0]).dt.days.to_numpy(dtype=float)
        y = pdf["value"].to_numpy(dtype=float)
        slope, intercept = np.polyfit(t, y, 1) if len(np.unique(t)) > 1 else (0.0, float(y.mean()))
        resid = y - (intercept + slope * t)
        weekday = dates.dt.dayofweek.to_numpy()
        effect = {d: float(resid[weekday == d].mean()) for d in np.unique(weekday)}
        spread = float(np.std(resid - np.array([effect[d] for d in weekday])))
        future = pd.date_range(dates.iloc[-1] + pd.Timedelta(days=1), periods=horizon, freq="D")
        ft = (future - dates.iloc[0]).days.to_numpy(dtype=float)
        point = intercept + slope * ft + np.array([effect.get(d, 0.0) for d in future.dayofweek])
        return pd.DataFrame({
            "metric": metric, "date": future.date, "forecast": point,
            "lower": point - z * spread, "upper": point + z * spread,
        })

    return project


def forecast(series: DataFrame, metrics: list[str], horizon: int = 28, z: float = 1.96) -> DataFrame:
    """Linear trend plus day-of-week effect per metric, projected ``horizon`` days ahead.

    Each metric's daily series (one row per day, so bounded by the date span)
    is one group of a grouped pandas map: least-squares trend over the day
    number, mean residual per weekday, and a band of ± ``z`` residual
    standard deviations.  Returns (metric, date, forecast, lower, upper).
    """
    long = series.unpivot(["date"], metrics, "metric", "value")
    return long.groupBy("metric").applyInPandas(_fit_and_project(horizon, z), FORECAST_SCHEMA)
