"""Streams that are stopped after each delivery and started again, against the batch queries."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.operators.metrics import top_products
from tillroll.operators.validation import clean_orders, clean_products, clean_shipments
from tillroll.sources.raw import raw_schema, read_raw
from tillroll.streaming.changes import stream_order_shipment_pairs, stream_top_products

from .duck import rows_of

KEY = "00000000-0000-0000-0000-{:012d}".format


def test_top_products_shrink_when_an_earlier_row_lands_late(spark, scratch):
    # Made-up orders: the second delivery replaces order 1 by an earlier row for another product.
    products = spark.createDataFrame([(KEY(i), f"P{i}", 10.0) for i in range(8)], "id string, name string, price double")
    deliveries = [
        [(5, 1, 0, "9"), (6, 2, 1, "4"), (6, 2, 1, "4")],
        [(3, 1, 2, "1"), (9, 2, 3, "50"), (10, 3, 4, "x")],
        [(5, 1, 0, "9"), (11, 4, 4, "4")],
    ]
    expected = [
        [(1, KEY(0), "P0", 90.0), (2, KEY(1), "P1", 40.0)],
        [(1, KEY(1), "P1", 40.0), (2, KEY(2), "P2", 10.0)],
        [(1, KEY(1), "P1", 40.0), (2, KEY(4), "P4", 40.0), (3, KEY(2), "P2", 10.0)],
    ]
    for number, (rows, best) in enumerate(zip(deliveries, expected)):
        data = [(n, KEY(o), KEY(0), KEY(p), q, "2024-05-01", "f", datetime(2024, 5, 1)) for n, o, p, q in rows]
        spark.createDataFrame(data, raw_schema("shop_orders")).coalesce(1).write.parquet(f"{scratch}/in/{number}")
        for _ in range(2):  # a start without new files changes nothing
            found = stream_top_products(spark, f"{scratch}/in", products, f"{scratch}/state")
            assert sorted(map(tuple, found.collect())) == best


def test_streams_follow_the_exports(spark, small_dir, scratch):
    orders, shipments = (read_raw(spark, small_dir, t) for t in ("shop_orders", "shipments"))
    products = clean_products(read_raw(spark, small_dir, "products"))
    for number, until in enumerate(("2024-10-01", "2030-01-01")):
        since = "2000-01-01" if number == 0 else "2024-10-01"
        for name, raw in (("o", orders), ("s", shipments)):
            new = raw.filter((F.col("loaded_at") >= since) & (F.col("loaded_at") < until))
            new.repartition(2).write.parquet(f"{scratch}/{name}/{number}")
        seen_orders, seen_shipments = (clean(raw.filter(F.col("loaded_at") < until)) for clean, raw in (
            (clean_orders, orders), (clean_shipments, shipments)))
        top = stream_top_products(spark, f"{scratch}/o", products, f"{scratch}/top", 1)
        expected = {r.rank: r for r in top_products(seen_orders, products).collect()}
        assert top.count() == len(expected)
        for r in top.collect():
            assert (r.product_id, r.total_revenue) == (expected[r.rank].product_id, pytest.approx(expected[r.rank].total_revenue))
        pairs = stream_order_shipment_pairs(spark, f"{scratch}/o", f"{scratch}/s", f"{scratch}/pairs", 1)
        joined = seen_shipments.withColumnRenamed("id", "shipment_id").join(
            seen_orders.select(F.col("id").alias("order_id"), F.col("date").alias("order_date")), "order_id"
        ).select(pairs.columns)
        assert rows_of(pairs.collect()) == rows_of(joined.collect())


def test_pairs_after_several_changes_at_once(spark, scratch):
    # Made-up rows: each delivery brings an earlier row for the same order and shipment, all read in one go.
    for n, day in ((9, 1), (7, 2), (5, 3), (3, 4)):
        order = (n, KEY(1), KEY(2), KEY(3), "1", f"2024-05-0{day}", "f", datetime(2024, 5, day))
        shipment = (n, KEY(4), KEY(1), "UPS", ["Shipped", "Delivered"][day % 2], None, None, "f", datetime(2024, 5, day))
        spark.createDataFrame([order], raw_schema("shop_orders")).write.mode("append").parquet(f"{scratch}/o")
        spark.createDataFrame([shipment], raw_schema("shipments")).write.mode("append").parquet(f"{scratch}/s")
    (pair,) = stream_order_shipment_pairs(spark, f"{scratch}/o", f"{scratch}/s", f"{scratch}/pairs", 1).collect()
    assert (pair.shipment_id, pair.order_id, pair.status, str(pair.order_date)) == (KEY(4), KEY(1), "Shipped", "2024-05-04")
