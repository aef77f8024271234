"""Rows that once went wrong, on small made-up exports."""

from datetime import datetime

from pyspark.sql import functions as F

from tillroll.operators.delivery import carrier_delivery_sla, promised_delivery_rate
from tillroll.operators.metrics import refund_reason_canonical
from tillroll.operators.order_facts import order_facts
from tillroll.operators.ordering import global_positions
from tillroll.operators.product_history import product_history
from tillroll.operators.validation import keep_first
from tillroll.plans.repair_job import repair_refunds
from tillroll.sources.csv import read_written_csv, write_csv
from tillroll.sources.report_json import read_documents

IDS = [f"{i:08x}-0000-4000-8000-000000000000" for i in range(9)]
NOON = datetime(2025, 3, 1, 12)


def test_repaired_refunds_need_a_reason_or_none(spark):
    reasons = ["Damaged", "??", None, "  ", "NA", "Damaged"]
    rows = [(i, IDS[1], IDS[2], IDS[3], r, "$12.34", "f", NOON) for i, r in enumerate(reasons)]
    schema = "rec_no long, id string, order_id string, product_id string, reason string, refund_amount string, src_file string, loaded_at timestamp"
    parents = [spark.createDataFrame([(i,)], "id string") for i in (IDS[2], IDS[3])]
    found = repair_refunds(spark.createDataFrame(rows, schema), *parents).collect()
    assert sorted((r.rec_no, r.reason, r.refund_amount) for r in found if r.reason) == [(0, "Damaged", 1234.0), (5, "Damaged", 1234.0)]
    assert {r.rec_no for r in found if r.reason is None} == {2, 4}


def test_written_csv_tells_empty_from_missing(spark, scratch):
    rows = [("1", "", None), ("2", ' a "b", c ', "x"), ("3", None, "")]
    write_csv(spark.createDataFrame(rows, "id string, a string, b string"), f"{scratch}/out")
    assert sorted(map(tuple, read_written_csv(spark, f"{scratch}/out").collect())) == rows


def test_positions_have_no_gaps_and_follow_the_order(spark):
    df = spark.range(200_000).select((F.xxhash64("id")).alias("key"), F.lit("kept").alias("other")).repartition(16)
    found = global_positions(df, [F.col("key")])
    stats = found.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(stats) == (1, 200_000, 200_000)
    pairs = [tuple(r) for r in found.select("key", "position").sample(0.01, seed=1).collect()]
    assert [p for _, p in sorted(pairs)] == sorted(p for _, p in pairs)


def test_bare_nan_is_null_and_quoted_nan_stays(spark, scratch):
    spark.createDataFrame([('{"a": NaN, "b": "size, NaN, \\"wrong"}',), ('{"a": [1, -NaN]}',)], "value string").coalesce(1).write.text(f"{scratch}/docs")
    found = {r.doc for r in read_documents(spark, f"{scratch}/docs").collect()}
    assert found == {'{"a": null, "b": "size, NaN, \\"wrong"}', '{"a": [1, null]}'}


def test_deliveries_within_limits_and_promises(spark):
    rows = [(IDS[1], "UPS", "2025-01-01", "2025-01-03"), (IDS[1], "UPS", "2025-01-30", "2025-02-09"),
            (IDS[2], "UPS", "2025-01-05", "2025-01-04"), (IDS[2], "DHL", "2025-01-05", None)]
    shipments = spark.createDataFrame(rows, "order_id string, carrier string, shipment_date string, delivery_date string")
    assert [tuple(r) for r in carrier_delivery_sla(shipments).collect()] == [("UPS", "2025-01", 2, 0.5, 0.5, 1.0)]
    promises = spark.createDataFrame([(2, IDS[1], "2025-03-01"), (1, IDS[1], "2025-01-03"), (0, IDS[1], "soon")],
                                     "rec_no long, order_id string, promised_date string")
    assert [tuple(r) for r in promised_delivery_rate(shipments, promises).collect()] == [("UPS", 2, 1, 0.5)]


def test_reasons_that_differ_in_case_and_space_are_one(spark):
    refunds = spark.createDataFrame([("Wrong  Size", 1.0), ("wrong size ", 2.0), (None, 4.0), (" ", 8.0)], "reason string, refund_amount double")
    assert sorted(map(tuple, refund_reason_canonical(refunds).collect())) == [("", 1, 8.0), ("wrong size", 2, 3.0)]


def test_order_facts_never_multiply(spark):
    orders = spark.createDataFrame([("o1", None, "c1", "p1", 2.0), ("o2", None, "c9", "p9", 1.0)],
                                   "id string, date date, customer_id string, product_id string, quantity double")
    customers = spark.createDataFrame([("c1", "Ann")], "id string, name string")
    products = spark.createDataFrame([("p1", "Lamp", "Furniture", 5.0)], "id string, name string, category string, price double")
    shipments = spark.createDataFrame([("o1", "Delivered"), ("o1", "Shipped")], "order_id string, status string")
    refunds = spark.createDataFrame([("o1", 1.0), ("o1", 2.0), ("o1", 3.0)], "order_id string, refund_amount double")
    found = {r.order_id: r for r in order_facts(orders, customers, products, shipments, refunds).collect()}
    assert (found["o1"].shipments, found["o1"].delivered, found["o1"].refunds, found["o1"].refunded_amount) == (2, True, 3, 6.0)
    assert (found["o1"].revenue, found["o1"].customer_name) == (10.0, "Ann")
    assert (found["o2"].shipments, found["o2"].delivered, found["o2"].refunds, found["o2"].revenue) == (0, False, 0, None)


def test_product_versions_open_only_on_change(spark):
    times = [NOON.replace(hour=h) for h in (1, 2, 3, 4)]
    prices = ["5.0", "5.0", "6.0", "5.0"]
    rows = [(i, IDS[1], "Lamp", "Furniture", p, "3", "f", t) for i, (p, t) in enumerate(zip(prices, times))]
    schema = "rec_no long, id string, name string, category string, price string, stock string, src_file string, loaded_at timestamp"
    found = product_history(spark.createDataFrame(rows + rows[:1], schema)).orderBy("version").collect()
    assert [(r.version, r.price, r.valid_from, r.valid_to) for r in found] == [
        (1, 5.0, times[0], times[2]), (2, 6.0, times[2], times[3]), (3, 5.0, times[3], None)]


def test_first_rows_are_sorted_once_behind_the_shuffle(spark):
    rows = spark.createDataFrame([(3, "a", "x"), (1, "a", "y"), (1, "a", "y"), (2, None, "z"), (4, None, "w")], "rec_no long, id string, v string")
    first = keep_first(rows)
    assert sorted(tuple(r) for r in first.collect()) == [(1, "a", "y"), (2, None, "z")]
    plan = first._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" not in plan and first.columns == rows.columns
