"""Rejected rows that come back after repair, on made-up dirt and on the exports."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.plans.quality_queries import run_quarantine_rows
from tillroll.plans.replay_job import replay_refunds, replay_shipments, run_replay_quarantine
from tillroll.plans.tables import Tables
from tillroll.sources.raw import raw_schema

from .duck import rows_of

KEY = "00000000-0000-0000-0000-{:012d}".format
TIME = datetime(2024, 5, 1)


def rejected(spark, table, rows):
    df = spark.createDataFrame([(*r, "f", TIME) for r in rows], raw_schema(table))
    return df.withColumn("first_rule", F.lit("why"))


def test_shipments_come_back_once_and_only_if_valid(spark):
    rows = [
        (7, KEY(1), KEY(9), " ups! ", "Delivered", None, None),  # the later of two recovered rows
        (4, KEY(1) + "#", KEY(9), "fedex!", "Delayed", "2024-05-01 10:00:00", None),
        (5, KEY(2), KEY(9), "UPS", "delivered", None, None),  # repair changes no status
        (6, KEY(3), KEY(9), "ups", "Unknown", None, None),  # a valid row has this id
        (8, "#REF!", KEY(9), "ups", "Unknown", None, None),
    ]
    valid = spark.createDataFrame([(f" {KEY(3)}",)], "id string")
    (row,) = replay_shipments(rejected(spark, "shipments", rows), valid).collect()
    assert (row.rec_no, row.id, row.carrier, row.status, row.first_rule) == (4, KEY(1), "FedEx", "Delayed", "why")


def test_refunds_need_known_parents_and_get_their_amount_back(spark):
    rows = [
        (1, KEY(1), KEY(5), KEY(6), "Damaged!", "$1,234.50"),
        (2, KEY(2), KEY(7), KEY(6), "Damaged", "$5.00"),  # no such order
        (3, KEY(3), KEY(5), KEY(6), " ?? ", "$5.00"),
    ]
    valid, orders, products = (spark.createDataFrame([(KEY(i),)], "id string") for i in (0, 5, 6))
    (row,) = replay_refunds(rejected(spark, "refunds", rows), valid, orders, products).collect()
    assert (row.rec_no, row.reason, row.refund_amount) == (1, "Damaged", 1234.5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_rerun_recovers_no_row_twice(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    once = rows_of(run_replay_quarantine(spark, data_dir).collect())
    again = run_replay_quarantine(spark, data_dir)
    assert rows_of(again.collect()) == once and once
    assert again.groupBy("table_name", "id").count().filter("count > 1").isEmpty()
    rejected_rows = run_quarantine_rows(spark, data_dir).filter("first_rule <> 'duplicate_id'")
    assert again.join(rejected_rows, ["table_name", "rec_no", "first_rule"], "left_anti").isEmpty()
    kept = Tables(spark, data_dir).valid("shipments")
    assert again.filter("table_name = 'shipments'").join(kept, "id", "left_semi").isEmpty()
