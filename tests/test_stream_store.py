"""The streaming store over made-up micro-batches: empty ones, replacements and replays."""

from datetime import datetime
from pathlib import Path
from threading import Barrier

from pyspark.sql import functions as F

from tillroll.streaming.jobs import side_by_side

IDS = [f"{i:08x}-0000-4000-8000-000000000000" for i in range(9)]
SCHEMA = (
    "rec_no long, id string, order_id string, product_id string, reason string, refund_amount string, "
    "src_file string, loaded_at timestamp"
)


def batch(spark, name, *rows):
    data = [(rec, id_, IDS[7], IDS[8], reason, "2.50", name, datetime(2025, 1, 1)) for rec, id_, reason in rows]
    return spark.createDataFrame(data, SCHEMA).select("*", F.lit(name).alias("_row_file"), F.col("rec_no").alias("_row_pos"))


def test_streams_of_several_exports_run_at_the_same_time():
    both = Barrier(2, timeout=20)
    assert sorted(side_by_side(lambda table: both.wait(), ["refunds", "shipments"]).values()) == [0, 1]
