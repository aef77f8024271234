"""Wins back rejected shipments and refunds whose text only needs repair.

Validation rejects a shipment by `` ups! ``, although that is plainly UPS.  The
replay takes the rejected rows, repairs their text as the repair job does and
judges them again.  A row that passes is recovered unless its id is already
among the valid rows; of several with one id, the first in the export counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.repair import scrub
from tillroll.operators.quality import quarantine
from tillroll.operators.validation import TABLE_RULES, keep_first, with_rule_flags
from tillroll.plans.repair_job import repair_refunds, repaired_shipment_text, rescale_minor_units
from tillroll.plans.tables import Tables
from tillroll.session import job_path
from tillroll.sources.raw import BUSINESS_COLUMNS, with_row_identity

RECOVERED = ["rec_no", "first_rule", "id", "order_id", "carrier", "status", "reason", "refund_amount"]


def new_rows(repaired: DataFrame, valid: DataFrame) -> DataFrame:
    """The first repaired row of each id that no valid row has once it is scrubbed, too."""
    known = valid.select(scrub("id").alias("id"))
    return keep_first(repaired.join(known, "id", "left_anti"))


def replay_shipments(rejected: DataFrame, valid: DataFrame) -> DataFrame:
    """Rejected shipments (with first_rule) that pass validation once repaired, with all their columns."""
    judged = with_rule_flags(repaired_shipment_text(rejected, "first_rule"), TABLE_RULES["shipments"], ("first_rule",))
    columns = ["rec_no", "first_rule", *BUSINESS_COLUMNS["shipments"], "src_file", "loaded_at"]
    return new_rows(judged.filter("_ok").select(columns), valid)


def replay_refunds(rejected: DataFrame, valid: DataFrame, order_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Rejected refunds (with first_rule) that the repair job would keep, with all their columns."""
    return new_rows(rescale_minor_units(repair_refunds(rejected, order_ids, product_ids, "first_rule")), valid)


def run_replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recovered shipments and refunds, replacing those of the run before, and list them."""
    t = Tables(spark, data_dir)

    def rejected(table: str) -> DataFrame:
        return quarantine(with_row_identity(spark, data_dir, table), table).filter("first_rule <> 'duplicate_id'")

    recovered = {
        "shipments": replay_shipments(rejected("shipments"), t.valid("shipments")),
        "refunds": replay_refunds(
            rejected("refunds"), t.valid("refunds"), t.raw("shop_orders").select("id"), t.raw("products").select("id")
        ),
    }
    dest, out = job_path(spark, "recovered", data_dir), None
    for table, rows in recovered.items():
        path = os.path.join(dest, table)
        rows.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path).withColumn("table_name", F.lit(table))
        out = written if out is None else out.unionByName(written, allowMissingColumns=True)
    return out.select("table_name", *RECOVERED)
