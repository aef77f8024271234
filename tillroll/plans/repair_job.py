"""The repair job: fix dirty shipment and refund text and write both as CSV.

Repair is independent of validation and applies different rules:

* every business value is scrubbed to ``a-zA-Z0-9:/ -`` after trimming;
* carrier spellings are mapped onto FedEx, UPS, DHL and USPS, then leading
  hyphens are removed (so ``-fedex`` stays lower case);
* shipment and delivery date text keeps ``0-9:/ -`` and loses its last three
  characters when longer than ten;
* shipments keep UUID-valid rows, first row per scrubbed id;
* refunds keep UUID-valid rows whose order and product ids occur among the
  **raw** order and product ids, with a non-blank reason and a positive
  amount read from the scrubbed text; they are **not** deduplicated;
* amounts are written divided by 100: scrubbing deletes the decimal point,
  so ``12.34`` becomes ``1234`` and is written as ``12.34``.  Amounts that
  did not have exactly two decimals are rescaled wrongly (``12.5`` gives
  1.25); the job documents this instead of guessing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.repair import repair_amount, repair_date_text, scrub, standardize_carrier
from tillroll.functions.rules import is_uuid
from tillroll.functions.text import has_text
from tillroll.operators.validation import keep_first
from tillroll.sources.csv import read_written_csv, write_csv
from tillroll.sources.raw import BUSINESS_COLUMNS, read_raw
from tillroll.session import job_path

SHIPMENT_COLUMNS = ["rec_no", *BUSINESS_COLUMNS["shipments"], "src_file", "loaded_at"]
REFUND_COLUMNS = ["rec_no", *BUSINESS_COLUMNS["refunds"], "src_file", "loaded_at"]


def repaired_shipment_text(raw: DataFrame, *more: str) -> DataFrame:
    """All shipments with scrubbed values, standard carriers and trimmed date text, and the columns in ``more`` as they are."""
    scrubbed = raw.select(
        "rec_no", *[scrub(c).alias(c) for c in BUSINESS_COLUMNS["shipments"]], "src_file", "loaded_at", *more
    )
    return scrubbed.withColumns({
        "carrier": standardize_carrier("carrier"),
        "shipment_date": repair_date_text("shipment_date"),
        "delivery_date": repair_date_text("delivery_date"),
    })


def repair_shipments(raw: DataFrame) -> DataFrame:
    """Shipments with repaired text and UUID keys, first row per id."""
    repaired = repaired_shipment_text(raw).filter(is_uuid("id") & is_uuid("order_id"))
    return keep_first(repaired).select(*SHIPMENT_COLUMNS)


def repair_refunds(raw: DataFrame, order_ids: DataFrame, product_ids: DataFrame, *more: str) -> DataFrame:
    """Scrubbed refunds with known raw parents, a reason and a positive amount; repeats kept.

    Columns named in ``more`` are passed on.
    ``order_ids`` and ``product_ids`` hold one column ``id`` of raw parent
    ids.  Their existence checks are semi joins, which keep each refund at
    most once and read only the parents' id column.
    """
    scrubbed = raw.select(
        "rec_no", *[scrub(c).alias(c) for c in BUSINESS_COLUMNS["refunds"]], "src_file", "loaded_at", *more
    )
    checked = scrubbed.filter(is_uuid("id") & is_uuid("order_id") & is_uuid("product_id"))
    orders = order_ids.select(F.col("id").alias("order_id")).filter(F.col("order_id").isNotNull())
    products = product_ids.select(F.col("id").alias("product_id")).filter(F.col("product_id").isNotNull())
    known = checked.join(orders, "order_id", "left_semi").join(products, "product_id", "left_semi")
    amount = repair_amount("refund_amount")
    return (
        known.filter((F.col("reason").isNull() | has_text("reason")) & F.coalesce(amount > 0, F.lit(False)))
        .withColumn("refund_amount", amount)
        .select(*REFUND_COLUMNS, *more)
    )


def rescale_minor_units(refunds: DataFrame, divisor: float = 100.0) -> DataFrame:
    return refunds.withColumn("refund_amount", F.col("refund_amount") / F.lit(divisor))


def repaired_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(repaired shipments, repaired refunds with amounts divided by 100)."""
    shipments = repair_shipments(read_raw(spark, data_dir, "shipments"))
    refunds = repair_refunds(
        read_raw(spark, data_dir, "refunds"),
        read_raw(spark, data_dir, "shop_orders").select("id"),
        read_raw(spark, data_dir, "products").select("id"),
    )
    return shipments, rescale_minor_units(refunds)


def run_repair_job(spark: SparkSession, data_dir: str, dest: str) -> dict[str, str]:
    """Write ``cleaned_shipments`` and ``cleaned_refunds`` as CSV folders under ``dest``."""
    shipments, refunds = repaired_tables(spark, data_dir)
    out = {"shipments": os.path.join(dest, "cleaned_shipments"), "refunds": os.path.join(dest, "cleaned_refunds")}
    write_csv(shipments, out["shipments"])
    write_csv(refunds, out["refunds"])
    return out


UNION_COLUMNS = [
    "source", "rec_no", "id", "order_id", "product_id", "carrier", "status", "shipment_date", "delivery_date",
    "reason", "refund_amount",
]


def repair_job_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair job, then return both repaired tables as one tagged table.

    The rows are read back from the written files, which tell an empty text
    from a missing value, so each table is repaired once.
    """
    out = run_repair_job(spark, data_dir, job_path(spark, "repair", data_dir))
    shipments, refunds = (read_written_csv(spark, out[name]) for name in ("shipments", "refunds"))
    typed = {
        "source": "string", "rec_no": "long", "id": "string", "order_id": "string", "product_id": "string",
        "carrier": "string", "status": "string", "shipment_date": "string", "delivery_date": "string",
        "reason": "string", "refund_amount": "double",
    }

    def tagged(df: DataFrame, source: str) -> DataFrame:
        cols = [F.lit(source).alias("source")]
        cols += [(F.col(c) if c in df.columns else F.lit(None)).cast(typed[c]).alias(c) for c in UNION_COLUMNS[1:]]
        return df.select(*cols)

    return tagged(shipments, "shipments").unionByName(tagged(refunds, "refunds"))


def run_repair_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_shipments(read_raw(spark, data_dir, "shipments"))


def run_repair_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_refunds(
        read_raw(spark, data_dir, "refunds"),
        read_raw(spark, data_dir, "shop_orders").select("id"),
        read_raw(spark, data_dir, "products").select("id"),
    )


def run_repair_job_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_job_rows(spark, data_dir)
