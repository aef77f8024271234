"""Valid tables are written once, and anew when an export changes."""

import os

from pyspark.sql import functions as F

from tillroll.plans.report_job import clean_all_tables
from tillroll.plans.tables import Tables
from tillroll.plans.valid_store import valid_table
from tillroll.operators.validation import clean_orders
from tillroll.sources.raw import RAW_TABLES, read_raw

from .duck import rows_of


def files_read(df):
    return sorted(df.inputFiles())


def test_readers_share_one_table_until_the_export_changes(spark, small_dir, scratch):
    export = os.path.join(scratch, "shop_orders.parquet")
    raw = read_raw(spark, small_dir, "shop_orders")
    raw.filter("rec_no % 2 = 0").coalesce(1).write.parquet(export)
    first = valid_table(spark, scratch, "shop_orders")
    assert rows_of(first.collect()) == rows_of(clean_orders(raw.filter("rec_no % 2 = 0")).collect())
    assert files_read(valid_table(spark, scratch, "shop_orders")) == files_read(first)
    raw.filter("rec_no % 2 = 1").coalesce(1).write.mode("append").parquet(export)
    second = Tables(spark, scratch).valid("shop_orders")
    assert rows_of(second.collect()) == rows_of(clean_orders(raw).collect())
    assert rows_of(first.collect()) != rows_of(second.collect())  # the old table stays readable


def test_metrics_read_what_cleaning_all_tables_wrote(spark, small_dir):
    rows = clean_all_tables(spark, small_dir)
    t = Tables(spark, small_dir)
    assert files_read(rows) == sorted(f for table in RAW_TABLES for f in files_read(t.valid(table)))
    counts = {r.table_name: r["count"] for r in rows.groupBy("table_name").count().collect()}
    assert counts == {table: t.valid(table).count() for table in RAW_TABLES}
    assert rows.groupBy("table_name", "id").count().filter(F.col("count") > 1).isEmpty()
