"""Data-quality measurements of the raw exports.

All measurements are aggregations.  Where rows have to be compared as
wholes (repeats, distinct rows per id) the table is first aggregated by all
of its columns, so each group of identical copies -- however large --
becomes one row with a count before anything is regrouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules as R
from tillroll.functions.repair import scrub, standardize_carrier
from tillroll.functions.text import folded_text, has_text, is_missing, null_if_missing
from tillroll.operators.validation import (
    TABLE_RULES,
    first_failed_rule,
    keep_first,
    rule_flag,
    with_rule_flags,
)
from tillroll.sources.raw import BUSINESS_COLUMNS


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rejected_rows_by_rule(raw: DataFrame, table: str) -> DataFrame:
    """(table_name, rule, failed_rows) for each rule of ``table`` plus ``duplicate_id``.

    A row failing several rules counts under each.  ``duplicate_id`` counts
    rows that pass every rule but are not kept: passing rows minus distinct
    passing ids.  Everything comes from one aggregation over the table.
    """
    spec = TABLE_RULES[table]
    flagged = with_rule_flags(raw, spec)
    counts = [F.count_if(~F.col(rule_flag(r))).alias(r) for r in spec.rule_names]
    counts.append(
        (F.count_if(F.col("_ok")) - F.count_distinct(F.when(F.col("_ok"), F.col("id")))).alias("duplicate_id")
    )
    one_row = flagged.agg(*counts)
    names = [*spec.rule_names, "duplicate_id"]
    return one_row.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("failed_rows")) for n in names])).alias("r"),
    ).select("table_name", "r.rule", "r.failed_rows")


def quarantine(raw_with_identity: DataFrame, table: str) -> DataFrame:
    """Every raw row the validation drops, with its original columns and ``first_rule``.

    Rows failing a rule are tagged with the first rule they fail.  Rows that
    pass but are not kept are tagged ``duplicate_id``; they are found by
    storage position (``_row_file``, ``_row_pos``), so of identical repeats
    exactly one copy is kept and the others are quarantined.
    """
    spec = TABLE_RULES[table]
    business = list(BUSINESS_COLUMNS[table])
    flags = [fn().alias(rule_flag(n)) for n, fn in spec.rules]
    flagged = raw_with_identity.select("*", *flags).withColumn("first_rule", first_failed_rule(spec))
    original = ["rec_no", *business, "src_file", "loaded_at"]
    failed = flagged.filter(F.col("first_rule").isNotNull()).select(*original, "first_rule")
    passing = flagged.filter(F.col("first_rule").isNull()).select(*original, "_row_file", "_row_pos")
    kept = keep_first(passing).select("_row_file", "_row_pos")
    displaced = passing.join(kept, ["_row_file", "_row_pos"], "left_anti").select(
        *original, F.lit("duplicate_id").alias("first_rule")
    )
    return failed.unionByName(displaced)


def duplicate_id_report(raw: DataFrame, table: str) -> DataFrame:
    """Ids held by two or more raw rows: how many rows, how many distinct rows, first rec_no."""
    copies = (
        raw.filter(~is_missing("id"))
        .groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        copies.groupBy("id")
        .agg(
            F.sum("_copies").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("rec_no").alias("first_rec_no"),
        )
        .filter(F.col("raw_rows") >= 2)
        .select(F.lit(table).alias("table_name"), "id", "raw_rows", "distinct_rows", "first_rec_no")
    )


def exact_repeat_rows(raw: DataFrame, table: str) -> DataFrame:
    """Per landing file holding repeats: raw rows and rows beyond the first of each identical group."""
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy("src_file")
        .agg(F.sum("_copies").alias("raw_rows"), F.count(F.lit(1)).alias("_distinct"))
        .withColumn("repeated_rows", F.col("raw_rows") - F.col("_distinct"))
        .filter(F.col("repeated_rows") > 0)
        .select(F.lit(table).alias("table_name"), "src_file", "raw_rows", "repeated_rows")
    )


def orphan_counts(child: DataFrame, key: str, parent: DataFrame, relation: str) -> DataFrame:
    """(relation, child_rows, orphan_rows): valid children whose key matches no valid parent id.

    Children are counted per key first, so a hot key (the guest account)
    is one row before the join with the parent ids.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ids = parent.select(F.col("id").alias(key), F.lit(True).alias("_known"))
    joined = per_key.join(ids, key, "left")
    return joined.agg(
        F.lit(relation).alias("relation"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
    )


def foreign_key_violations(valid: dict[str, DataFrame]) -> DataFrame:
    relations = [
        ("shop_orders", "customer_id", "customers"),
        ("shop_orders", "product_id", "products"),
        ("shipments", "order_id", "shop_orders"),
        ("refunds", "order_id", "shop_orders"),
        ("refunds", "product_id", "products"),
    ]
    return union_all(
        [orphan_counts(valid[c], k, valid[p], f"{c}.{k} -> {p}.id") for c, k, p in relations]
    )


def raw_column_profile(raw: DataFrame, table: str) -> DataFrame:
    """Per business column: rows, missing, blank, distinct values and text lengths."""
    business = list(BUSINESS_COLUMNS[table])
    long = raw.select(*business).unpivot([], business, "column_name", "value")
    present = F.when(~is_missing("value"), F.col("value"))
    return long.groupBy("column_name").agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_missing("value")).alias("missing"),
        F.count_if(~is_missing("value") & ~F.coalesce(has_text("value"), F.lit(False))).alias("blank"),
        F.count_distinct(present).alias("distinct_values"),
        F.min(F.length(present)).cast("int").alias("min_length"),
        F.max(F.length(present)).cast("int").alias("max_length"),
    ).select("table_name", "column_name", "rows", "missing", "blank", "distinct_values", "min_length", "max_length")


def approx_column_profile(raw: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """Per business column: exact row count and a HyperLogLog++ distinct estimate."""
    business = list(BUSINESS_COLUMNS[table])
    long = raw.select(*business).unpivot([], business, "column_name", "value")
    return long.groupBy("column_name").agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(null_if_missing("value"), rsd).cast("double").alias("approx_distinct"),
    ).select("table_name", "column_name", "rows", "approx_distinct")


ALLOW_LISTS = [
    ("products", "category", R.CATEGORIES),
    ("shipments", "carrier", R.CARRIERS),
    ("shipments", "status", R.STATUSES),
]


def allowed_value_violations(raw: DataFrame, table: str, column: str, allowed: list[str]) -> DataFrame:
    """Raw texts outside an allow-list with their row counts; all missing values form one null row."""
    value = null_if_missing(column)
    return (
        raw.select(value.alias("value"))
        .filter(F.col("value").isNull() | ~F.col("value").isin(allowed))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
    )


def carrier_spellings(shipments_raw: DataFrame) -> DataFrame:
    """Each raw carrier text, its row count, its standardised form and whether that is allowed."""
    counted = (
        shipments_raw.select(null_if_missing("carrier").alias("raw_carrier"))
        .filter(F.col("raw_carrier").isNotNull())
        .groupBy("raw_carrier")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    standardized = standardize_carrier(scrub("raw_carrier"))
    return counted.select(
        "raw_carrier", "rows", standardized.alias("standardized"),
        F.coalesce(standardized.isin(R.CARRIERS), F.lit(False)).alias("allowed"),
    )


def refund_reason_variants(refunds_raw: DataFrame) -> DataFrame:
    """Reasons grouped by case- and whitespace-insensitive form: distinct spellings and rows."""
    reason = null_if_missing("reason")
    normalized = folded_text(reason)
    return (
        refunds_raw.select(reason.alias("reason"), normalized.alias("normalized_reason"))
        .filter(F.col("reason").isNotNull() & (F.col("normalized_reason") != ""))
        .groupBy("normalized_reason")
        .agg(F.count_distinct("reason").alias("variants"), F.count(F.lit(1)).alias("rows"))
    )


def customer_contact_quality(customers: DataFrame) -> DataFrame:
    """Valid customers by usable contact channel: both, email_only, phone_only (always 3 rows)."""
    email = R.is_email("email")
    phone = R.is_phone("phone")
    counts = customers.agg(
        F.count_if(email & phone).alias("both"),
        F.count_if(email & ~phone).alias("email_only"),
        F.count_if(~email & phone).alias("phone_only"),
    )
    return counts.unpivot([], ["both", "email_only", "phone_only"], "contact_class", "customers")


def late_arrivals(raw: DataFrame, table: str, date_column: str) -> DataFrame:
    """Rows per load month and lateness bucket: days from business date to the UTC load date."""
    business_date = R.to_business_date(date_column)
    load_date = R.utc_date("loaded_at")
    lag = F.datediff(load_date, business_date)
    bucket = (
        F.when(lag < 0, "early").when(lag <= 1, "on_time").when(lag <= 14, "late").otherwise("very_late")
    )
    return (
        raw.filter(business_date.isNotNull())
        .groupBy(R.year_month(load_date).alias("load_month"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "load_month", "bucket", "rows")
    )


def quality_by(raw: DataFrame, valid: DataFrame, table: str, key, name: str) -> DataFrame:
    """Raw and valid row counts per ``key`` (an expression named ``name``)."""
    raw_counts = raw.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("raw_rows"))
    valid_counts = valid.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("valid_rows"))
    return (
        raw_counts.join(valid_counts, name, "left")
        .select(F.lit(table).alias("table_name"), name, "raw_rows",
                F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"))
    )


def data_quality_by_file(raw: DataFrame, valid: DataFrame, table: str) -> DataFrame:
    return quality_by(raw, valid, table, F.col("src_file"), "src_file").withColumn(
        "invalid_rows", F.col("raw_rows") - F.col("valid_rows")
    )


def data_quality_trend(raw: DataFrame, valid: DataFrame, table: str) -> DataFrame:
    return quality_by(raw, valid, table, R.utc_date("loaded_at"), "load_date").withColumn(
        "invalid_share", (F.col("raw_rows") - F.col("valid_rows")) / F.col("raw_rows")
    )
