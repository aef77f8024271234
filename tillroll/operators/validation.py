"""Validation of the five exports, rule by rule, and first-row deduplication.

Each table's contract is declared once as data (:data:`TABLE_RULES`):
which columns are converted and how, the named rules in the order they are
checked, and the cleaning applied to survivors.  Cleaning, rejection counts,
quarantine and the streaming jobs are all derived from these declarations.

Deduplication keeps, per exact id text, the valid row with the smallest
``rec_no``.  Nearly all ids occur once, so rows are shuffled as they come and
only sorted behind the shuffle, where partitions are small enough for memory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import rules as R
from tillroll.functions.text import WS, missing_or_text, null_if_missing, strip_ws
from tillroll.sources.raw import BUSINESS_COLUMNS, META_COLUMNS


def scrub_product_name(c: Column | str) -> Column:
    """Keep ASCII letters, digits and whitespace, then trim; ``###`` becomes empty."""
    keep_ws = WS[1:-1]
    return strip_ws(F.regexp_replace(F.col(c) if isinstance(c, str) else c, rf"[^a-zA-Z0-9{keep_ws}]", ""))


@dataclass(frozen=True)
class TableRules:
    """How one raw export is converted, validated and cleaned."""

    table: str
    # Output column -> expression over the raw columns (missing-value nulling included).
    conversions: dict[str, Callable[[], Column]]
    # (rule name, predicate over the raw columns); checked in this order.
    rules: tuple[tuple[str, Callable[[], Column]], ...]
    # Output column -> expression over the converted columns, applied after filtering.
    finishing: dict[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def business(self) -> tuple[str, ...]:
        return BUSINESS_COLUMNS[self.table]

    @property
    def output_columns(self) -> list[str]:
        return ["rec_no", *self.business, "src_file", "loaded_at"]

    @property
    def rule_names(self) -> list[str]:
        return [name for name, _ in self.rules]


def _text(c: str) -> Callable[[], Column]:
    return lambda: null_if_missing(c)


def _spec(table: str, conversions: dict, rules: list, finishing: dict | None = None) -> TableRules:
    conv = {c: _text(c) for c in BUSINESS_COLUMNS[table]}
    conv.update(conversions)
    return TableRules(table, conv, tuple(rules), finishing or {})


TABLE_RULES: dict[str, TableRules] = {
    "customers": _spec(
        "customers",
        {},
        [
            ("id_uuid", lambda: R.is_uuid("id")),
            ("name_blank", lambda: missing_or_text("name")),
            ("contact", lambda: R.is_email("email") | R.is_phone("phone")),
        ],
    ),
    "products": _spec(
        "products",
        {"price": lambda: R.to_number("price"), "stock": lambda: R.to_number("stock")},
        [
            ("id_uuid", lambda: R.is_uuid("id")),
            ("name_blank", lambda: missing_or_text("name")),
            ("category", lambda: R.in_list("category", R.CATEGORIES)),
            ("price", lambda: F.coalesce(R.to_number("price") > 0, F.lit(False))),
            ("stock", lambda: F.coalesce(R.to_number("stock") >= 0, F.lit(False))),
        ],
        {"name": lambda: scrub_product_name("name")},
    ),
    "shop_orders": _spec(
        "shop_orders",
        {"quantity": lambda: R.to_number("quantity"), "date": lambda: R.to_business_date("date")},
        [
            ("id_uuid", lambda: R.is_uuid("id")),
            ("customer_id_uuid", lambda: R.is_uuid("customer_id")),
            ("product_id_uuid", lambda: R.is_uuid("product_id")),
            ("quantity", lambda: F.coalesce(R.to_number("quantity") >= 0, F.lit(False))),
            ("date", lambda: R.to_business_date("date").isNotNull()),
        ],
    ),
    "shipments": _spec(
        "shipments",
        {},
        [
            ("id_uuid", lambda: R.is_uuid("id")),
            ("order_id_uuid", lambda: R.is_uuid("order_id")),
            ("carrier", lambda: R.in_list("carrier", R.CARRIERS)),
            ("status", lambda: R.in_list("status", R.STATUSES)),
        ],
    ),
    "refunds": _spec(
        "refunds",
        {"refund_amount": lambda: R.to_number("refund_amount")},
        [
            ("id_uuid", lambda: R.is_uuid("id")),
            ("order_id_uuid", lambda: R.is_uuid("order_id")),
            ("product_id_uuid", lambda: R.is_uuid("product_id")),
            ("refund_amount", lambda: F.coalesce(R.to_number("refund_amount") > 0, F.lit(False))),
        ],
    ),
}


def rule_flag(rule: str) -> str:
    return f"_ok_{rule}"


def with_rule_flags(raw: DataFrame, spec: TableRules, keep: tuple[str, ...] = ()) -> DataFrame:
    """Converted columns plus one boolean column per rule (``_ok_<rule>``) and ``_ok``.

    ``keep`` names extra input columns to carry along unchanged.
    """
    flags = [fn().alias(rule_flag(name)) for name, fn in spec.rules]
    converted = [spec.conversions[c]().alias(c) for c in spec.business]
    out = raw.select(*[F.col(m) for m in META_COLUMNS], *converted, *[F.col(k) for k in keep], *flags)
    all_ok = F.lit(True)
    for name in spec.rule_names:
        all_ok = all_ok & F.col(rule_flag(name))
    return out.withColumn("_ok", all_ok)


def first_failed_rule(spec: TableRules) -> Column:
    """Name of the first rule a flagged row fails, or null if it passes all."""
    return F.coalesce(*[F.when(~F.col(rule_flag(n)), F.lit(n)) for n in spec.rule_names], F.lit(None).cast("string"))


def passing_rows(raw: DataFrame, spec: TableRules) -> DataFrame:
    """Rows that pass every rule, converted and finished but not yet deduplicated."""
    predicate = F.lit(True)
    for _, fn in spec.rules:
        predicate = predicate & fn()
    converted = [spec.conversions[c]().alias(c) for c in spec.business]
    out = raw.filter(predicate).select(*[F.col(m) for m in META_COLUMNS], *converted)
    for c, fn in spec.finishing.items():
        out = out.withColumn(c, fn())
    return out


def keep_first(df: DataFrame, key: str | list[str] = "id", order: str = "rec_no") -> DataFrame:
    """One row per exact ``key`` (a column or several): the one with the smallest ``order``.

    Rows sharing key and order are identical repeats, so which copy survives
    does not matter.
    """
    # ``row_number() == 1`` would also sort all rows before the shuffle, a whole file split at a time.
    before = F.lag(F.lit(True)).over(Window.partitionBy(key).orderBy(F.col(order).asc()))
    return df.withColumn("_before", before).filter("_before IS NULL").drop("_before")


def clean_table(raw: DataFrame, spec: TableRules) -> DataFrame:
    """Validate, finish and deduplicate one raw export."""
    return keep_first(passing_rows(raw, spec)).select(*spec.output_columns)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customers with a UUID id, a name that is missing or not blank, and a valid email or phone."""
    return clean_table(raw, TABLE_RULES["customers"])


def clean_products(raw: DataFrame) -> DataFrame:
    """Products with UUID id, not-blank name, allowed category, price > 0, stock >= 0; names scrubbed."""
    return clean_table(raw, TABLE_RULES["products"])


def clean_orders(raw: DataFrame) -> DataFrame:
    """Orders with three UUID keys, quantity >= 0 and a readable order date."""
    return clean_table(raw, TABLE_RULES["shop_orders"])


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Shipments with UUID id and order_id and an allowed carrier and status."""
    return clean_table(raw, TABLE_RULES["shipments"])


def clean_refunds(raw: DataFrame) -> DataFrame:
    """Refunds with three UUID keys and a positive amount."""
    return clean_table(raw, TABLE_RULES["refunds"])


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customers": clean_customers,
    "products": clean_products,
    "shop_orders": clean_orders,
    "shipments": clean_shipments,
    "refunds": clean_refunds,
}


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every table present in ``raw``; the validations are independent."""
    return {t: CLEANERS[t](df) for t, df in raw.items()}
