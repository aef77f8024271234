"""The report as it would have read at the end of every month.

Rows land late, and a row that lands late can be the one that counts for its
id, since the first row in the export stream does.  Instead of a report run for
each month, every such change is one row here: a valid row is added in the month
from which it counts and withdrawn in the month in which an earlier one
replaces it.  Sums of these changes up to a month are that month's figures, and
later months can't touch them.

Amounts are added as decimals, so that what is withdrawn leaves nothing behind;
they must stay below 1e32.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.metrics import INVALID_FIELDS
from tillroll.operators.ordering import global_positions
from tillroll.operators.validation import TABLE_RULES, keep_first, passing_rows

COLUMNS = ["month", "section", "position", "item", "name", "metric", "value"]


def month_number(time: Column | str) -> Column:
    """Months since year 0 of the UTC day of a timestamp, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def month_text(number: Column | str) -> Column:
    number = F.col(number) if isinstance(number, str) else number
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def counting_rows(raw: DataFrame, table: str) -> DataFrame:
    """Valid rows with the ``month`` from which each counts for its id and, if replaced, the month ``until`` which."""
    rows = passing_rows(raw, TABLE_RULES[table]).withColumn("month", month_number("loaded_at"))
    # At most one row a month is left of each id before its months are compared.
    rows = keep_first(rows, ["id", "month"])
    months = Window.partitionBy("id").orderBy("month")
    earlier = F.min("rec_no").over(months.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_earlier", earlier).filter("_earlier IS NULL OR rec_no < _earlier").drop("_earlier")
    return rows.withColumn("until", F.lead("month").over(months))


def changes(counting: DataFrame) -> DataFrame:
    """Each counting row as an addition (``sign`` 1) and, where it is replaced, a withdrawal (-1) in that month."""
    added = counting.withColumn("sign", F.lit(1))
    return added.unionByName(added.filter("until IS NOT NULL").withColumns({"month": F.col("until"), "sign": F.lit(-1)}))


def totals_by_month(changed: DataFrame, keys: list[str], values: dict[str, Column], last: int) -> DataFrame:
    """The sums of ``values`` up to every month, for each key from its first month to ``last``."""
    sums = changed.groupBy(*keys, "month").agg(*(F.sum(v).alias(name) for name, v in values.items()))
    months = Window.partitionBy(*keys).orderBy("month")
    running = sums.select(
        *keys, *(F.sum(name).over(months).alias(name) for name in values),
        F.sequence("month", F.lead("month", 1, last + 1).over(months) - 1).alias("months"),
    )
    return running.select(*keys, *values, F.explode("months").alias("month"))


def _exact(amount: str) -> Column:
    return F.col("sign") * F.col(amount).try_cast("decimal(32,6)")


def _rows(df: DataFrame, section: str, item: str | None, metrics: list[str], name: str | None = None) -> DataFrame:
    pairs = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))
    return df.select(
        month_text("month").alias("month"), F.lit(section).alias("section"), F.col("position").cast("long").alias("position"),
        (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
        (F.col(name) if name else F.lit(None)).cast("string").alias("name"), F.inline(pairs),
    ).select(COLUMNS)


def _best(totals: DataFrame, value: str, key: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc(value), key))
    return totals.withColumn("position", place).filter(F.col("position") <= k)


def _named(totals: DataFrame, key: str, parents: DataFrame, *columns: str) -> DataFrame:
    """``totals`` with columns of the parent row that counts in each month; without one the total is left out."""
    parents = parents.filter("name IS NOT NULL").select(
        F.col("id").alias(key), *columns, F.col("month").alias("_from"), F.col("until").alias("_until")
    )
    inside = (F.col("month") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("month") < F.col("_until")))
    return totals.join(parents, key).filter(inside).drop("_from", "_until")


def _invalid_counts(raw: dict[str, DataFrame], counting: dict[str, DataFrame], first: int, last: int) -> DataFrame:
    """Rows landed so far minus ids with a valid row so far; every table has a count in every month."""
    out = None
    for table, field in INVALID_FIELDS.items():
        landed = raw[table].select(month_number("loaded_at").alias("month"), F.lit(1).alias("n"))
        valid = counting[table].groupBy("id").agg(F.min("month").alias("month")).select("month", F.lit(-1).alias("n"))
        start = raw[table].sparkSession.range(1).select(F.lit(first).alias("month"), F.lit(0).alias("n"))
        part = landed.unionByName(valid).unionByName(start).groupBy("month").agg(F.sum("n").alias("n"))
        part = part.withColumn("metric", F.lit(field))
        out = part if out is None else out.unionByName(part)
    totals = totals_by_month(out, ["metric"], {"n": F.col("n")}, last)
    nothing = F.lit(None).cast("string")
    return totals.select(
        month_text("month").alias("month"), F.lit("data_quality_metrics").alias("section"),
        F.lit(None).cast("long").alias("position"), nothing.alias("item"), nothing.alias("name"), "metric",
        F.col("n").cast("double").alias("value"),
    )


def report_history(raw: dict[str, DataFrame], counting: dict[str, DataFrame], first: int, last: int, k: int = 5) -> DataFrame:
    """All report sections but the valid names for the months ``first`` to ``last``.

    ``counting`` holds :func:`counting_rows` of each export.
    """
    orders = changes(counting["shop_orders"])
    units = {"n": F.col("sign"), "units": _exact("quantity")}

    spent = totals_by_month(orders, ["customer_id"], units, last).filter("n > 0")
    spent = _named(spent, "customer_id", counting["customers"], "name").withColumn("total_spent", F.col("units").cast("double"))
    sold = totals_by_month(orders, ["product_id"], units, last).filter("n > 0")
    sold = _named(sold, "product_id", counting["products"], "name", "price")
    sold = sold.withColumn("total_revenue", F.col("units").cast("double") * F.col("price"))

    def with_status(status: str) -> Column:
        return F.when(F.col("status") == status, F.col("sign")).otherwise(0)

    shipped = {
        "total_shipments": F.col("sign"), "on_time_deliveries": with_status("Delivered"),
        "delayed_shipments": with_status("Delayed"), "undelivered_shipments": with_status("Unknown"),
    }
    carriers = totals_by_month(changes(counting["shipments"]), ["carrier"], shipped, last).filter("total_shipments > 0")
    carriers = carriers.withColumn("position", F.row_number().over(Window.partitionBy("month").orderBy("carrier")))

    returned = {"total_returns": F.col("sign"), "total_refund_amount": _exact("refund_amount")}
    refunds = changes(counting["refunds"]).filter("reason IS NOT NULL")
    reasons = totals_by_month(refunds, ["reason"], returned, last).filter("total_returns > 0")
    # Reasons are free text, so a month may hold any number of them.
    reasons = global_positions(reasons, [F.col("month"), F.col("reason")], "place")
    starts = reasons.groupBy("month").agg((F.min("place") - 1).alias("before"))
    reasons = reasons.join(F.broadcast(starts), "month").withColumn("position", F.col("place") - F.col("before"))

    return (
        _invalid_counts(raw, counting, first, last)
        .unionByName(_rows(_best(spent, "total_spent", "customer_id", k), "top_5_customers_by_total_spend",
                           "customer_id", ["total_spent"], "name"))
        .unionByName(_rows(_best(sold, "total_revenue", "product_id", k), "top_5_products_by_revenue",
                           "product_id", ["total_revenue"], "name"))
        .unionByName(_rows(carriers, "shipping_performance_by_carrier", "carrier", list(shipped)))
        .unionByName(_rows(reasons, "refund_reason_analysis", "reason", list(returned)))
    )
