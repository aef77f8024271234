"""The report document: assembly, flattening, profiling and dashboard rows.

The document has the shape the dashboard reads::

    data_quality_metrics  {invalid_customers_records, ..., invalid_returns_records}
    business_metrics      {top_5_customers_by_total_spend: [...],
                           top_5_products_by_revenue: [...],
                           shipping_performance_by_carrier: [...],
                           refund_reason_analysis: [...]}

Top lists are stored by rank, carriers and reasons by their text.  The lists
of valid customer names and of refund reasons, which are free text, grow with
the data, so each is written as a dataset of its own next to the document
rather than inside it.  The readers take the reasons from there (``reasons``)
as well as from documents that hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.labels import dollars, percent_one_decimal, thousands
from tillroll.operators.ordering import global_positions

CUSTOMER_T = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("total_spent", T.DoubleType()),
])
PRODUCT_T = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("total_revenue", T.DoubleType()),
])
CARRIER_T = T.StructType([
    T.StructField("carrier", T.StringType()), T.StructField("total_shipments", T.LongType()),
    T.StructField("on_time_deliveries", T.LongType()), T.StructField("delayed_shipments", T.LongType()),
    T.StructField("undelivered_shipments", T.LongType()),
])
REASON_T = T.StructType([
    T.StructField("reason", T.StringType()), T.StructField("total_returns", T.LongType()),
    T.StructField("total_refund_amount", T.DoubleType()),
])
REASON_ROW_T = T.StructType([T.StructField("position", T.IntegerType()), *REASON_T.fields])
QUALITY_FIELDS = [
    "invalid_customers_records", "invalid_products_records", "invalid_orders_records",
    "invalid_shipments_records", "invalid_returns_records",
]
QUALITY_T = T.StructType([T.StructField(f, T.LongType()) for f in QUALITY_FIELDS])

SECTIONS = {
    "top_5_customers_by_total_spend": CUSTOMER_T,
    "top_5_products_by_revenue": PRODUCT_T,
    "shipping_performance_by_carrier": CARRIER_T,
    "refund_reason_analysis": REASON_T,
}

REPORT_SCHEMA = T.StructType([
    T.StructField("data_quality_metrics", QUALITY_T),
    T.StructField("business_metrics", T.StructType([T.StructField(k, T.ArrayType(v)) for k, v in SECTIONS.items()])),
])


def _section_rows(df: DataFrame, tag: str, sort_key: Column, fields: T.StructType) -> DataFrame:
    entry = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields.fields])
    return df.select(F.lit(tag).alias("_section"), F.struct(sort_key.alias("k"), entry.alias("e")).alias(f"_{tag}"))


def assemble_report(
    quality: DataFrame, top_customers: DataFrame, top_products: DataFrame, performance: DataFrame
) -> DataFrame:
    """One row holding the report document, whose sections are all of bounded size.

    All sections are unioned (each in its own column), then gathered by a
    single aggregation; each array is sorted by its stored order key.
    """
    key_t = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType())])

    def key(n=None, s=None) -> Column:
        return F.struct(
            (n if n is not None else F.lit(None)).cast("long").alias("n"),
            (s if s is not None else F.lit(None)).cast("string").alias("s"),
        ).cast(key_t)

    parts = [
        _section_rows(top_customers, "c", key(n=F.col("rank")), CUSTOMER_T),
        _section_rows(top_products, "p", key(n=F.col("rank")), PRODUCT_T),
        _section_rows(performance, "s", key(s=F.col("carrier")), CARRIER_T),
    ]
    items = parts[0]
    for p in parts[1:]:
        items = items.unionByName(p, allowMissingColumns=True)

    q = quality.select(F.lit("q").alias("_section"), F.struct(*[F.col(f) for f in QUALITY_FIELDS]).alias("_quality"))
    items = items.unionByName(q, allowMissingColumns=True)

    def gathered(tag: str) -> Column:
        arr = F.sort_array(F.collect_list(F.col(f"_{tag}")))
        return F.transform(arr, lambda x: x["e"])

    return items.agg(
        F.first(F.col("_quality"), ignorenulls=True).alias("data_quality_metrics"),
        F.struct(
            gathered("c").alias("top_5_customers_by_total_spend"),
            gathered("p").alias("top_5_products_by_revenue"),
            gathered("s").alias("shipping_performance_by_carrier"),
        ).alias("business_metrics"),
    )


def reason_rows(reasons: DataFrame) -> DataFrame:
    """The refund reasons as rows with their 1-based position by text."""
    return global_positions(reasons, [F.col("reason")]).select(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in REASON_ROW_T.fields)
    )


def _nan_to_null(c: Column) -> Column:
    """A bare ``NaN`` written for a missing text reads back as ``NaN`` or ``"NaN"``; make it null."""
    return F.when(~c.isin("NaN", '"NaN"'), c)


def parse_documents(docs: DataFrame) -> DataFrame:
    """Documents (column ``doc`` of JSON text) parsed with the report schema."""
    return docs.select("doc", F.from_json("doc", REPORT_SCHEMA, {"allowNonNumericNumbers": "true"}).alias("r"))


def scan_summary(docs: DataFrame, reasons: DataFrame | None = None) -> DataFrame:
    """Per document: the five invalid counts and the length of each business section."""
    parsed = parse_documents(docs)

    def length(section: str) -> Column:
        arr = F.col(f"r.business_metrics.{section}")
        return F.when(arr.isNotNull(), F.size(arr)).cast("int")

    held = length("refund_reason_analysis")
    if reasons is not None:
        parsed = parsed.crossJoin(F.broadcast(reasons.agg(F.count(F.lit(1)).cast("int").alias("n_reasons"))))
        held = F.coalesce(held, "n_reasons")
    return parsed.select(
        *[F.col(f"r.data_quality_metrics.{f}").alias(f) for f in QUALITY_FIELDS],
        length("top_5_customers_by_total_spend").alias("customers_entries"),
        length("top_5_products_by_revenue").alias("products_entries"),
        length("shipping_performance_by_carrier").alias("carriers_entries"),
        held.alias("reasons_entries"),
    )


def flatten_sections(docs: DataFrame, reasons: DataFrame | None = None) -> DataFrame:
    """One row per entry of the four business sections with its 1-based stored position."""
    parsed = parse_documents(docs)
    specs = [
        ("customers", "top_5_customers_by_total_spend", "name", "total_spent", None),
        ("products", "top_5_products_by_revenue", "name", "total_revenue", None),
        ("carriers", "shipping_performance_by_carrier", "carrier", "total_shipments", None),
        ("reasons", "refund_reason_analysis", "reason", "total_returns", "total_refund_amount"),
    ]
    out = None
    for section, field, label, value, amount in specs:
        exploded = parsed.select(F.posexplode(F.col(f"r.business_metrics.{field}")).alias("pos", "e"))
        rows = exploded.select(
            F.lit(section).alias("section"),
            (F.col("pos") + 1).cast("int").alias("position"),
            _nan_to_null(F.col(f"e.{label}").cast("string")).alias("label"),
            F.col(f"e.{value}").cast("double").alias("value"),
            (F.col(f"e.{amount}") if amount else F.lit(None)).cast("double").alias("amount"),
        )
        out = rows if out is None else out.unionByName(rows)
    if reasons is not None:
        out = out.unionByName(reasons.select(
            F.lit("reasons").alias("section"), "position", _nan_to_null(F.col("reason")).alias("label"),
            F.col("total_returns").cast("double").alias("value"), F.col("total_refund_amount").alias("amount"),
        ))
    return out


def report_rows(docs: DataFrame, reasons: DataFrame, names: DataFrame) -> DataFrame:
    """Every value of a written report: section, position, item, name, metric and value.

    ``position`` is the entry's place in its section and null where there is
    no order.  A valid customer has a row without metric.
    """
    parsed = parse_documents(docs)

    def rows(entries: DataFrame, section: str, item: str | None, name: str | None, metrics: list[str]) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))
        return entries.select(
            F.lit(section).alias("section"),
            F.col("position").cast("long").alias("position"),
            (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
            (F.col(name) if name else F.lit(None)).cast("string").alias("name"),
            F.inline(pairs) if metrics else F.lit(None).cast("string").alias("metric"),
            *([] if metrics else [F.lit(None).cast("double").alias("value")]),
        )

    quality = parsed.select(F.lit(None).alias("position"), "r.data_quality_metrics.*")
    out = rows(quality, "data_quality_metrics", None, None, QUALITY_FIELDS)
    for section, fields in SECTIONS.items():
        item, *others = fields.names
        metrics = [f for f in others if f != "name"]
        if section == "refund_reason_analysis":
            entries = reasons
        else:
            entries = parsed.select(F.posexplode(f"r.business_metrics.{section}").alias("at", "e"))
            entries = entries.select((F.col("at") + 1).alias("position"), "e.*")
        out = out.unionByName(rows(entries, section, item, "name" if "name" in others else None, metrics))
    return out.unionByName(rows(names.withColumn("position", F.lit(None)), "valid_names", "uuid", "name", []))


def profile_sections(docs: DataFrame, reasons: DataFrame | None = None) -> DataFrame:
    """Per expected section: present, entry count and the first entry's field names in stored order."""
    rows = []
    quality = F.get_json_object("doc", "$.data_quality_metrics")
    rows.append(docs.select(
        F.lit("data_quality_metrics").alias("section"),
        quality.isNotNull().alias("present"),
        F.when(quality.isNotNull(), F.size(F.json_object_keys(quality))).cast("int").alias("entries"),
        F.json_object_keys(quality).alias("field_names"),
    ))
    for section in SECTIONS:
        if section == "refund_reason_analysis" and reasons is not None:
            names = F.array(*(F.lit(f.name) for f in REASON_T.fields))
            rows.append(reasons.agg(F.count(F.lit(1)).cast("int").alias("entries")).select(
                F.lit(section).alias("section"), F.lit(True).alias("present"), "entries",
                F.when(F.col("entries") > 0, names).alias("field_names"),
            ))
            continue
        arr = F.get_json_object("doc", f"$.business_metrics.{section}")
        first = F.get_json_object("doc", f"$.business_metrics.{section}[0]")
        rows.append(docs.select(
            F.lit(section).alias("section"),
            arr.isNotNull().alias("present"),
            F.when(arr.isNotNull(), F.json_array_length(arr)).cast("int").alias("entries"),
            F.json_object_keys(first).alias("field_names"),
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def dashboard_rows(docs: DataFrame, reasons: DataFrame | None = None) -> DataFrame:
    """Chart-ready bars for the dashboard's customer, product, carrier and refund charts."""
    parsed = parse_documents(docs)
    bm = "r.business_metrics"

    def bars(chart: str, arr: Column, label, value, value_label) -> DataFrame:
        ex = parsed.select(F.posexplode(arr).alias("pos", "e"))
        return ex.select(
            F.lit(chart).alias("chart"),
            (F.col("pos") + 1).cast("int").alias("position"),
            _nan_to_null(label(F.col("e")).cast("string")).alias("label"),
            value(F.col("e")).cast("double").alias("value"),
            value_label(F.col("e")).cast("string").alias("value_label"),
        )

    none = lambda e: F.lit(None)
    carriers = F.array_sort(
        F.col(f"{bm}.shipping_performance_by_carrier"),
        lambda a, b: F.when(a["total_shipments"] > b["total_shipments"], -1)
        .when(a["total_shipments"] < b["total_shipments"], 1)
        .when(a["carrier"] < b["carrier"], -1).when(a["carrier"] > b["carrier"], 1).otherwise(0),
    )
    held_reasons = F.array_sort(
        F.col(f"{bm}.refund_reason_analysis"),
        lambda a, b: F.when(a["total_returns"] < b["total_returns"], -1)
        .when(a["total_returns"] > b["total_returns"], 1)
        .when(a["reason"] < b["reason"], -1).when(a["reason"] > b["reason"], 1).otherwise(0),
    )
    on_time = lambda e: e["on_time_deliveries"] / e["total_shipments"] * 100
    lost = lambda e: e["undelivered_shipments"] / e["total_shipments"] * 100
    parts = [
        bars("top_customers", F.col(f"{bm}.top_5_customers_by_total_spend"), lambda e: e["name"], lambda e: e["total_spent"], none),
        bars("top_products", F.col(f"{bm}.top_5_products_by_revenue"), lambda e: e["name"], lambda e: e["total_revenue"], none),
        bars("carrier_shipments", carriers, lambda e: e["carrier"], lambda e: e["total_shipments"],
             lambda e: thousands(e["total_shipments"])),
        bars("carrier_on_time", carriers, lambda e: e["carrier"], on_time, lambda e: percent_one_decimal(on_time(e))),
        bars("carrier_lost", carriers, lambda e: e["carrier"], lost, lambda e: percent_one_decimal(lost(e))),
        bars("refund_amounts", held_reasons, lambda e: e["reason"], lambda e: e["total_refund_amount"],
             lambda e: dollars(e["total_refund_amount"])),
    ]
    if reasons is not None:
        ranked = global_positions(reasons.drop("position"), [F.col("total_returns"), F.col("reason")])
        parts.append(ranked.select(
            F.lit("refund_amounts").alias("chart"), "position", _nan_to_null(F.col("reason")).alias("label"),
            F.col("total_refund_amount").alias("value"), dollars(F.col("total_refund_amount")).alias("value_label"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
