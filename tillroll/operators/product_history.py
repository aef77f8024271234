"""Every version of a product with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.validation import TABLE_RULES, passing_rows

TRACKED = ["name", "category", "price", "stock"]


def product_history(raw: DataFrame) -> DataFrame:
    """Versions of each product id in landing order; a row that changes no tracked value opens none."""
    rows = passing_rows(raw, TABLE_RULES["products"])
    landed = Window.partitionBy("id").orderBy("loaded_at", "rec_no")
    values = F.struct(*TRACKED)
    opening = (
        rows.withColumn("_before", F.lag(values).over(landed))
        .withColumn("_first", F.row_number().over(landed) == 1)
        .filter(F.col("_first") | ~values.eqNullSafe(F.col("_before")))
    )
    return opening.select(
        "id", F.row_number().over(landed).cast("long").alias("version"), *TRACKED,
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(landed).alias("valid_to"),
    )
