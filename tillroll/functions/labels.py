"""Display labels for metric values.

``format_number`` rounds the exact double half-to-even (0.25 gives ``0.2``),
which is how the dashboard's labels are defined; ``format_string`` would not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def thousands(c: Column) -> Column:
    """Whole number with comma thousands separators: ``1,234``."""
    return F.format_number(c, 0)


def percent_one_decimal(c: Column) -> Column:
    """One decimal and a percent sign: ``85.3%``."""
    return F.concat(F.format_number(c, 1), F.lit("%"))


def dollars(c: Column) -> Column:
    """Money with a dollar sign, separators and two decimals: ``$1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(c, 2))


def metric_labels(rates: DataFrame) -> DataFrame:
    """Label columns for the carrier rates table."""
    return rates.select(
        "carrier",
        thousands(F.col("total_shipments")).alias("shipments_label"),
        percent_one_decimal(F.col("on_time_pct")).alias("on_time_label"),
        percent_one_decimal(F.col("lost_pct")).alias("lost_label"),
    )
