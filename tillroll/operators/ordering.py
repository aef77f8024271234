"""Global positions (1..n) over a table of any size.

An ordering window without ``partitionBy`` moves every row into one task.
:func:`global_positions` instead sorts with a range-partitioned exchange and
writes the sorted rows together with their partition and place in it.  Adding
the number of rows in all earlier partitions, a handful of counts, gives the
position.  The rows are written first because a repeated sort may cut its
partitions elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus a dense 1-based ``name`` column following ``order`` (a total order)."""
    # The generated id holds the partition in its upper bits and the row's place in the lower 33.
    at = F.monotonically_increasing_id()
    placed = df.orderBy(*order).select("*", at.alias("_at")).checkpoint()
    local = placed.select(
        *df.columns, F.shiftright("_at", 33).alias("_part"), (F.col("_at").bitwiseAND((1 << 33) - 1) + 1).alias("_local")
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_before")
    )
