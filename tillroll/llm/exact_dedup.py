"""Exact duplicates by distributed most-significant-byte-first radix partitioning.

Documents are split by their length and first bytes, every part that still
holds several documents is split again by its next bytes, and so on until a
part holds one document or its documents have ended.  Documents that end in
the same part are equal byte for byte; no digest takes part in the decision.

Each level reads ``RADIX_GROWTH`` times as many bytes as the one before, so a
text of any length takes a handful of levels.  A level is an aggregation that
counts the documents of each part (combined before the shuffle, so a part
holding a third of the corpus is no burden) and a join that hands every
document the number of its part (a plain shuffle join, which adaptive
execution splits where a part is large).  Only documents that still share a
part carry their remaining bytes to the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import lower_ascii, written

FIRST_BYTES = 64
RADIX_GROWTH = 16


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are compared after lower-casing A-Z; a null text equals an empty
    one.  The largest id of a group stays.  Rows without an id are counted
    and never stay unless alone; rows that repeat the staying id all stay,
    as they are one document delivered twice.  No rows give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The length acts as the first digit, so all documents of a part end together.
    level = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("part"), text.alias("rest"))
    width = FIRST_BYTES
    finished = []
    first = True
    while True:
        level = _split(level, width, first)
        finished.append(level.filter("rest IS NULL").select("id", "sha", "part", F.lit(width).alias("depth")))
        level = level.filter("rest IS NOT NULL")
        if level.isEmpty():
            break
        first = False
        width *= RADIX_GROWTH
    rows = reduce(DataFrame.unionByName, finished)
    groups = rows.filter("part IS NOT NULL").groupBy("depth", "part").agg(
        F.max("id").alias("keep"), F.count(F.lit(1)).alias("size")
    )
    return rows.join(written(groups, "radix-groups").hint("merge"), ["depth", "part"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("keep", "id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | F.col("id").eqNullSafe(F.col("keep"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def _split(level: DataFrame, width: int, first: bool) -> DataFrame:
    """Split each part by the next ``width`` bytes of its documents.

    Returns id, sha, part (null for a document alone in its part) and rest
    (null once the document is alone or has ended).
    """
    if first:
        # Lower-case whole texts only where they are needed: in the join's other columns.
        head = F.substring(lower_ascii(F.substring("rest", 1, width)).cast("binary"), 1, width)
        whole = lower_ascii("rest")
        sha, rest = F.unhex(F.sha2(whole.cast("binary"), 256)), whole.cast("binary")
    else:
        head = F.substring("rest", 1, width)
        sha, rest = F.col("sha"), F.col("rest")
    tail = F.substring(rest, width + 1, 2**31 - 1)
    parts = (
        level.select("part", head.alias("head"))
        .groupBy("part", "head")
        .count()
        .filter("count > 1")
        .select(F.col("part"), F.col("head"), F.monotonically_increasing_id().alias("next"))
    )
    rows = level.select("id", "part", head.alias("head"), sha.alias("sha"), tail.alias("tail"))
    # The list of parts grows with the corpus: the same shuffle join at every size.
    joined = rows.join(written(parts, "radix-parts").hint("merge"), ["part", "head"], "left")
    return written(
        joined.select(
            "id",
            "sha",
            F.col("next").alias("part"),
            F.when(F.col("next").isNotNull() & (F.octet_length("tail") > 0), F.col("tail")).alias("rest"),
        ),
        "radix-level",
    )
