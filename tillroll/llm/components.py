"""Connected components of documents by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written


def smallest_ids(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``ids`` with a column label: the smallest id that ``links`` (id, key) connect it to.

    In each round every linked id takes the smallest label among its neighbours
    and then the label of that label, which halves long chains.  Only linked
    ids take part, and the rounds end when nothing changes.
    """
    pairs = links.union(links.select("key", "id")).toDF("id", "other").distinct()
    pairs = written(pairs, "components-pairs")
    labels = pairs.select("id").distinct().withColumn("label", F.col("id"))
    while True:
        offered = pairs.join(labels.toDF("other", "offer"), "other").groupBy("id").agg(F.min("offer").alias("offer"))
        step = labels.join(offered, "id").select("id", F.least("label", "offer").alias("near"), "label")
        targets = step.select(F.col("id").alias("near"), F.col("near").alias("far"))
        moved = written(step.join(targets, "near").select("id", F.least("near", "far").alias("label"),
                                                          (F.col("near") < F.col("label")).alias("moved")), "components")
        labels = moved.select("id", "label")
        if moved.filter("moved").isEmpty():
            return ids.join(labels, "id", "left").select(*ids.columns, F.coalesce("label", "id").alias("label"))
