"""Customer identity clusters: ids linked transitively by a shared email or phone.

The links form a bipartite graph between customers and contact keys
(normalised email, ten-digit phone).  Connected components are found by
min-label propagation with pointer jumping, entirely with joins and
aggregations:

1. every customer starts with its own id as label;
2. each key takes the smallest label of its customers, and each customer
   the smallest label of its keys (two aggregations, so a key shared by a
   third of all customers is reduced map-side, never gathered);
3. each customer then jumps to its label's label, which halves long chains;
4. repeat until no label changes.

No pairs of customers are ever formed.  The label table is checkpointed to
the shared folder in every round so the lineage stays short and a lost
executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rules as R
from tillroll.functions.text import null_if_missing, strip_ws


def contact_keys(customers: DataFrame) -> DataFrame:
    """(id, key) edges: ``e:`` + trimmed lower-case valid email, ``p:`` + ten-digit phone."""
    email = F.when(R.is_email("email"), F.concat(F.lit("e:"), F.lower(strip_ws(null_if_missing("email")))))
    digits = F.regexp_replace(null_if_missing("phone"), "[^0-9]", "")
    phone = F.when(F.length(digits) == 10, F.concat(F.lit("p:"), digits))
    return customers.select(
        "id", F.explode(F.filter(F.array(email, phone), lambda k: k.isNotNull())).alias("key")
    ).distinct()


def connected_labels(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id of each connected component of the customer-key graph."""
    labels = ids.select("id", F.col("id").alias("label"))
    while True:
        key_label = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = edges.join(key_label, "key").groupBy("id").agg(F.min("klabel").alias("plabel"))
        step = labels.join(proposed, "id", "left").select(
            "id", F.least("label", F.coalesce("plabel", "label")).alias("label")
        )
        parents = step.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parents, "label", "left").select(
            "id", F.least("label", F.coalesce("grand", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old"))
        if changed.limit(1).count() == 0:
            return jumped
        labels = jumped


def identity_clusters(customers: DataFrame) -> DataFrame:
    """(id, cluster_id, cluster_size) for every valid customer."""
    ids = customers.select("id").distinct()
    labels = connected_labels(ids, contact_keys(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")
