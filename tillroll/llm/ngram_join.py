"""Near duplicates by a prefix-tree join on word n-grams.

A document is the set of its word sequences, in the order of their
hashes.  Similar sets are found in prefix trees, where sets with a common
beginning are walked together and subtrees that can't reach the needed overlap
are pruned.

Which documents share a tree is settled exactly, by counting differences.  Two
sets with a similarity of 0.9 differ in at most a ninth of the smaller one's
elements.  Cut into one part more than that, by ranges of the hash, they must
agree in a whole part, so documents meet under the hashes of their parts.
Unrelated texts share words but hardly ever all of a part.  At lower similarities
such parts get too small to tell texts apart.  There the sets are ordered with
the most common sequences last, and documents meet under their first elements,
several of which similar sets always share.

Texts are compared in two passes, so that they are not copied once per part:

1. Equal sets become one.  The rest meet once, under the smallest part that
   they share with anyone.  The links found join them into groups.
2. Parts that still bring different groups together are the only places where a
   link can be missing.  Documents connected by such parts are gathered and
   compared.

A gathering of many documents is dealt out over several tasks: in the first
pass around a common leader, in the second as pairs of blocks of bounded size.
Members of the largest group are linked already, so only the others are compared
with them and with each other.  Neither pass drops a pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import smallest_ids
from tillroll.llm.prefix_tree import PrefixTree, similar_groups
from tillroll.llm.tables import written
from tillroll.llm.textarrays import NOT_SPACE, Slice, mix, slices

SHINGLE = 5
PERCENT = 80
# Parts of a set hold this many elements at least, or single elements take their place.
LEAST_PART = 6
# Similar large sets share this many of their first elements.  A line or passage in common gives fewer.
SHARED_ELEMENTS = 12
# A slice holds a few hundred texts; a sequence in this many of them may be a common one.
COMMON_IN_SLICE = 3
COMMON = 50_000
NONE = np.zeros(0, np.uint64)
# Sets are cut alike if their sizes lie between the same powers of this ratio.
SIZE_CLASS = 1.25
TASK_DOCUMENTS = 2_000
BLOCK_DOCUMENTS = 5_000


@dataclass(frozen=True)
class Measure:
    """Words in a sequence, the least similarity in hundredths, and the sequences that sort last."""

    shingle: int
    percent: int
    common: np.ndarray = field(default_factory=lambda: NONE)

    @property
    def difference(self) -> float:
        """The largest difference of two similar sets, as a share of the smaller one."""
        return (100 - self.percent) / self.percent

    @property
    def by_element(self) -> bool:
        return self.difference * LEAST_PART > 1


def shingle_sets(part: Slice, measure: Measure) -> list[np.ndarray]:
    """The sorted hashes of the distinct word sequences of each text.

    A text of fewer than ``shingle`` words has one sequence, all its words, and one without words none.
    """
    words, length, common = part.words(NOT_SPACE), measure.shingle, measure.common
    factors = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    n = np.diff(words.first)
    padded = np.append(words.hashes, np.zeros(length - 1, np.uint64))
    runs = sum(padded[i : i + len(words.hashes)] * factors[i] for i in range(length))
    runs = mix(runs)
    if measure.by_element:
        runs >>= np.uint64(1)
    if len(common) and len(runs):
        near = np.minimum(np.searchsorted(common, runs), len(common) - 1)
        runs = np.where(common[near] == runs, runs | np.uint64(1 << 63), runs)
    sets = []
    for first, size in zip(words.first[:-1].tolist(), n.tolist()):
        if 0 < size < length:
            whole = (words.hashes[first : first + size] * factors[:size]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(whole + np.uint64(size)))
        else:
            sets.append(np.unique(runs[first : first + max(size - length + 1, 0)]))
    return sets


def common_shingles(docs: DataFrame, measure: Measure) -> np.ndarray:
    """The most common sequences of the corpus.  They only settle the order, so none is missed or wrong."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found, counts = np.unique(np.concatenate(shingle_sets(part, measure)), return_counts=True)
                often = counts >= COMMON_IN_SLICE
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"]
                )

    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def part_hashes(one: np.ndarray, measure: Measure) -> np.ndarray:
    """Hashes of which any similar but different set has at least one, too."""
    share, percent = measure.difference, measure.percent
    if len(one) * share < 1:
        return NONE  # so small a set is similar to equal ones only
    differing = len(one) - -(-percent * len(one) // 100)
    if measure.by_element:
        return one[: differing + min(max(len(one) // 20, 1), SHARED_ELEMENTS)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(one + np.uint64(1)), dtype=np.uint64)])
    found = []
    # The smaller set of a pair sets the number of parts: this one, or one down to ``percent`` of its size.
    for level in {int(math.log(size, SIZE_CLASS) + 1e-9) for size in (len(one), -(-percent * len(one) // 100))}:
        parts = int(SIZE_CLASS ** (level + 1) * share + 1e-9) + 1
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        cuts = np.concatenate([[0], np.searchsorted(one, edges), [len(one)]])
        full = np.flatnonzero(np.diff(cuts))
        found.append(mix(sums[cuts[full + 1]] - sums[cuts[full]] + mix(np.uint64(parts << 32) + full.astype(np.uint64))))
        if len(full) < parts:
            # The part that agrees may be an empty one.  Then both sets come here and share an early element.
            found.append(one[: differing + 1])
    return np.unique(np.concatenate(found))


def _sketches(docs: DataFrame, measure: Measure) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set, and its part hashes."""
    shared = docs.sparkSession.sparkContext.broadcast(measure)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part, shared.value)
                keys = [mix(s).sum(dtype=np.uint64).tobytes() + mix(~s).sum(dtype=np.uint64).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.row : part.row + len(part)], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.binary()),
                     pa.array([part_hashes(s, shared.value).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "key", "parts"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, key binary, parts array<long>")


Group = list[tuple[int, bool, np.ndarray]]
Links = Callable[[Group, int], Iterator[tuple[int, int]]]


def _compare(rows: DataFrame, measure: Measure, links_of: Links) -> DataFrame:
    """Links (id, key) found by ``links_of`` among rows (part, task, id, asks, text) of one part and task."""
    shared = rows.sparkSession.sparkContext.broadcast(measure)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = shared.value

        def links(group: Group) -> pa.RecordBatch:
            pairs = list(links_of(group, measure.percent)) if len(group) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in pairs], pa.int64()), pa.array([b for _, b in pairs], pa.int64())], ["id", "key"]
            )

        held, group = None, []
        for batch in batches:
            places = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            ids, asks = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for part in slices(batch.column(4)):
                for row, one in enumerate(shingle_sets(part, measure), part.row):
                    if places[row] != held:
                        yield links(group)
                        held, group = places[row], []
                    group.append((ids[row], asks[row], one))
        yield links(group)

    spread = rows.repartition("part", "task").sortWithinPartitions("part", "task", "id")
    return spread.select("part", "task", "id", "asks", "text").mapInArrow(run, "id long, key long")


def _first_links(group: Group, percent: int) -> Iterator[tuple[int, int]]:
    for i, first in enumerate(similar_groups([one for _, _, one in group], percent)):
        if i != first:
            yield group[i][0], group[first][0]


def _missing_links(group: Group, percent: int) -> Iterator[tuple[int, int]]:
    """Links within a block whose members all ask, or from those who ask to the others."""
    others = [(id_, one) for id_, asks, one in group if not asks]
    if not others:
        yield from _first_links(group, percent)
    elif len(others) < len(group):
        tree = PrefixTree([one for _, one in others], percent)
        for id_, asks, one in group:
            if asks:
                yield from ((id_, others[i][0]) for i in tree.similar(one))


def _by_size(gathered: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Large gatherings split into overlapping ranges of set size, in which all similar sets meet.

    Sizes of similar sets lie in the same class or in neighbouring ones, so each
    set goes to its own range and the one below.
    """
    counts = gathered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # Slightly wide classes, so that rounding can't put similar sets two apart.
    at = F.floor(F.log("size") / math.log(100.1 / percent))
    ranges = F.when(F.col("n") > BLOCK_DOCUMENTS, F.array(at, at - 1)).otherwise(F.array(F.lit(None).cast("long")))
    rows = gathered.join(counts, "part").join(sizes, "id").select("part", "group", "id", F.explode(ranges).alias("range"))
    return rows.withColumn("part", F.when(F.col("range").isNull(), F.col("part")).otherwise(F.xxhash64("part", "range")))


def _in_pairs_of_blocks(gathered: DataFrame) -> DataFrame:
    """The rows (part, group, id) of each gathering as (part, id, asks, task), every needed pair in one task.

    A gathering that fits into a block is one task.  In a larger one the
    largest group and the rest are cut into blocks: each block of the rest
    meets every block of the group, every other block of the rest, and itself.
    """
    groups = gathered.groupBy("part", "group").agg(F.count(F.lit(1)).alias("n"))
    sizes = groups.groupBy("part").agg(
        F.sum("n").alias("n"), F.max("n").alias("n_main"), F.max_by("group", F.struct("n", "group")).alias("main")
    )

    def blocks(size: Column) -> Column:
        return F.greatest(F.ceil(size / BLOCK_DOCUMENTS), F.lit(1)).cast("long")

    sizes = sizes.select("part", "n", "main", blocks(F.col("n_main")).alias("mains"),
                         blocks(F.col("n") - F.col("n_main")).alias("rests"))
    mains, rests = F.col("mains"), F.col("rests")
    place = F.xxhash64("id")
    in_main, in_rest = F.pmod(place, mains), F.pmod(place, rests)

    def every(count: Column, task: Callable[[Column], Column], asks: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), count - 1), lambda i: F.struct(task(i).alias("task"), asks(i).alias("asks")))

    whole = F.array(F.struct(F.lit(0).cast("long").alias("task"), F.lit(True).alias("asks")))
    of_main = every(rests, lambda i: i * mains + in_main, lambda i: F.lit(False))
    with_main = every(mains, lambda i: in_rest * mains + i, lambda i: F.lit(True))
    with_rest = every(
        rests, lambda i: rests * mains + F.least(i, in_rest) * rests + F.greatest(i, in_rest), lambda i: in_rest <= i
    )
    tasks = F.when(F.col("n") <= BLOCK_DOCUMENTS, whole).when(F.col("group") == F.col("main"), of_main)
    return gathered.join(sizes, "part").select(
        "part", "id", F.inline(tasks.otherwise(F.concat(with_main, with_rest)))
    )


def _unsettled(labelled: DataFrame, classes: DataFrame, measure: Measure) -> DataFrame:
    """The rows (part, id, label) whose part brings different groups together.

    Where single elements are shared, a document also needs as many of them as
    any similar set of at least ``percent`` of its size would share.
    """
    def mixed(rows: DataFrame) -> DataFrame:
        parts = rows.groupBy("part").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
        return rows.join(parts.select("part"), "part")

    rows = mixed(labelled)
    if not measure.by_element:
        return rows
    smaller = F.floor(F.ceil(F.col("size") * measure.percent / 100) / 20)
    least = F.greatest(F.lit(1), F.least(smaller, F.lit(SHARED_ELEMENTS)))
    enough = rows.groupBy("id").count().join(classes.select("id", "size"), "id").filter(F.col("count") >= least)
    return mixed(rows.join(enough.select("id"), "id"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Documents whose sets of ``shingle``-word sequences have a Jaccard similarity
    of ``percent`` hundredths or more are linked; ``component_id`` is the smallest doc_id reachable by links.
    A null or empty text has no sequences and is linked with nothing.  Rows
    that repeat a doc_id belong to one component; a null doc_id gives null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measure = Measure(shingle, percent)
    if measure.by_element:
        measure = replace(measure, common=common_shingles(docs, measure))
    sketches = written(_sketches(docs, measure), "ngram-sketches")
    sets = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one: the smallest id stands for all.
    same = sets.groupBy("key")
    classes = written(same.agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size")), "ngram-sets")
    # Part hashes are most of the data, so they are neither written again nor shuffled once more to be counted.
    parts = same.agg(F.min("doc_id").alias("id"), F.first("parts").alias("parts")).select("id", F.explode("parts").alias("part"))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("part"))
    meeting = written(parts.withColumn("sharing", sharing).filter("sharing > 1").select("part", "id"), "ngram-meetings")
    texts = docs.withColumnRenamed("doc_id", "id").hint("merge")

    def with_texts(rows: DataFrame) -> DataFrame:
        return rows.join(texts, "id").dropDuplicates(["id", "part", "task"])

    first = meeting.groupBy("id").agg(F.min("part").alias("part"))
    counts = first.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("leader")).filter("n > 1")
    tasks = F.ceil(F.col("n") / TASK_DOCUMENTS).cast("int")
    own = F.array(F.pmod(F.xxhash64("id"), tasks).cast("int"))
    every = F.sequence(F.lit(0), tasks - 1)
    rows = first.join(counts, "part").select(
        "part", "id", F.lit(True).alias("asks"),
        F.explode(F.when(F.col("id") == F.col("leader"), every).otherwise(own)).alias("task"),
    )
    links = written(_compare(with_texts(rows), measure, _first_links), "ngram-links")
    groups = smallest_ids(classes.select("id"), links)

    labelled = written(_unsettled(meeting.join(groups.hint("merge"), "id"), classes, measure), "ngram-unsettled")
    nearest = labelled.groupBy("part").agg(F.min("id").alias("key"))
    gathered = smallest_ids(
        labelled.select("id", F.col("label").alias("group")).distinct(),
        labelled.join(nearest, "part").filter("id <> key").select("id", "key"),
    ).withColumnRenamed("label", "part")
    rows = _in_pairs_of_blocks(_by_size(gathered, classes.select("id", "size"), percent))
    more = written(_compare(with_texts(rows), measure, _missing_links), "ngram-links")
    groups = smallest_ids(classes.select("id"), links.union(more).distinct())

    labels = classes.select("key", "id").join(groups.hint("merge"), "id").select("key", "label")
    return sketches.join(labels.hint("merge"), "key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("label", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
