"""Long strings that repeat across or within documents, by a family of sampled suffix indexes.

Every string of ``LENGTH`` bytes that stands in two places is found exactly,
without an entry for every suffix of the corpus:

* Winnowing picks the suffixes to index: of all 32-byte grams that start within
  a window the one with the smallest hash.  Equal strings pick the same suffix,
  so each repeated string holds a suffix that is indexed in both places.
* A suffix is filed under the hash of a block of ``BLOCK`` bytes around its
  start, reaching to the right or to the left.  A string of ``LENGTH`` bytes
  around the suffix holds one of the two blocks whole.
* The index is a family of levels.  A new batch of
  documents becomes a level of its own and is merge-joined with the older ones
  to find blocks that repeat; levels of equal size are then merged, so each
  entry is rewritten only a logarithmic number of times as batches arrive.
* Only places of repeated blocks are compared.  Each brings the bytes next to
  its block, and equal windows of these bytes are equal strings around the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written
from tillroll.llm.textarrays import Slice, mix, powers, slices

LENGTH = 400
GRAM = 32
BLOCK = LENGTH // 2
# Start of the block to the left of a suffix.  Strings that begin earlier than BLOCK bytes before it hold this block.
LEFT = BLOCK - GRAM


def _window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    n = max(len(data) - size + 1, 0)
    return mix((sums[size : size + n] - sums[:n]) * down[:n])


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of ``size`` values, by doubling."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def block_places(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, hash) of the blocks under which a slice's suffixes are filed."""
    sizes = np.diff(part.offsets)
    if not (sizes >= LENGTH).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = _window_hashes(part.data, GRAM)
    # The position in the lower half makes the leftmost of equal grams the smallest.
    ordered = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    least = _least(ordered, LENGTH - GRAM + 1)
    # Only windows that lie within one text count.
    text = np.repeat(np.arange(len(part)), sizes)[: len(least)]
    inside = np.arange(len(least)) + LENGTH <= part.offsets[text + 1]
    picked = np.unique((least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64))
    starts = np.unique(np.concatenate([picked, picked - LEFT]))
    owner = np.searchsorted(part.offsets, starts, "right") - 1
    # A block to the left may begin in the text before; the suffix's own text then has none there.
    whole = (starts >= 0) & (starts + BLOCK <= part.offsets[np.minimum(owner, len(part) - 1) + 1])
    starts, owner = starts[whole], owner[whole]
    return owner, starts - part.offsets[owner], part.substring_hashes(part.data, starts, starts + BLOCK)


def suffix_entries(docs: DataFrame) -> DataFrame:
    """(block, doc_id, start): the sampled suffixes of a batch of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for part in slices(batch.column(1)):
                text, start, block = block_places(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.view(np.int64)), ids.take(pa.array(part.row + text)), pa.array(start)],
                    ["block", "doc_id", "start"],
                )

    return docs.mapInArrow(run, "block long, doc_id long, start long")


class SuffixLevels:
    """The index family: written levels of entries and the blocks known to repeat."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.repeated: list[DataFrame] = []

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents (doc_id, text) and note the blocks it repeats."""
        level = written(suffix_entries(docs), "suffix-level")
        own = level.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
        again = [own.join(old.hint("merge"), "block", "left_semi") for _, old in self.levels]
        self.repeated.append(reduce(DataFrame.union, [own.filter("n > 1"), *again]).select("block"))
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            _, old = self.levels.pop()
            both = old.union(level).repartition("block").sortWithinPartitions("block")
            level, rank = written(both, "suffix-level"), rank + 1
        self.levels.append((rank, level))

    def places(self) -> DataFrame:
        """All entries of all levels whose block stands in two places or more."""
        blocks = reduce(DataFrame.union, self.repeated).distinct()
        entries = reduce(DataFrame.union, (level for _, level in self.levels))
        return entries.join(blocks.hint("merge"), "block")


def _surroundings(texts: DataFrame, places: DataFrame) -> DataFrame:
    """For each place its block and the bytes around it: up to ``BLOCK`` before and as many after, joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False))
            batch = batch.take(pa.array(held))
            for part in slices(batch.column(1)):
                data = part.data.tobytes()
                blocks, rows, starts, before, around = [], [], [], [], []
                for row, entries in enumerate(batch.column(2)[part.row : part.row + len(part)].to_pylist()):
                    low, high = part.offsets[row : row + 2].tolist()
                    for entry in entries:
                        at = low + entry["start"]
                        left = max(low, at - BLOCK)
                        blocks.append(entry["block"])
                        rows.append(part.row + row)
                        starts.append(entry["start"])
                        before.append(at - left)
                        around.append(data[left:at] + data[at + BLOCK : min(high, at + 2 * BLOCK)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks, pa.int64()), batch.column(0).take(pa.array(rows, pa.int64())),
                     pa.array(starts, pa.int64()), pa.array(before, pa.int32()), pa.array(around, pa.binary())],
                    ["block", "doc_id", "start", "before", "around"],
                )

    by_text = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "block")).alias("places"))
    joined = texts.join(by_text.hint("merge"), "doc_id", "left")
    return joined.mapInArrow(run, "block long, doc_id long, start long, before int, around binary")


def _keyed(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Places with a key of what surrounds them, and each distinct surrounding once."""
    block, before = batch.column(0).to_numpy().view(np.uint64), batch.column(3).to_numpy().astype(np.uint64)
    hashes = [p.substring_hashes(p.data, p.offsets[:-1], p.offsets[1:]) for p in slices(batch.column(4))]
    keys = mix(np.concatenate([np.zeros(0, np.uint64), *hashes]) + mix(block + before))
    column = pa.array(keys.view(np.int64))
    places = pa.RecordBatch.from_arrays([*batch.columns[:3], column], ["block", "doc_id", "start", "key"])
    return places, _distinct(pa.RecordBatch.from_arrays([batch.column(0), column, *batch.columns[3:]],
                                                        ["block", "key", "before", "around"]))


def _distinct(around: pa.RecordBatch) -> pa.RecordBatch:
    _, first = np.unique(around.column(1).to_numpy(), return_index=True)
    return around.take(pa.array(np.sort(first)))


def _equal_windows(places: pa.RecordBatch, around: pa.RecordBatch) -> pa.RecordBatch:
    """(doc_id, start, stop) of what repeats at ``places``, which are all those of their blocks.

    Each distinct surrounding is compared once; one that several places share repeats wherever it is long enough.
    """
    known, n = np.unique(places.column(3).to_numpy(), return_counts=True)
    shared = n[np.searchsorted(known, around.column(1).to_numpy())] > 1
    block, before = around.column(0).to_numpy().view(np.uint64), around.column(2).to_numpy().astype(np.int64)
    keys, rows, shifts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in slices(around.column(3)):
        if len(part.data) < BLOCK:
            continue
        hashes = _window_hashes(part.data, BLOCK)
        row = np.repeat(np.arange(len(part)), np.diff(part.offsets))[: len(hashes)]
        inside = np.flatnonzero(np.arange(len(hashes)) + BLOCK <= part.offsets[row + 1])
        row = row[inside]
        # Where the string starts, seen from the block: equal strings around one block start equally far before it.
        shift = inside - part.offsets[row] - before[part.row + row]
        row = row + part.row
        keys.append(mix(hashes[inside] + mix(block[row] + shift.astype(np.uint64))))
        rows.append(row)
        shifts.append(shift)
    keys, rows, shifts = np.concatenate(keys), np.concatenate(rows), np.concatenate(shifts)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = shared[rows]
    again[order[1:][same]] = again[order[:-1][same]] = True
    rows, shifts = rows[again], shifts[again]
    # Strings around one block overlap, so the first and the last of a place span all of them.
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    last = np.append(first, len(rows))[1:] - 1
    found = around.column(1).to_numpy()[rows[first]]
    order = np.argsort(found)
    at = np.searchsorted(found[order], places.column(3).to_numpy())
    held = np.flatnonzero(np.append(found[order], 0)[at] == places.column(3).to_numpy()) if len(found) else at[:0]
    held = held[at[held] < len(found)]
    span, start = order[at[held]], places.column(2).to_numpy()[held]
    return pa.RecordBatch.from_arrays(
        [places.column(1).take(pa.array(held)), pa.array(start + shifts[first][span]),
         pa.array(start + shifts[last][span] + LENGTH)],
        ["doc_id", "start", "stop"],
    )


def repeated_spans(texts: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, start, stop) of strings of ``LENGTH`` bytes or more that also start elsewhere; spans may overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            both = list(_keyed(batch))
            if held:
                both = [pa.concat_batches(x) for x in zip(held, both)]
                both[1] = _distinct(both[1])
            # Places of the last block may go on in the next batch.
            full = [int(np.searchsorted(x.column(0).to_numpy(), batch.column(0)[-1].as_py())) for x in both]
            held = [x.slice(at) for x, at in zip(both, full)]
            if full[0]:
                yield _equal_windows(*(x.slice(0, at) for x, at in zip(both, full)))
        if held:
            yield _equal_windows(*held)

    around = _surroundings(texts, places).repartition("block").sortWithinPartitions("block")
    return around.mapInArrow(run, "doc_id long, start long, stop long")


def remove_repeats(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, removed and kept.

    ``removed`` lists the byte ranges, merged and in order, that are covered by
    a string of ``LENGTH`` bytes which also starts anywhere else, in the same
    text included; ``kept`` is the rest as bytes, since a range may end within
    a character.  The documents are indexed in ``batches`` steps.  A null text
    counts as empty.  Rows without doc_id are searched but keep all their bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    index = SuffixLevels()
    for k in range(batches):
        index.add(texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in slices(batch.column(1)):
                removed, kept = [], []
                for row, spans in enumerate(batch.column(2)[part.row : part.row + len(part)].to_pylist()):
                    text = part.data[part.offsets[row] : part.offsets[row + 1]]
                    merged: list[dict[str, int]] = []
                    for span in sorted(spans or [], key=lambda s: s["start"]):
                        if merged and span["start"] <= merged[-1]["stop"]:
                            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
                        else:
                            merged.append(span)
                    edges = [0, *(x for s in merged for x in (s["start"], s["stop"])), len(text)]
                    removed.append(merged)
                    kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.row : part.row + len(part)], pa.array(np.diff(part.offsets)),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                     pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "removed", "kept"],
                )

    spans = repeated_spans(texts, index.places())
    by_text = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return texts.join(by_text.hint("merge"), "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    )
