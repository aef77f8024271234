"""Benchmark items that stand in training documents.

The test items form a BM25 inverted index whose term weights use document
frequencies of the training corpus; an item's weights are scaled to add up to
1.  Every passage of every document is a query, and all items scoring
``LEAST_SCORE`` or more are retrieved.  Two exact bounds keep this cheap.  An
item can only reach the score with one of its heavy terms, because the others
together weigh less, so passages without such a term are passed over by array
operations.  For the rest, the largest weight of each term within each block
of items bounds the score of the whole block, and only blocks whose bound
reaches the threshold are opened.

A retrieved item counts as leaked if enough of its five-word sequences stand in
the passage, from its first half (the question) as well as from its second
(the answer).  In scripts written without spaces, such as Chinese and Thai,
each character counts as a word, so an item is found in the middle of a
paragraph too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blockmax import BlockMaxIndex
from tillroll.llm.termstats import document_counts
from tillroll.llm.textarrays import HashSet, Slice, Words, mix, slices

SHINGLE = 5
LEAST_SCORE = 0.5
LEAST_OVERLAP = 0.5
LEAST_HALF = 0.25
SATURATION, LENGTH_SHARE = 1.2, 0.75
ITEMS_AT_ONCE = 20_000


def word_terms(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice and the text each belongs to."""
    words = part.unicode_words()
    return words.hashes, words.text


def shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash of every run of ``size`` words, or one of all words if there are fewer."""
    size = min(size, len(hashes))
    runs = np.lib.stride_tricks.sliding_window_view(hashes, size) if size else np.zeros((0, 1), np.uint64)
    factors = mix(np.arange(1, runs.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((runs * factors).sum(axis=1, dtype=np.uint64))


@dataclass
class ItemIndex:
    """Benchmark items by term, the terms one of which every retrieved item needs, and the items' sequences."""

    ids: np.ndarray
    terms: np.ndarray
    heavy: np.ndarray
    index: BlockMaxIndex
    halves: list[tuple[np.ndarray, np.ndarray]]
    sizes: np.ndarray
    passage: int

    def __post_init__(self) -> None:
        self.known, self.telling = HashSet(self.terms), HashSet(self.terms[self.heavy])

    def above(self, terms: np.ndarray) -> np.ndarray:
        """Items whose terms in ``terms`` (distinct) weigh ``LEAST_SCORE`` or more together."""
        least, once = LEAST_SCORE - 1e-9, np.ones(len(terms))
        opened = self.index.bounds(terms, once) >= least
        return np.flatnonzero(self.index.scores(terms, once, opened) >= least)

    def leaks(self, words: Words, row: int) -> dict[int, float]:
        """Positions of the items that stand in text ``row`` of a slice, and how much of each does."""
        start, end = words.first[row], words.first[row + 1]
        hashes = words.hashes[start:end]
        at, _ = self.telling.find(hashes)
        # Passages overlap by half, so one of them holds any item whole.
        numbers = np.unique(np.concatenate([at // self.passage, np.maximum(at // self.passage - 1, 0)]))
        found: dict[int, float] = {}
        for number in numbers.tolist():
            passage = hashes[number * self.passage : (number + 2) * self.passage]
            _, terms = self.known.find(passage)
            items = self.above(np.unique(terms))
            if len(items):
                # An item of fewer words than a sequence must stand there whole.
                runs = {size: shingles(passage, size) for size in np.unique(self.sizes[items]).tolist()}
                for item in items.tolist():
                    held = [np.isin(half, runs[self.sizes[item]]) for half in self.halves[item]]
                    overlap = float(np.concatenate(held).mean())
                    if overlap >= LEAST_OVERLAP and min(h.mean() for h in held if len(h)) >= LEAST_HALF:
                        found[item] = max(overlap, found.get(item, 0.0))
        return found


def item_index(items: DataFrame, docs: DataFrame) -> ItemIndex:
    """Index all rows of ``items`` (item_id, text), weighing terms by their frequency in ``docs``."""
    table = items.select("item_id", "text").orderBy("item_id", "text").toArrow().combine_chunks()
    texts = table["text"].combine_chunks().cast(pa.string()) if len(table) else pa.array([], pa.string())
    lists = []
    for part in slices(texts):
        words = part.unicode_words()
        lists += [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    sizes = np.array([len(x) for x in lists], np.int64)
    terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *lists]), return_inverse=True)
    total = docs.count()
    seen = document_counts(docs, terms, word_terms)
    idf = np.log(1 + (total - seen + 0.5).clip(0.5) / (seen + 0.5))
    pairs, counts = np.unique(term * max(len(lists), 1) + np.repeat(np.arange(len(lists)), sizes), return_counts=True)
    term, item = pairs // max(len(lists), 1), pairs % max(len(lists), 1)
    damped = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * sizes / max(sizes.mean() if len(sizes) else 0, 1))
    weight = idf[term] * counts * (SATURATION + 1) / (counts + damped[item])
    weight /= np.maximum(np.bincount(item, weights=weight, minlength=len(lists)), 1e-12)[item]
    # Within an item, from the lightest term up, those that stay below the score together aren't heavy.
    order = np.lexsort((weight, item))
    running = np.cumsum(weight[order])
    before = np.concatenate([[0], running])[np.searchsorted(item[order], np.arange(len(lists)))]
    heavy = np.unique(term[order][running - before[item[order]] >= LEAST_SCORE - 1e-9])
    halves = [tuple(np.array_split(np.unique(shingles(x)) if len(x) < 2 * SHINGLE else shingles(x), 2)) for x in lists]
    return ItemIndex(
        table["item_id"].to_numpy(), terms, heavy, BlockMaxIndex(term, item, weight, len(terms), len(lists)), halves,
        np.minimum(sizes, SHINGLE), max(int(sizes.max(initial=1)), 1),
    )


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item that stands in it: doc_id, item_id, overlap.

    ``overlap`` is the share of the item's five-word sequences found in one
    passage.  Items and documents without words match nothing; items of equal
    text are each reported.  A benchmark of more than ``ITEMS_AT_ONCE`` items
    is indexed in as many parts as it takes, so an index always fits a task.
    Case is folded for all letters.
    """
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    items = items.select("item_id", F.lower("text").alias("text"))
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.unionByName, (_find(docs, item_index(items.filter(part == k), docs)) for k in range(parts)))


def _find(docs: DataFrame, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows, items, overlaps = [], [], []
            for part in slices(batch.column(1)):
                words = part.unicode_words()
                at, _ = index.telling.find(words.hashes)
                for row in np.unique(words.text[at]).tolist():
                    for item, overlap in index.leaks(words, row).items():
                        rows.append(part.row + row)
                        items.append(index.ids[item])
                        overlaps.append(overlap)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                 pa.array(overlaps, pa.float64())],
                ["doc_id", "item_id", "overlap"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, item_id long, overlap double")
