"""Corpus-wide counts of a given set of terms."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textarrays import HashSet, Slice, distinct_per_text, slices


def word_terms(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice and the text each belongs to."""
    words = part.words()
    return words.hashes, words.text


def document_counts(
    docs: DataFrame, terms: np.ndarray, terms_of: Callable[[Slice], tuple[np.ndarray, np.ndarray]] = word_terms
) -> np.ndarray:
    """For each hash in ``terms``, the number of rows of ``docs`` whose column ``text`` holds it."""
    known = HashSet(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                hashes, text = terms_of(part)
                at, term = known.find(hashes)
                _, term, _ = distinct_per_text(text[at], term)
                total += np.bincount(term, minlength=len(terms))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    counts = np.zeros(len(terms), np.int64)
    for term, n in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts
