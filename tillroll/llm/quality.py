"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one score f(text) and ordered thresholds t1 < t2 ...
give P(grade > k) = sigmoid(f - tk).  All grades share the weights of f, so a
rating scale of any length needs one weight per feature.  Features are hashed
words, the signs between words, words in capitals and immediate repeats, each
by its share of the text, so a text of any length gives a comparable score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.tables import labelled_texts
from tillroll.llm.textarrays import Slice, distinct_per_text, slices

FEATURES = 1 << 15
RATED_TEXTS = 10_000
STEPS = 200


def features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) triples in the order of texts; the last feature marks a text without words."""
    words = part.words()
    text, n = words.text, np.diff(words.first)
    following = np.flatnonzero(text[1:] == text[:-1])
    between = part.substring_hashes(part.data, words.ends[following], words.starts[following + 1])
    repeats = following[words.hashes[following] == words.hashes[following + 1]]
    capitals = np.concatenate([[0], np.cumsum((part.data >= 65) & (part.data <= 90))])
    loud = np.flatnonzero(2 * (capitals[words.ends] - capitals[words.starts]) > words.ends - words.starts)
    half = np.uint64(FEATURES // 2)
    feature = np.concatenate([
        (words.hashes % half).astype(np.int64),
        (between % (half - np.uint64(3)) + half).astype(np.int64),
        np.full(len(repeats), FEATURES - 3), np.full(len(loud), FEATURES - 2), np.full((n == 0).sum(), FEATURES - 1),
    ])
    text = np.concatenate([text, text[following], text[repeats], text[loud], np.flatnonzero(n == 0)])
    text, feature, counts = distinct_per_text(text, feature)
    return text, feature, np.sqrt(counts / np.maximum(n, 1)[text])


@dataclass
class GradeModel:
    """Weights of the features and ordered thresholds between ``grades``."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, part: Slice) -> np.ndarray:
        """P(grade > k) for each text of a slice (rows) and each grade k but the last."""
        text, feature, value = features(part)
        score = np.bincount(text, weights=self.weights[feature] * value, minlength=len(part))
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(text: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, penalty=1e-4) -> GradeModel:
    """Fit the model to the features of the texts and their grades by gradient steps of adapted size."""
    grades, level = np.unique(grade, return_inverse=True)
    cuts = max(len(grades) - 1, 0)
    above = level[:, None] > np.arange(cuts)
    rate = above.mean(axis=0) if len(grade) else np.zeros(0)
    # Threshold k is the first one plus k positive gaps, which keeps them in order.
    first = np.log((1 - rate) / rate)
    shape = np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    at = np.concatenate([np.zeros(FEATURES), shape])
    mean, spread = np.zeros(len(at)), np.zeros(len(at))
    for step in range(1, STEPS + 1 if cuts else 1):
        weights, gaps = at[:FEATURES], np.exp(at[FEATURES + 1 :])
        thresholds = at[FEATURES] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(text, weights=weights[feature] * value, minlength=len(grade))
        tail = _sigmoid(score[:, None] - thresholds)
        # The likelihood of grade k is P(> k - 1) - P(> k); padded with 1 and 0 at the ends.
        padded = np.concatenate([np.ones((len(grade), 1)), tail, np.zeros((len(grade), 1))], axis=1)
        row = np.arange(len(grade))
        upper, lower = padded[row, level], padded[row, level + 1]
        share = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / share, lower * (1 - lower) / share
        pull = (d_upper - d_lower) / len(grade)
        by_cut = np.array([
            -(d_upper[level == k + 1].sum() - d_lower[level == k].sum()) / len(grade) for k in range(cuts)
        ])
        tails = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([
            np.bincount(feature, weights=pull[text] * value, minlength=FEATURES) - penalty * weights,
            tails[:1], tails[1:] * gaps,
        ])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at = at + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    thresholds = at[FEATURES] + np.concatenate([[0], np.cumsum(np.exp(at[FEATURES + 1 :]))]) if cuts else np.zeros(0)
    return GradeModel(grades.tolist(), at[:FEATURES], thresholds)


def learn_grades(docs: DataFrame, ratings: DataFrame, most: int = RATED_TEXTS) -> GradeModel:
    """Fit on at most ``most`` of the documents that ``ratings`` (doc_id, grade) rate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                text, feature, value = features(part)
                cuts = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.row : part.row + len(part)], batch.column(1)[part.row : part.row + len(part)],
                     pa.ListArray.from_arrays(cuts, pa.array(feature.astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(value.astype(np.float32)))],
                    ["doc_id", "grade", "feature", "value"],
                )

    rows = labelled_texts(docs, ratings, "grade", most)
    found = rows.mapInArrow(run, "doc_id long, grade int, feature array<int>, value array<float>").toArrow()
    found = found.sort_by("doc_id").combine_chunks()
    sizes = found["feature"].combine_chunks().value_lengths().to_numpy() if len(found) else np.zeros(0, int)
    flat = [found[name].combine_chunks().flatten().to_numpy() for name in ("feature", "value")]
    return fit_grades(np.repeat(np.arange(len(found)), sizes), *flat, found["grade"].to_numpy())


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Per row of ``docs``: doc_id, expected_grade and tails, P(grade > k) for every grade k but the highest.

    Null and empty texts are graded like texts without words.  A model of a
    single grade gives that grade and no tails; one of none gives null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch.column(1)):
                tails = model.tails(part)
                expected = [None] * len(part)
                if model.grades:
                    expected = model.grades[0] + tails @ np.diff(model.grades)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.row : part.row + len(part)], pa.array(expected, pa.float64()),
                     pa.array(list(tails), pa.list_(pa.float64()))],
                    ["doc_id", "expected_grade", "tails"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, expected_grade double, tails array<double>")
