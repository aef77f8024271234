"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent letter sequences of one to three characters
(words are padded, case is folded).  A text gets the language whose profile
is closest to its own by out-of-place distance: for each n-gram, how far its
two ranks lie apart, with the profile's length for one that is missing.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import sampled_texts
from tillroll.llm.textarrays import Slice, slices

PROFILE_SIZE = 400
TEXTS_PER_LANGUAGE = 4000


@lru_cache(1)
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, or 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if unicodedata.category(char)[0] == "L":
            small = char.lower()
            table[point] = ord(small) if len(small) == 1 else point
    return table


def ngrams(part: Slice) -> Iterator[np.ndarray]:
    """For each text of a slice its n-grams of letters, three code points packed in 63 bits."""
    data = part.data.tobytes()
    for start, end in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
        points = np.frombuffer(data[start:end].decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        letters = np.zeros(len(points) + 2, np.uint64)
        letters[1:-1] = _letters()[points]
        one, two = letters[1:-1], letters[:-1] << np.uint64(21) | letters[1:]
        three = two[:-1] << np.uint64(21) | letters[2:]
        # A word's edge counts as a character; sequences around a gap don't.
        yield np.concatenate([one[one > 0], two[(letters[:-1] > 0) | (letters[1:] > 0)], three[one > 0]])


def ranked(grams: np.ndarray, most: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first, equal counts in the order of their code."""
    found, counts = np.unique(grams, return_counts=True)
    if len(found) > most:
        least = np.partition(counts, -most)[-most]
        found, counts = found[counts >= least], counts[counts >= least]
    return found[np.argsort(-counts, kind="stable")][:most]


def language_profiles(
    labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> dict[str, np.ndarray]:
    """The ranked n-grams of each language in ``labelled`` (doc_id, text, lang).

    At most ``texts_per_language`` texts of each are read; rows without a text or language are left out.
    """
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    chosen = sampled_texts(rows, "lang", texts_per_language).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            by_lang: dict[str, list[np.ndarray]] = {}
            for part in slices(batch.column(1)):
                for row, grams in enumerate(ngrams(part), part.row):
                    by_lang.setdefault(langs[row], []).append(grams)
            for lang, found in by_lang.items():
                grams, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        chosen.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= PROFILE_SIZE)
        .select("lang", "gram", "rank")
        .collect()
    )
    profiles: dict[str, list] = {}
    for lang, gram, rank in sorted(rows):
        profiles.setdefault(lang, []).append((rank, gram))
    return {lang: np.array([g for _, g in sorted(grams)], np.uint64) for lang, grams in profiles.items()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred and score.

    ``lang_pred`` is ``und`` (score 0) for a null text, one without a letter, or
    without profiles.  ``score`` runs from 0.5 (the two closest languages tie)
    to 1; equal distances go to the language first in alphabetical order.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    ranks = np.full((len(names), len(known) + 1), -1, np.int64)
    for k, name in enumerate(names):
        ranks[k, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def judge(grams: np.ndarray) -> tuple[str, float]:
        if not len(grams) or not names:
            return "und", 0.0
        top = ranked(grams)
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        theirs = ranks[:, at]
        apart = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - np.arange(len(top)))).sum(axis=1)
        best = int(apart.argmin())
        if len(names) == 1:
            return names[0], 1.0
        second = np.delete(apart, best).min()
        return names[best], float(second / max(second + apart[best], 1)) if second else 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = [judge(grams) for grams in ngrams(part)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.row : part.row + len(part)], pa.array([x for x, _ in found], pa.string()),
                     pa.array([x for _, x in found], pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
