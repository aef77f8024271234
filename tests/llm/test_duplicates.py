"""Exact copies, near copies and repeated strings against brute force on small made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import ngram_join, repeats
from tillroll.llm.exact_dedup import exact_groups
from tillroll.llm.ngram_join import near_duplicates
from tillroll.llm.prefix_tree import similar_groups
from tillroll.llm.repeats import SuffixLevels, remove_repeats
from tillroll.llm.tables import written

SCHEMA = "doc_id long, text string, kept string"
UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def folded(text):
    return (text or "").encode().translate(UPPER)


def made_up_texts(seed, n, words=40):
    """Texts of which many copy an earlier one with few changes; some are null, empty or very short."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(200)]
    texts = [None, "", " ", "one", "One", "one two", "É", "é"]
    while len(texts) < n:
        if rng.random() < 0.5:
            one = (rng.choice(texts) or "").split(" ")
            for _ in range(rng.randrange(3)):
                one[rng.randrange(len(one))] = rng.choice(vocabulary)
        else:
            one = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 2 * words))]
        texts.append(" ".join(one))
    return texts


def test_exact_groups_match_brute_force(spark):
    texts = made_up_texts(1, 150) + ["x" * 70 + "a" * 2000 + "b", "x" * 70 + "a" * 2000 + "c", "X" * 70 + "A" * 2000 + "b"]
    rows = exact_groups(spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA)).collect()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(folded(text), []).append(i)
    assert len(rows) == len(texts)
    for row in rows:
        group = groups[folded(texts[row.doc_id])]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256(folded(texts[row.doc_id])).hexdigest()


def test_exact_groups_of_odd_rows(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = exact_groups(spark.createDataFrame([(5, "a", ""), (5, "a", ""), (None, "a", ""), (None, "b", "")], SCHEMA))
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows.collect())
    assert found == {(5, 5, 3, True): 2, (None, 5, 3, False): 1, (None, None, 1, True): 1}


def brute_components(texts, shingle, percent):
    sets = []
    for text in texts:
        words = folded(text).split()
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("shingle, percent, task", [(3, 90, 2000), (5, 80, 2000), (2, 85, 3)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, shingle, percent, task):
    monkeypatch.setattr(ngram_join, "TASK_DOCUMENTS", task)  # 3: even small groups are dealt out
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", task)
    texts = made_up_texts(2, 160)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA)
    found = near_duplicates(docs, shingle, percent).collect()
    assert sorted(map(tuple, found)) == brute_components(texts, shingle, percent)


def test_near_duplicates_write_hashes_once_and_no_texts(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(ngram_join, "written", lambda df, kind: steps.append(df.columns) or written(df, kind))
    near_duplicates(spark.createDataFrame([(1, "a b c", ""), (2, "a b d", "")], SCHEMA)).collect()
    assert sum("parts" in columns for columns in steps) == 1 and not any("text" in columns for columns in steps)


def test_near_duplicates_of_odd_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(4, "a b", ""), (4, "a b", ""), (2, "A  b", ""), (None, "a b", "")], SCHEMA))
    assert Counter((r.doc_id, r.component_id) for r in rows.collect()) == {(4, 2): 2, (2, 2): 1, (None, 2): 1}


def test_prefix_tree_finds_all_similar_sets():
    rng = random.Random(3)
    for _ in range(100):
        sets = []
        for _ in range(rng.randrange(1, 12)):
            one = set(rng.choice(sets).tolist()) if sets and rng.random() < 0.7 else set(rng.sample(range(999), rng.randrange(30)))
            one ^= set(rng.sample(range(999), rng.randrange(3)))
            sets.append(np.array(sorted(one), np.uint64))
        groups = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j in range(i):
                both = len(np.intersect1d(a, sets[j]))
                if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                    old, new = max(groups[i], groups[j]), min(groups[i], groups[j])
                    groups = [new if x == old else x for x in groups]
        assert similar_groups(sets, 80) == groups


def brute_repeats(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + repeats.LENGTH] for d in data for i in range(len(d) - repeats.LENGTH + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - repeats.LENGTH + 1):
            if seen[d[i : i + repeats.LENGTH]] > 1:
                gone[i + 1 : i + 1 + repeats.LENGTH] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        out.append((len(d), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone[1:]) if not g)))
    return out


def long_texts(seed):
    """Made-up texts that share passages around the length that counts, within and across texts."""
    rng = random.Random(seed)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (330, 345, 360, 500, 900)]
    texts = [None, "", "short", "ab" * 450, "z" * 399, "z" * 400, "y" * 401]
    for _ in range(25):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            parts += [rng.choice(passages), "".join(rng.choice("efgh") for _ in range(rng.randrange(60)))]
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("batches", [1, 5])
def test_repeat_removal_matches_brute_force(spark, batches):
    texts = long_texts(batches)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA)
    found = sorted(remove_repeats(docs, batches).collect(), key=lambda r: r.doc_id)
    assert [(r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found] == brute_repeats(texts)


def test_equal_levels_merge_geometrically(spark):
    index = SuffixLevels()
    docs = spark.createDataFrame([(1, "q" * 500, "")], SCHEMA).select("doc_id", "text")
    ranks = []
    for _ in range(4):
        index.add(docs)
        ranks.append([rank for rank, _ in index.levels])
    assert ranks == [[0], [1], [1, 0], [2]]


def test_repeat_removal_of_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_of_two_letters_that_agree_modulo_2_to_64_stay_apart(spark):
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, word), (2, other), (3, word)], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups == {1: 1, 2: 2, 3: 1}
