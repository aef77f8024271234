"""The conversation trie against one built node by node, on made-up chats of a few letters."""

import hashlib
import random

import numpy as np
import pytest

from tillroll.llm import prefix_trie as T

COLUMNS = "conv_id long, place int, role string, text string, depth string"


def brute_force(convs):
    """Every node as a tuple, from plain dictionaries of members."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, inside in members.items():
        under = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in under)
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(node))
        out.append((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
            sum(len(n) == len(node) + 1 for n in under), leaves, saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard_turns, chunk", [(1, 2), (40, 3), (500_000, 2_000)])
def test_nodes_equal_brute_force(spark, monkeypatch, shard_turns, chunk):
    monkeypatch.setattr(T, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(T, "IDS_IN_CHUNK", chunk)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(shard_turns)
    convs = {c: [(rng.choice("ab"), rng.choice(["x", "x y", ""])) for _ in range(rng.randrange(5))] for c in range(120)}
    convs |= {c: [("a", "same"), ("b", "long " * 9)] for c in range(200, 290)}
    convs |= {500: [("a", "deep")] * 60, 501: [("a", "deep")] * 61}
    rows = [(c, i, r or None, t or None, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rows += [(c, None, None, None, None) for c in convs]
    try:
        found = T.prefix_trie(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=repr) == brute_force(convs)


def test_no_conversations_give_no_nodes(spark):
    assert T.prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0


def test_closing_places():
    rng = np.random.default_rng(3)
    for size in (1, 2, 9, 200):
        depth, bits = 0, []
        while len(bits) < 2 * size:
            up = depth == 0 or (rng.random() < 0.5 and sum(bits) < size)
            bits.append(int(up) if sum(bits) < size else 0)
            depth += 1 if bits[-1] else -1
        excess = np.cumsum(2 * np.array(bits) - 1)
        opens = np.flatnonzero(bits)
        expected = [next(j for j in range(i + 1, len(bits)) if excess[j] < excess[i]) for i in opens]
        assert T.find_close(excess, opens).tolist() == expected
