"""The trie of all conversation prefixes, with what sharing each prefix would save.

Conversations are sorted by their turns and cut into shards.  A shard writes
its part of the trie as balanced parentheses.  Blocks of least excess find
where a node closes, which delimits its subtree; leaf pairs, members and
savings below it are then differences of cumulative arrays.

Only nodes on the path to a shard's first or last conversation can reach into
other shards.  These spines are merged in Spark by the digest of their prefix:
a few rows for each shard, however many conversations share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.blockmax import spread
from tillroll.llm.tables import written

SHARD_TURNS = 500_000
IDS_IN_CHUNK = 2_000
BROADCAST_ROWS = 500_000
NO_IDS = hashlib.sha256().hexdigest()
WORD = r"[^\x20\x09-\x0D]+"
NODE, SPINE, ENDS = range(3)
PARTS = pa.schema([
    ("part", pa.int32()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("words", pa.int64()), ("path", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.string()),
])
SQL_NAMES = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
PART_TYPES = ", ".join(f"{f.name} {SQL_NAMES[f.type]}" for f in PARTS)


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """For each opening parenthesis, the first later place with less excess.

    Level h of the blocks holds the least excess of 2**h neighbours.  All
    searches climb together until their block goes low enough, then descend.
    """
    lowest = np.full(1 << len(excess).bit_length(), excess.max(initial=0) + 1)
    lowest[: len(excess)] = excess
    levels = [lowest]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).min(1))
    wanted, at = excess[opens], opens + 1
    height, searching = np.full(len(opens), -1), np.arange(len(opens))
    for level, least in enumerate(levels):
        # A block at an even place starts where its parent does, so the parent is asked instead.
        odd = searching[at[searching] % 2 == 1]
        low = least[at[odd]] < wanted[odd]
        height[odd[low]] = level
        at[odd[~low]] += 1
        searching = searching[height[searching] < 0]
        at[searching] //= 2
    for level in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(height >= level)
        left = at[down] * 2
        at[down] = left + (levels[level - 1][left] >= wanted[down])
    return at


def shared_turns(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many leading turns each conversation shares with the one before it; -1 for the first."""
    sizes = np.diff(first)
    both = np.minimum(sizes[1:], sizes[:-1])
    same = turns[spread(first[1:-1], both)] == turns[spread(first[:-2], both)]
    # The first difference of each pair, or the end of the shorter one.
    cuts = np.concatenate([[0], np.cumsum(both)])
    differing = np.append(np.flatnonzero(~same), len(same))
    return np.append(-1, np.minimum(differing[np.searchsorted(differing, cuts[:-1])] - cuts[:-1], both))


def prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A digest of every prefix of a conversation, from the empty one on."""
    running = hashlib.sha256()
    keys = [running.digest()[:16]]
    for turn in turns:
        running.update(turn.tobytes())
        keys.append(running.digest()[:16])
    return keys


def shard_parts(ids: np.ndarray, turns: np.ndarray, words: np.ndarray, first: np.ndarray, shard: int) -> dict[str, list]:
    """The trie of one shard of sorted conversations as columns of ``PARTS``.

    Conversation i has the turns ``first[i]:first[i + 1]``.  Nodes within the
    shard are complete.  Those of the spines carry sums over what is complete
    below them, and their place on the path of the first or last conversation.
    """
    count, sizes = len(ids), np.diff(first)
    shared = shared_turns(turns, first)
    opened = sizes - shared
    closed = np.append(0, sizes[:-1] - shared[1:])
    runs = np.append(np.column_stack([closed, opened]).ravel(), sizes[-1] + 1)
    bits = np.repeat(np.arange(len(runs)) % 2, runs)
    opens = np.flatnonzero(bits)
    node = np.arange(len(opens))
    stop = node + (find_close(np.cumsum(2 * bits - 1), opens) - opens + 1) // 2
    start_conv = np.repeat(np.arange(count), opened)
    stop_conv = np.append(start_conv, count)[stop]
    depth = spread(shared + 1, opened)
    n_convs = stop_conv - start_conv
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.column_stack([start_conv, stop_conv]).ravel())[::2]
    text_words = np.where(depth > 0, np.append(words, 0)[first[start_conv] + depth - 1], 0)

    spine = (start_conv == 0) | (stop_conv == count)
    by_depth = np.argsort(depth, kind="stable")
    places = depth[by_depth] * (len(node) + 1) + by_depth
    parent = by_depth[np.searchsorted(places, (depth - 1) * (len(node) + 1) + node) - 1]
    children = np.bincount(parent[~spine & (depth > 0)], minlength=len(node))

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(np.where(spine, 0, values)))
        return sums[stop] - sums[node]

    leaves, saved = below(bits[opens + 1] == 0), below((n_convs - 1) * text_words)
    last = np.cumsum(opened) - 1
    ends_from, ends_to = np.searchsorted(last, node), np.searchsorted(last, node, "right")

    out: dict[str, list] = {name: [] for name in PARTS.names}

    def add(part: int, rows: int, **columns: np.ndarray | list) -> None:
        columns["part"] = [part] * rows
        for name, values in out.items():
            given = columns.get(name, [None] * rows)
            values.extend(given.tolist() if isinstance(given, np.ndarray) else given)

    first_path = np.arange(sizes[0] + 1)
    last_path = [int(last[-1])]
    while depth[last_path[-1]]:
        last_path.append(int(parent[last_path[-1]]))
    last_path = np.array(last_path[::-1])
    keys = dict(zip(last_path.tolist(), prefix_keys(turns[first[-2] : first[-1]])))
    keys |= zip(first_path.tolist(), prefix_keys(turns[: first[1]]))
    for side, path in enumerate((first_path, last_path)):
        # A node on both paths is counted on the first.
        counted = (start_conv[path] > 0) | (side == 0)
        on_path = [keys[i] for i in path.tolist()]
        add(SPINE, len(path), depth=depth[path], conv_id=smallest[path], n_convs=n_convs[path] * counted,
            n_children=children[path] * counted, n_leaves=leaves[path] * counted, saved_tokens=saved[path] * counted,
            words=text_words[path], path=np.full(len(path), 2 * shard + side), key=on_path,
            parent_key=[None, *on_path[:-1]])
        for i, key in zip(path[counted].tolist(), [k for k, c in zip(on_path, counted) if c]):
            for at in range(ends_from[i], ends_to[i], IDS_IN_CHUNK):
                chunk = ids[at : min(at + IDS_IN_CHUNK, ends_to[i])]
                add(ENDS, 1, conv_id=chunk[:1], key=[key], ends=[",".join(map(str, chunk.tolist()))])

    inner = np.flatnonzero(~spine)
    ends = [
        hashlib.sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest() if a < b else NO_IDS
        for a, b in zip(ends_from[inner].tolist(), ends_to[inner].tolist())
    ]
    above = parent[inner].tolist()
    add(NODE, len(inner), depth=depth[inner], conv_id=smallest[inner], n_convs=n_convs[inner],
        parent_conv_id=[None if i in keys else c for i, c in zip(above, smallest[above].tolist())],
        n_children=children[inner], n_leaves=leaves[inner], saved_tokens=saved[inner],
        parent_key=[keys.get(i) for i in above], ends=ends)
    return out


def _encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 24
    held: list[pa.RecordBatch] = []
    turns = 0

    def encoded() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, paths, words = (c.chunk(0) for c in table.columns)
        digests = b"".join(paths.flatten().to_pylist())
        parts = shard_parts(
            ids.to_numpy(), np.frombuffer(digests, "V16"), words.flatten().to_numpy(),
            np.append(0, np.cumsum(paths.value_lengths().to_numpy())), shard,
        )
        yield from pa.Table.from_pydict(parts, PARTS).to_batches(max_chunksize=10_000)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += batch.num_rows + len(batch.column(1).flatten())
        if turns >= SHARD_TURNS:
            yield from encoded()
            held, turns, shard = [], 0, shard + 1
    if held:
        yield from encoded()


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal keys, fed chunk by chunk."""
    key, running = None, None
    for batch in batches:
        keys, digests = [], []
        for new, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if new == key:
                running.update(b",")
            else:
                if running:
                    keys.append(key)
                    digests.append(running.hexdigest())
                key, running = new, hashlib.sha256()
            running.update(ends.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})
    if running:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [running.hexdigest()]})


def _merged_spines(parts: DataFrame) -> DataFrame:
    """One row for each spine node, with the sums over its whole subtree."""
    on_paths = parts.filter(F.col("part") == SPINE)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = on_paths.groupBy("key").agg(
        F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        F.max("words").alias("words"), F.min("path").alias("path"), *sums,
    )
    on_spines = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    nodes = nodes.join(on_spines, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    nodes = written(nodes, "trie-spines")
    # Each node's own share counts on one path through it, and from there for all nodes above.
    own = nodes.select(
        "key", "path", (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saving"),
    )
    upwards = Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    below = on_paths.select("key", "path", "depth").join(own, ["key", "path"], "left").select(
        "key", F.sum("leaf").over(upwards).alias("leaf"), F.sum("saving").over(upwards).alias("saving")
    )
    below = below.groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("saving").alias("saving"))
    ends = parts.filter(F.col("part") == ENDS).select("key", "ends", "conv_id").repartition("key")
    ends = ends.sortWithinPartitions("key", "conv_id").select("key", "ends")
    ends = ends.mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    return nodes.join(below, "key").join(ends, "key", "left").select(
        "key", "parent_key", "conv_id", "depth", "n_convs", "n_children",
        (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saving")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for every distinct beginning of a conversation.

    ``turns`` has conv_id, place (orders the turns of a conversation), role and
    text.  A row whose place is null only states that the conversation exists.
    Null roles and texts count as empty; of equal places the order is by
    content.  Rows without conv_id are left out, other columns aren't read, and
    no conversations give no rows.  A conversation must fit into a row at 24
    bytes a turn.

    Per node: conv_id (its smallest member), depth, parent_conv_id (null for
    the root), n_convs (members), n_children, n_leaves (below it, or itself),
    saved_tokens (words that needn't be computed again if each node of its
    subtree is kept) and ends_sha256 (digest of the ids that end here, in
    ascending order and joined by commas).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct("place", F.unhex(F.left(content, F.lit(32))).alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.when(F.col("place").isNotNull(), turn).alias("turn")
    )
    convs = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    convs = written(convs.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words")), "trie-paths")
    shards = convs.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = written(shards.mapInArrow(_encode_shards, PART_TYPES), "trie-parts")

    spines = written(_merged_spines(parts), "trie-merged")
    names = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    if spines.count() <= BROADCAST_ROWS:
        names = F.broadcast(names)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = parts.filter(F.col("part") == NODE).withColumnRenamed("ends", "ends_sha256")
    below_spines = nodes.filter("parent_key IS NOT NULL").drop("parent_conv_id").join(names, "parent_key")
    return (
        nodes.filter("parent_key IS NULL").select(columns)
        .unionByName(below_spines.select(columns))
        .unionByName(spines.join(names, "parent_key", "left").select(columns))
    )
