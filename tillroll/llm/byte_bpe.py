"""Byte-level BPE encoding and decoding with array pre-tokenisation.

A text is first cut into pieces: contractions ('s, 've ...), runs of letters,
of digits and of other signs, each with at most one leading space, and runs
of white space.  No regular expression does this.  Every character becomes a
class, every class a transition function of a small automaton, and
composing neighbouring functions is associative, so the state after each
character comes from a scan by doubling over whole arrays.  Any four
characters fix the state, which ends the scan after two steps.

Distinct pieces of a slice are merged once and cached; their ids are then
dealt out to all places of the slice by array indexing.  The end offset of
every token is kept, so decoding places token bytes without a search.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tillroll.llm.blockmax import spread
from tillroll.llm.tables import column_types
from tillroll.llm.textarrays import Slice, slices

SLICE_BYTES = 1 << 20
CACHED_PIECES = 200_000

# Character classes.  S1 letters close a contraction alone ('s); R, V, E and L1 spell 're, 've and 'll.
SPACE, BLANK, DIGIT, SIGN, QUOTE, LETTER, S1, R, V, E, L1 = range(11)
# States: what the last character belongs to.
FRESH, SPACED, WORD, NUMBER, SIGNS, QUOTED, QR, QV, QL, CLOSED = range(10)


def _next_state(state: int, char: int) -> int:
    if char in (SPACE, BLANK, DIGIT, SIGN):
        return {SPACE: SPACED, BLANK: FRESH, DIGIT: NUMBER, SIGN: SIGNS}[char]
    if char == QUOTE:
        return SIGNS if state in (SPACED, SIGNS, QUOTED) else QUOTED
    if state == QUOTED:
        return {S1: CLOSED, R: QR, V: QV, L1: QL}.get(char, WORD)
    return CLOSED if (state, char) in ((QR, E), (QV, E), (QL, L1)) else WORD


def _starts_piece(state: int, char: int) -> bool:
    """Whether a character other than white space starts a piece after ``state``."""
    if state in (FRESH, CLOSED):
        return True
    if state == SPACED:
        return False
    if char == DIGIT:
        return state != NUMBER
    if char in (SIGN, QUOTE):
        return state not in (SIGNS, QUOTED)
    return state in (NUMBER, SIGNS) or state == QUOTED and char != S1


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function of each class, the same after a text's start, compositions, result from FRESH, piece starts."""
    states, classes = range(10), range(11)
    single = [tuple(_next_state(s, c) for s in states) for c in classes]
    opening = [(f[FRESH],) * len(states) for f in single]
    known = list(dict.fromkeys(single + opening))
    for f in known:  # grows until every composition is known
        for g in single:
            if (both := tuple(g[s] for s in f)) not in known:
                known.append(both)
    number = {f: i for i, f in enumerate(known)}
    composed = np.array([[number.get(tuple(g[s] for s in f), 0) for g in known] for f in known], np.uint8)
    return (
        np.array([number[f] for f in single], np.uint8),
        np.array([number[f] for f in opening], np.uint8),
        composed,
        np.array([f[FRESH] for f in known], np.uint8),
        np.array([[_starts_piece(s, c) for c in classes] for s in states]),
    )


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point, by Unicode category and the White_Space property."""
    table = np.full(0x110000, SIGN, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind == "L":
            table[point] = LETTER
        elif kind == "N":
            table[point] = DIGIT
        elif kind == "Z":
            table[point] = BLANK
    table[[9, 10, 11, 12, 13, 0x85]] = BLANK
    table[ord(" ")], table[ord("'")] = SPACE, QUOTE
    for letters, char in (("stmd", S1), ("r", R), ("v", V), ("e", E), ("l", L1)):
        table[[ord(x) for x in letters]] = char
    return table


def piece_starts(part: Slice) -> np.ndarray:
    """Byte offsets in the slice at which a piece starts."""
    if not len(part.data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((part.data & 0xC0) != 0x80)
    points = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    char = _classes()[points]
    single, opening, composed, result, starts = _automaton()
    heads = np.searchsorted(at, part.offsets[:-1][np.diff(part.offsets) > 0])
    step = single[char]
    step[heads] = opening[char[heads]]
    for reach in (1, 2):
        step[reach:] = composed[step[:-reach], step[reach:]]
    state = result[step]
    before = np.roll(state, 1)
    before[heads] = FRESH
    start = starts[before, char]
    blank = char <= BLANK
    last = np.zeros(len(char), bool)
    last[heads - 1] = True
    after = np.roll(state, -1)
    # 're, 've and 'll are contractions only if their second letter follows.
    start &= ~((before == QUOTED) & (state >= QR) & (state <= QL) & (after == CLOSED) & ~last)
    # White space starts a piece where it begins, and its last character one more before other text.
    opens = ~np.roll(blank, 1)
    opens[heads] = True
    start = np.where(blank, opens | ~np.roll(blank, -1) & ~last, start)
    return at[start]


class Vocabulary:
    """Token ranks of one rank file and the ids of recently merged pieces."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # A pattern that takes everything: a piece arrives cut and is only merged.
        self.merger = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        tokens = sorted(ranks, key=ranks.get)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.cache: dict[int, list[int]] = {}

    def merged(self, keys: list[int], part: Slice, starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        cache, data, merge = self.cache, part.data.tobytes(), self.merger.encode_ordinary
        found = []
        for key, start, end in zip(keys, starts.tolist(), ends.tolist()):
            ids = cache.get(key)
            if ids is None:
                ids = cache[key] = merge(data[start:end].decode())
            found.append(ids)
        return found


@lru_cache(2)
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


def encode(part: Slice, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of a slice, the end offset of each in its text, and each text's first token."""
    starts = piece_starts(part)
    ends = np.append(starts[1:], len(part.data))
    keys, where, place = np.unique(
        part.substring_hashes(part.data, starts, ends[: len(starts)]), return_index=True, return_inverse=True
    )
    lists = vocab.merged(keys.tolist(), part, starts[where], ends[where])
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum()))
    ids = flat[spread((np.cumsum(sizes) - sizes)[place], sizes[place])]
    stops = np.cumsum(vocab.sizes[ids])
    first = np.searchsorted(stops, part.offsets, "right")
    return ids, (stops - np.repeat(part.offsets[:-1], np.diff(first))).astype(np.uint32), first


def packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A binary column whose row i holds ``values[first[i]:first[i + 1]]`` as little-endian bytes."""
    offsets = (first * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, token_ids, token_ends, and the columns after its first two.

    The first two are doc_id and text.

    ``token_ids`` and ``token_ends`` (the byte offset at which each token ends)
    are packed little-endian unsigned 32-bit integers.  A null text counts as
    empty and has no tokens.  Texts are encoded whole and without special tokens.
    ``rank_file`` is read by the driver and shipped to the executors.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(name)
        for batch in batches:
            for part in slices(batch.column(1), SLICE_BYTES):
                ids, ends, first = encode(part, vocab)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.row : part.row + len(part)], pa.array(np.diff(first)), packed(ids, first),
                     packed(ends, first), *batch.slice(part.row, len(part)).columns[2:]],
                    ["doc_id", "n_tokens", "token_ids", "token_ends", *batch.schema.names[2:]],
                )

    return docs.mapInArrow(
        run, column_types(docs, "doc_id") + ", n_tokens long, token_ids binary, token_ends binary"
        + "".join(", " + column_types(docs, c) for c in docs.columns[2:])
    )


def decode_tokens(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes its packed token_ids stand for."""
    encoded.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    ids_at, ends_at = encoded.columns.index("token_ids"), encoded.columns.index("token_ends")

    def column(batch: pa.RecordBatch, at: int) -> tuple[np.ndarray, np.ndarray]:
        (part,) = slices(batch.column(at), 1 << 40)
        return np.frombuffer(part.data.tobytes(), np.uint32), part.offsets // 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(name)
        for whole in batches:
            rows = max(1, whole.num_rows * SLICE_BYTES // max(whole.nbytes, 1))
            for row in range(0, whole.num_rows, rows):
                batch = whole.slice(row, rows)
                ids, first = column(batch, ids_at)
                ends, _ = column(batch, ends_at)
                size = np.zeros(batch.num_rows, np.int64)
                full = np.diff(first) > 0
                size[full] = ends[first[1:][full] - 1]
                data = vocab.bytes[spread(vocab.starts[ids], vocab.sizes[ids])]
                decoded = packed(data, np.concatenate([[0], np.cumsum(size)]))
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, column_types(encoded, *encoded.columns) + ", decoded binary")
