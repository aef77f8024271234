"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The characters of a slice of texts become one flat array of symbols.  It is
cut into words before every space sign that follows another character, which
no piece spans.  Distinct words are then merged together in rounds: each word
looks up the best rank among its neighbouring pairs, merges its leftmost pairs
of that rank at the same time, and the arrays are compacted.  A word leaves
the rounds when none of its pairs is a piece.

This gives what merging one pair at a time gives, as long as a merge can't
open a pair that is better than itself.  Pieces that can do so, and pieces
that share a rank, are merged one by one, the leftmost first.

The number of rounds follows the number of different ranks in the longest
word.  For prose that is a dozen; a text of a million letters without a space
takes thousands, but no more memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tillroll.llm.blockmax import spread
from tillroll.llm.tables import column_types
from tillroll.llm.textarrays import Slice, slices

SLICE_BYTES = 1 << 22
SPACE_SIGN = "▁"
SPACE = ord(SPACE_SIGN)
NORMAL, UNKNOWN, BYTE = 1, 2, 6
NEVER = np.iinfo(np.int32).max


class PieceModel:
    """Pieces and merge ranks of a SentencePiece BPE model file.

    Takes models that change no characters beforehand, mark spaces, add one
    before the text and fall back to bytes; any other raises ValueError.
    """

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        texts, kinds = [p.piece for p in model.pieces], np.array([p.type for p in model.pieces])
        how, train = model.normalizer_spec, model.trainer_spec
        pieces = {texts[i]: i for i in np.flatnonzero(kinds == NORMAL)}
        plain = how.add_dummy_prefix and how.escape_whitespaces and not how.remove_extra_whitespaces
        if how.precompiled_charsmap or not plain or not train.byte_fallback or (kinds > UNKNOWN + 1).sum() != 256:
            raise ValueError(f"{path}: only BPE models with byte fallback and unchanged text are supported")
        if train.model_type != train.BPE or any(SPACE_SIGN in p.lstrip(SPACE_SIGN) for p in pieces):
            raise ValueError(f"{path}: only BPE models whose pieces stay within a word are supported")
        self.size = len(texts)
        self.byte_ids = np.flatnonzero(kinds == BYTE)
        # Characters without a piece of their own are the symbols from ``size`` on.
        self.symbols = np.arange(0x110000, dtype=np.int32) + self.size
        for text, i in pieces.items():
            if len(text) == 1:
                self.symbols[ord(text)] = i
        self._learn_pairs(pieces, np.array([p.score for p in model.pieces]))
        self.longest_gap = max((len(p) for p in pieces if not p.strip(SPACE_SIGN)), default=1)
        surfaces = [t.replace(SPACE_SIGN, " ").encode() if k == NORMAL else b"" for t, k in zip(texts, kinds)]
        surfaces[:] = [bytes([int(t[3:5], 16)]) if k == BYTE else s for t, k, s in zip(texts, kinds, surfaces)]
        self.sizes = np.array([len(s) for s in surfaces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(surfaces), np.uint8)

    def _learn_pairs(self, pieces: dict[str, int], scores: np.ndarray) -> None:
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pairs = {}
        for text, i in pieces.items():
            for cut in range(1, len(text)):
                left, right = (
                    pieces.get(part, int(self.symbols[ord(part)]) if len(part) == 1 else None)
                    for part in (text[:cut], text[cut:])
                )
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        self.ranks = ranks[self.merged]
        # A slot leads to its only pair; the few pairs that share one are searched for.
        slots = self._slot(self.pairs)
        shared = np.bincount(slots, minlength=1 << 20)[slots] > 1
        self.slots = np.full(1 << 20, -1, np.int32)
        self.slots[slots] = np.where(shared, len(self.pairs), np.arange(len(self.pairs)))
        self.keys = np.append(self.pairs, -1)
        # The best rank that a symbol takes part in, to find merges that open a better or equal pair.
        best = np.full(self.size + 0x110000, NEVER, np.int32)
        np.minimum.at(best, self.pairs >> 32, self.ranks)
        np.minimum.at(best, self.pairs & 0xFFFFFFFF, self.ranks)
        made = np.unique(self.merged)
        self.one_by_one = np.bincount(ranks[made], minlength=ranks.max() + 1) > 1
        self.one_by_one[ranks[made[best[made] <= ranks[made]]]] = True

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs ^ (pairs >> 32) * 0x9E3779B1) & 0xFFFFF

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair and the piece it makes; ``NEVER`` where it makes none."""
        rank, made = np.full(len(left), NEVER, np.int32), np.zeros(len(left), np.int32)
        keys = left.astype(np.int64) << 32 | right
        at = self.slots[self._slot(keys)]
        search = np.flatnonzero(at == len(self.pairs))
        at[search] = np.searchsorted(self.pairs, keys[search])
        same = np.flatnonzero(self.keys[at] == keys)
        rank[same], made[same] = self.ranks[at[same]], self.merged[at[same]]
        return rank, made

    def merge(self, symbol: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words to the end; word i holds ``symbol[first[i]:first[i + 1]]`` and has one symbol at least.

        Returns the remaining symbols in order and how many each word keeps.
        """
        word = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
        rank, made = self._pairs_of(symbol, word, np.arange(len(symbol)))
        done = []
        while len(symbol):
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(heads, append=len(word))
            best = np.minimum.reduceat(rank, heads)
            over = np.repeat(best == NEVER, sizes)
            if over.any():
                done.append((word[over], symbol[over]))
                symbol, word, rank, made = symbol[~over], word[~over], rank[~over], made[~over]
                sizes, best = sizes[best < NEVER], best[best < NEVER]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            at = at[self._apart(at, word, rank)]
            symbol[at] = made[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # where the merged symbols lie after compaction
            symbol, word, rank, made = symbol[keep], word[keep], rank[keep], made[keep]
            near = np.zeros(len(symbol), bool)
            near[at] = near[np.maximum(at, 1) - 1] = True
            changed = np.flatnonzero(near)
            rank[changed], made[changed] = self._pairs_of(symbol, word, changed)
        words, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbol)
        return symbols[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(first) - 1)

    def _apart(self, at: np.ndarray, word: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Which of the candidate pairs to merge now: leftmost first, none sharing a symbol with another."""
        order = np.arange(len(at))
        run = np.diff(at, prepend=-2) != 1
        within = order - np.maximum.accumulate(np.where(run, order, 0))
        leftmost = np.diff(word[at], prepend=-1) != 0
        return np.where(self.one_by_one[rank[at]], leftmost, within % 2 == 0)

    def _pairs_of(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the pairs that begin at ``at``; the last symbol of a word begins none."""
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, made = self.look_up(symbol[at], symbol[after])
        rank[(word[at] != word[after]) | (at == after)] = NEVER
        return rank, made

    def with_bytes(self, symbol: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, with the byte tokens of characters that have no piece, and the new size of each word."""
        point = symbol.astype(np.int64) - self.size
        if not (point >= 0).any():
            return symbol, sizes
        length = 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000)
        start = np.cumsum(length) - length
        ids = np.repeat(symbol, length)
        for i in np.flatnonzero(point >= 0):
            ids[start[i] : start[i] + length[i]] = self.byte_ids[list(chr(point[i]).encode())]
        word = np.repeat(np.arange(len(sizes)), sizes)
        return ids, np.bincount(word, length, len(sizes)).astype(np.int64)


@lru_cache(2)
def piece_model(name: str) -> PieceModel:
    return PieceModel(SparkFiles.get(name))


def marked_points(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a slice with space signs for spaces, one more before each text, and where texts start."""
    points = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
    full = np.diff(chars) > 0
    points = np.insert(np.where(points == ord(" "), SPACE, points), chars[:-1][full], SPACE)
    return points.astype(np.uint32), chars + np.concatenate([[0], np.cumsum(full)])


def word_starts(points: np.ndarray, texts: np.ndarray, longest_gap: int) -> np.ndarray:
    """Where words start: at a text, at a space after another sign, and within long gaps after each longest piece."""
    space = points == SPACE
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[texts[texts < len(points)]] = True
    at = np.arange(len(points), dtype=np.int32)
    since = at - np.maximum.accumulate(np.where(opens, at, 0))
    # Spaces merge from the left, so a gap fills up with longest pieces and only its end meets the next word.
    gap = space & (since > 0) & (since % longest_gap == 0)
    gap[1:] &= space[:-1]
    return np.flatnonzero(opens | gap)


def encode(part: Slice, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a slice, and the place of each text's first token with the end of the last."""
    points, texts = marked_points(part)
    if not len(points):
        return np.zeros(0, np.int32), np.zeros(len(part) + 1, np.int64)
    starts = word_starts(points, texts, model.longest_gap)
    edges = pa.py_buffer(np.append(starts, len(points)).astype(np.int64) * 4)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, edges, pa.py_buffer(points)]).dictionary_encode()
    _, first, distinct = words.dictionary.buffers()
    first = np.frombuffer(first, np.int64)[: len(words.dictionary) + 1] // 4
    symbols = model.symbols[np.frombuffer(distinct, np.uint32)[: first[-1]]]
    ids, sizes = model.with_bytes(*model.merge(symbols, first))
    place = words.indices.to_numpy()
    tokens = ids[spread((np.cumsum(sizes) - sizes)[place], sizes[place])]
    before = np.concatenate([[0], np.cumsum(sizes[place])])
    return tokens, before[np.searchsorted(starts, texts)]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens and token_ids, an array of piece ids.

    Texts are encoded whole, without begin or end tokens.  A null or empty
    text has no tokens.  Rows are independent: repeated ones repeat in the
    result, and other columns are not read.  ``model_file`` is read by the
    driver and shipped to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(name)
        for batch in batches:
            for part in slices(batch.column(1), SLICE_BYTES):
                ids, first = encode(part, model)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.row : part.row + len(part)], pa.array(np.diff(first).astype(np.int64)), lists],
                    ["doc_id", "n_tokens", "token_ids"],
                )

    return rows.mapInArrow(run, column_types(docs, "doc_id") + ", n_tokens long, token_ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the UTF-8 bytes of the text its token_ids stand for.

    A column of that name is replaced.  The space that encoding adds before a
    text is taken away.  A space sign of the original text comes back as a
    space, since the pieces don't tell them apart.  Null token_ids give no bytes.
    """
    encoded.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    encoded = encoded.drop("decoded")
    ids_at = encoded.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(name)
        for whole in batches:
            rows = max(1, whole.num_rows * SLICE_BYTES // max(whole.nbytes, 1))
            for row in range(0, whole.num_rows, rows):
                batch = whole.slice(row, rows)
                lists = batch.column(ids_at)
                ids = lists.flatten().to_numpy()
                sizes = lists.value_lengths().fill_null(0).to_numpy()
                begin, length = model.starts[ids].copy(), model.sizes[ids].copy()
                heads = (np.cumsum(sizes) - sizes)[sizes > 0]
                heads = heads[(length[heads] > 0) & (model.bytes[begin[heads]] == ord(" "))]
                begin[heads] += 1
                length[heads] -= 1
                ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(sizes)])]
                data = pa.py_buffer(model.bytes[spread(begin, length)])
                decoded = pa.Array.from_buffers(
                    pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), data]
                )
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, column_types(encoded, *encoded.columns) + ", decoded binary")
