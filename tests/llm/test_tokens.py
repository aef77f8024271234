"""Byte-level BPE against the tokenizer library itself, on made-up texts of awkward characters."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from tillroll.llm.byte_bpe import decode_tokens, encode_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = " \n\t'stmdrevlxA9.!é  ²Ⅷ漢'' 👩‍🚀"


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_the_library_and_decode_to_the_text(spark, rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = [None, "", "a" * 30_000, "don't we'll 'really' 's's ''s <|endoftext|>", " " * 500 + "x"]
    texts += ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(20))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    rows = decode_tokens(encode_texts(docs, rank_file), rank_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.frombuffer(bytes(row.token_ids), np.uint32).tolist()
        assert (ids, row.n_tokens, bytes(row.decoded)) == (library.encode_ordinary(text), len(ids), text.encode())
        ends = np.cumsum([len(library.decode_single_token_bytes(i)) for i in ids])
        assert np.frombuffer(bytes(row.token_ends), np.uint32).tolist() == ends.tolist()
        assert row.n_chars == row.doc_id


def test_no_rows_give_no_tokens(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(docs, rank_file), rank_file).count() == 0
