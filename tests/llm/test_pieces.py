"""SentencePiece BPE against the library itself, on made-up texts of awkward characters."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from tillroll.llm.piece_bpe import PieceModel, decode_pieces, encode, encode_pieces
from tillroll.llm.textarrays import slices

SIGNS = ["the", "re", "ing", "s", "t", "h", "e", "aa", "A", "9", "12", ".", "\n", "\t", " ", "  ", "▁", "é", "漢", "字",
         "\U00020bb7", "👩‍🚀", "\u0000", "<0x41>", "<s>", "　", "Привет", "ß"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(model, texts):
    out = []
    for part in slices(pa.array(texts, pa.string()), 5000):
        ids, first = encode(part, model)
        out += [ids[a:b].tolist() for a, b in zip(first, first[1:])]
    return out


def test_ids_equal_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(7)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(1, 25))) for _ in range(6000)]
    texts += ["".join(rng.choice("etaoinshrdlu") for _ in range(n)) for n in (40, 300, 3000)]
    texts += [" " * n + end for n in range(1, 70) for end in ("", "x", "the", "\n", "漢")]
    texts += ["a" * 5001, "-" * 777, "=" * 64, "ab" * 999, "", "▁" * 33 + " the"]
    found = encoded(PieceModel(model_file), texts)
    wrong = [t for t, ids in zip(texts, found) if ids != library.encode(t)]
    assert not wrong, wrong[:3]


def test_rows_decode_to_their_text(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [None, "", " ", "  two  spaces ", "a▁b", "naïve 👩‍🚀 \u0001 text", "long words " * 40_000, "again", "again"]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    rows = decode_pieces(encode_pieces(docs, model_file), model_file).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "")
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert bytes(row.decoded).decode() == library.decode(ids)


def test_no_rows_give_no_tokens(spark, model_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(docs, model_file), model_file).count() == 0
