"""The corpus operators applied to whole tables, each as (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import decode_tokens, encode_texts
from tillroll.llm.decontaminate import find_leaks
from tillroll.llm.exact_dedup import exact_groups
from tillroll.llm.language import identify_languages, language_profiles
from tillroll.llm.licenses import scan_licenses, word_weights
from tillroll.llm.ngram_join import near_duplicates
from tillroll.llm.piece_bpe import decode_pieces, encode_pieces
from tillroll.llm.quality import grade_texts, learn_grades
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.tables import assigned_fold, read_table
from tillroll.llm.url_filter import judge_urls

# Which addresses to take ("host/path" -> verdict); the longest rule that fits decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays of its group of equal texts."""
    return exact_groups(read_table(spark, data_dir, "documents"))


def run_byte_bpe(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as token count and digests of ids and bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return decode_tokens(tokens, ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_piece_bpe(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece tokens and decoded again, as token count and digests of ids and text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), model), model)
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the four fifths of them that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assigned_fold("doc_id", 5) == 0
    profiles = language_profiles(docs.filter(~held_out))
    return identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected quality grade of every document and whether it is worth keeping.

    Learnt from the rated documents outside fold 2 of 4, which stay for measuring.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = assigned_fold("doc_id", 4) == 2
    rated = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("grade"))
    model = learn_grades(docs, rated)
    best = F.coalesce(F.try_element_at("tails", F.lit(-1)), F.lit(1.0))
    return grade_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "expected_grade", best.alias("score"), (best >= 0.5).alias("kept")
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, word_weights(docs))


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take or block every page by its address."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that stand in training documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=90)


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long strings that repeat anywhere, as counts and a digest."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
