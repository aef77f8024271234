"""URL filtering by rules and, where none fits, by the words in host and path.

Host names run words together (``cheappills``), so each label of a host is
split into its most probable words by a Viterbi pass over word frequencies
counted in the pages themselves.  Addresses that a rule has judged then train
a multinomial naive Bayes model on these words and the path's parts, and the
model judges the remaining addresses.

Word counts and token weights stay in tables, however many there are, and meet
hosts and pages in joins.  The joined tables are written first: a host or token
that very many pages share can then be spread over several tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import lower_ascii, written

LONGEST_WORD = 20
# Candidate words that a task gathers before it hands them on.
CANDIDATES = 100_000
# Token weights are summed as whole numbers of this fraction, so that the order of the rows doesn't matter.
WEIGHT_UNIT = 1e-9


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return lower_ascii(part(1)), part(2)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` ("host/path" -> verdict) that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def word_counts(html: DataFrame, column: str = "html") -> DataFrame:
    """(word, n): how often each word stands in the pages' text."""
    text = F.lower(F.regexp_replace(column, "<[^>]*>", " "))
    word = html.select(F.explode(F.split(text, "[^a-z]+")).alias("word"))
    return word.filter(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def split_name(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """The most probable words of a run-together name.

    ``counts`` holds at least those of the ``total`` counted words that stand
    in the name.  An unknown word costs more with each letter.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = counts.get(name[start:end])
            cost = math.log(total / count) if count else math.log(total) + 3 * (end - start)
            ways.append((best[start][0] + cost, start))
        best.append(min(ways))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host_id, word) for every run of letters in a host that may be a word."""

    def batch_of(pairs: set[tuple[int, str]]) -> pa.RecordBatch:
        ids, words = zip(*pairs)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(words)], ["host_id", "word"])

    pairs: set[tuple[int, str]] = set()
    for batch in batches:
        for host_id, host in zip(*(c.to_pylist() for c in batch.columns)):
            for letters in re.findall("[a-z]+", host):
                for start in range(len(letters)):
                    stops = range(start + 1, min(start + LONGEST_WORD, len(letters)) + 1)
                    pairs.update((host_id, letters[start:stop]) for stop in stops)
                    if len(pairs) >= CANDIDATES:
                        yield batch_of(pairs)
                        pairs = set()
    if pairs:
        yield batch_of(pairs)


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """(host, words) for each distinct ``host``, split by the word ``counts`` (word, n)."""
    hosts = written(hosts.select("host").distinct().withColumn("host_id", F.monotonically_increasing_id()), "hosts")
    counts = written(counts, "word-counts")
    total = (counts.agg(F.sum("n")).first()[0] or 0) + 1
    found = hosts.select("host_id", "host").mapInArrow(_candidates, "host_id long, word string").join(counts, "word")
    known = found.groupBy("host_id").agg(F.collect_set(F.struct("word", "n")).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for host, known in zip(*(c.to_pylist() for c in batch.columns)):
                counts = {k["word"]: k["n"] for k in known or []}
                labels = re.findall(r"[^.\-_:@]+", host)
                words.append([w for label in labels for w in split_name(label, counts, total)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["host", "words"])

    return hosts.join(known, "host_id", "left").select("host", "known").mapInArrow(run, "host string, words array<string>")


def url_tokens(pages: DataFrame, words: DataFrame) -> DataFrame:
    """(row, blocked, token): words of the host and parts of the path; numbers count by their length."""
    parts = F.regexp_extract_all(F.lower("path"), F.lit(r"(?U)[^\W_]+"), F.lit(0))
    shape = lambda x: F.when(x.rlike("^[0-9]+$"), F.concat(F.lit("#"), F.length(x).cast("string"))).otherwise(x)
    tokens = F.concat(
        F.transform("words", lambda w: F.concat(F.lit("h:"), w)),
        F.transform(parts, lambda p: F.concat(F.lit("p:"), shape(p))),
    )
    return pages.join(words, "host").select("row", "blocked", F.explode(tokens).alias("token"))


def token_weights(tokens: DataFrame) -> DataFrame:
    """(token, weight): log odds of ``block`` against ``allow``, learnt from the tokens of judged pages."""
    counts = written(
        tokens.filter("blocked IS NOT NULL").groupBy("token").agg(
            F.count_if(~F.col("blocked")).alias("allowed"), F.count_if("blocked").alias("denied")
        ),
        "token-counts",
    )
    total = counts.agg(F.sum("allowed"), F.sum("denied"), F.count(F.lit(1))).first()
    allowed, denied = ((total[k] or 0) + total[2] + 1 for k in (0, 1))
    odds = F.log((F.col("denied") + 1) / denied) - F.log((F.col("allowed") + 1) / allowed)
    return counts.select("token", F.round(odds / WEIGHT_UNIT).cast("long").alias("weight"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict and score.

    ``score`` is the model's probability of ``block``; it decides only where no
    rule fits, and a score of one half allows.  Addresses without host and path
    have no words and get the more frequent verdict of the rules (allow if there
    is none).  Repeated rows each get a row of their own, and other columns of
    ``pages`` are ignored.
    """
    host, path = url_parts("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    blocking = [r for r, verdict in rules.items() if verdict == "block"]
    ruled = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("blocked", F.col("rule").isin(blocking)).withColumn("row", F.monotonically_increasing_id())
    ruled = written(ruled, "addresses")
    words = written(host_words(ruled, word_counts(pages)), "host-words")
    tokens = written(url_tokens(ruled, words), "url-tokens")

    judged = ruled.agg(F.count_if("blocked"), F.count_if(~F.col("blocked"))).first()
    prior = math.log((judged[0] + 1) / (judged[1] + 1))
    weighed = tokens.join(token_weights(tokens), "token").groupBy("row").agg(F.sum("weight").alias("weight"))
    odds = F.lit(prior) + F.coalesce("weight", F.lit(0)) * WEIGHT_UNIT
    scored = ruled.join(weighed, "row", "left").withColumn("score", 1 / (1 + F.exp(-odds)))
    verdict = F.when(F.coalesce("blocked", F.col("score") > 0.5), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
