"""Licence statements in documents, found by a positional index of their rarest words.

A licence is described by templates: its name, short forms of the name, and
sentences of its text.  Every template has a key phrase that must stand word
for word.  The two words of a key phrase that are rarest in the corpus are
indexed with their positions in it.  A document looks up the indexed words it
holds; each gives the places where a template could start, and only places on
which both words agree are kept.  There the key phrase is verified, and the
words around it give a score: the share of the template that stands in its
place, weighted by inverse document frequency.

All of this is one expression over the array of a document's words, so a
document is judged where it is read and no word is ever shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import lower_ascii

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``wording`` of a licence with the key ``phrase`` in it.

    ``named`` marks the phrases that name a licence outright.  A ``loose``
    phrase also occurs elsewhere, so it needs a licensing word nearby.
    """

    label: str
    phrase: str
    wording: str = ""
    named: bool = False
    loose: bool = False

    @property
    def key(self) -> list[str]:
        return self.phrase.split()

    @property
    def words(self) -> list[str]:
        return (self.wording or self.phrase).split()


NAMES = [
    Template("mit", "mit license", named=True),
    Template("apache", "apache license", named=True),
    Template("gpl", "general public license", named=True),
]
# Sentences of licence texts and notices, lower-cased and without punctuation.
SENTENCES = [
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mit", "this permission notice shall be included in all copies",
             "the above copyright notice and this permission notice shall be included in all copies or substantial "
             "portions of the software"),
    Template("apache", "software distributed under the license is distributed on an as is basis",
             "unless required by applicable law or agreed to in writing software distributed under the license is "
             "distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    Template("gpl", "under the terms of the gnu general public license",
             "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license",
             "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license",
             "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("bsd", "may be used to endorse or promote products derived from this software",
             "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission"),
    Template("isc", "permission to use copy modify and or distribute this software",
             "permission to use copy modify and or distribute this software for any purpose"),
    Template("mpl", "subject to the terms of the mozilla public license",
             "this source code form is subject to the terms of the mozilla public license"),
    Template("epl", "under the terms of the eclipse public license",
             "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    Template("unlicense", "free and unencumbered software",
             "this is free and unencumbered software released into the public domain"),
    Template("zlib", "in no event will the authors be held liable",
             "this software is provided as is without any express or implied warranty in no event will the authors be "
             "held liable for any damages arising from the use of this software"),
    Template("cc", "under a creative commons", "licensed under a creative commons attribution"),
]
# Other names and short forms, as they stand in notices and package files.
SHORT_FORMS = {
    "agpl": ["affero general public license", "agpl 3 0", "agplv3"],
    "boost": ["boost software license", "bsl 1 0"],
    "bsd": ["bsd 2 clause", "bsd 3 clause"],
    "cc": ["cc by nc", "cc by nd", "cc by sa", "cc by 2", "cc by 3", "cc by 4", "cc0", "creative commons attribution",
           "creative commons zero"],
    "epl": ["eclipse public license", "epl 1 0", "epl 2 0"],
    "gpl": ["gnu gpl", "gpl 2 0", "gpl 3 0", "gplv2", "gplv3"],
    "isc": ["isc license"],
    "lgpl": ["lesser general public license", "library general public license", "lgpl 2 1", "lgpl 3 0", "lgplv2", "lgplv3"],
    "mpl": ["mozilla public license", "mpl 2 0"],
    "unlicense": ["the unlicense", "unlicense org"],
}
LOOSE_FORMS = {"apache": ["apache 2 0"], "bsd": ["bsd license"], "cc": ["cc by"]}
TEMPLATES = [
    *NAMES, *SENTENCES,
    *(Template(label, phrase) for label, phrases in SHORT_FORMS.items() for phrase in phrases),
    *(Template(label, phrase, loose=True) for label, phrases in LOOSE_FORMS.items() for phrase in phrases),
]
VOCABULARY = sorted({word for t in TEMPLATES for word in t.words})
# One of these within NEARBY words makes a loose phrase a licence; so does the end of the text after it.
LICENSING = ["copyright", "distributed", "licence", "licenced", "license", "licensed", "licenses", "released", "spdx", "terms"]
NEARBY = 5


def _strings(words: list[str]) -> Column:
    return F.array(*(F.lit(w) for w in words))


def _split(text: str | Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_weights(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency over ``docs`` of every word in the templates."""
    held = docs.select(F.explode(F.array_intersect(_split(F.col("text")), _strings(VOCABULARY))).alias("word"))
    counts = {word: n for word, n in held.groupBy("word").count().collect()}
    total = docs.count()
    return {word: math.log((1 + total) / (1 + counts.get(word, 0))) + 1 for word in VOCABULARY}


def postings(weights: dict[str, float]) -> tuple[dict[str, list[tuple[int, int]]], dict[str, list[tuple[int, int]]]]:
    """Two indexes, word -> (template, position in its key phrase): by the rarest and by the second rarest word."""
    indexes: tuple[dict, dict] = ({}, {})
    for number, template in enumerate(TEMPLATES):
        places = sorted(range(len(template.key)), key=lambda i: (-weights[template.key[i]], template.key[i], i))
        for index, at in zip(indexes, (places[0], places[min(1, len(places) - 1)])):
            index.setdefault(template.key[at], []).append((number, at))
    return indexes


def _starts(index: dict[str, list[tuple[int, int]]], hits: Column) -> Column:
    """Places where the hits let a template's key phrase start, as start * number of templates + template."""
    posted = F.create_map(*(
        x for word, places in index.items()
        for x in (F.lit(word), F.array(*(F.struct(F.lit(t).alias("template"), F.lit(at).alias("at")) for t, at in places)))
    ))
    known = F.filter(hits, lambda hit: hit["word"].isin(list(index)))
    code = lambda hit, p: (hit["at"] - p["at"]).cast("long") * len(TEMPLATES) + p["template"]
    return F.flatten(F.transform(known, lambda hit: F.transform(posted[hit["word"]], lambda p: code(hit, p))))


def _stands(words: Column, place: Column) -> Column:
    """Whether the template's key phrase stands at ``place``, near a licensing word if it needs one."""
    start, phrase = place["start"], F.get(F.array(*(_strings(t.key) for t in TEMPLATES)), place["template"])
    before = F.slice(words, F.greatest(start - NEARBY, F.lit(0)) + 1, F.least(start, F.lit(NEARBY)))
    after = F.slice(words, start + F.size(phrase) + 1, F.lit(NEARBY))
    licensing = (F.size(after) == 0) | F.arrays_overlap(F.concat(before, after), _strings(LICENSING))
    firm = ~place["template"].isin([k for k, t in enumerate(TEMPLATES) if t.loose])
    return (F.slice(words, start + 1, F.size(phrase)) == phrase) & (firm | licensing)


def _share(words: Column, place: Column, weights: dict[str, float]) -> Column:
    """The weighted share of the template's words that stand in their places."""

    def described(t: Template) -> Column:
        # Where the key phrase begins within the whole wording.
        lead = next(i for i in range(len(t.words)) if t.words[i : i + len(t.key)] == t.key)
        total = sum(weights[w] for w in t.words)
        return F.array(*(
            F.struct(F.lit(w).alias("word"), F.lit(i - lead).alias("at"), F.lit(weights[w]).alias("weight"), F.lit(total).alias("total"))
            for i, w in enumerate(t.words)
        ))

    wording = F.get(F.array(*(described(t) for t in TEMPLATES)), place["template"])
    in_place = F.filter(wording, lambda w: F.get(words, place["start"] + w["at"]) == w["word"])
    held = F.aggregate(in_place, F.lit(0.0), lambda held, w: held + w["weight"])
    return F.round(held / F.get(wording, F.lit(0))["total"], 9)


def scan_licenses(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts all places of the phrases that name a licence; the first
    and last of them are word positions from 0, or null.  Labels are sorted and
    joined by commas, empty if there are none.  A null text counts as empty.
    Repeated rows each get a row of their own; other columns are ignored.
    """
    rarest, second = postings(weights)
    indexed = sorted({*rarest, *second})
    split = docs.select("doc_id", _split(F.col("text")).alias("words"))
    numbered = F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("at")))
    hits = F.when(
        F.arrays_overlap("words", _strings(sorted(rarest))), F.filter(numbered, lambda hit: hit["word"].isin(indexed))
    )
    agreed = F.filter(F.array_intersect(_starts(rarest, F.col("hits")), _starts(second, F.col("hits"))), lambda code: code >= 0)
    place = lambda code: F.struct(
        (code % len(TEMPLATES)).cast("int").alias("template"), F.floor(code / len(TEMPLATES)).cast("int").alias("start")
    )
    found = (
        split.withColumn("hits", hits)
        .withColumn("places", F.filter(F.transform(agreed, place), lambda p: _stands(F.col("words"), p)))
        .withColumn("scores", F.transform("places", lambda p: _share(F.col("words"), p, weights)))
        .withColumn("base", F.filter("places", lambda p: p["template"].isin([k for k, t in enumerate(TEMPLATES) if t.named])))
    )
    starts = F.transform("base", lambda p: p["start"].cast("long"))
    label = lambda p: F.get(_strings([t.label for t in TEMPLATES]), p["template"])
    labels = lambda places: F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(places, label))), ","), F.lit(""))
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.array_size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max("scores"), F.lit(0.0)).alias("score"),
    )
