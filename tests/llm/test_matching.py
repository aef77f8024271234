"""Licences, benchmark items and addresses on small made-up rows."""

import math
import re
from collections import Counter
from functools import cache
from itertools import islice, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import decontaminate
from tillroll.llm.decontaminate import find_leaks
from tillroll.llm.licenses import TEMPLATES, scan_licenses, word_weights
from tillroll.llm.textarrays import slices
from tillroll.llm.url_filter import judge_urls, split_name

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NAMED = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def test_licenses_match_brute_force(spark):
    texts = [
        None, "", "license mit", "MIT License, mit-license! Apache  LICENSE", "GNU General Public License mit license",
        "License", "é mit license é", "general public", "public license general public license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Redistribution and use in source and binary forms, with or without changes",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = {r.doc_id: r for r in scan_licenses(docs, word_weights(docs)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for p, label in NAMED.items() for k in range(len(words)) if tuple(words[k : k + len(p)]) == p]
        starts = [k for k, _ in places]
        row = rows[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
    assert (rows[9].labels, rows[9].base_labels, round(rows[9].score, 6)) == ("mit", "", 1.0)
    assert rows[10].labels == "bsd" and 0.4 < rows[10].score < 1
    assert scan_licenses(docs.limit(0), word_weights(docs.limit(0))).count() == 0


def test_short_forms_of_licence_names_are_found(spark):
    notices = {
        "Licensed under CC BY-NC 4.0.": "cc", "Text: CC-BY-SA-3.0": "cc", "(CC BY)": "cc", "CC0 1.0 Universal": "cc",
        "Creative Commons Attribution 4.0 International": "cc", "SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
        "released under GPLv2": "gpl", "license = Apache-2.0": "apache", "BSD-3-Clause": "bsd", "MPL-2.0 or ISC License": "isc,mpl",
        "a copy (cc) goes to the office by post": "",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    rows = {r.doc_id: r for r in scan_licenses(docs, word_weights(docs)).collect()}
    assert [rows[i].labels for i in range(len(notices))] == list(notices.values())
    assert all((r.score == 1) == bool(r.labels) and r.n_base == 0 for r in rows.values())


def test_key_phrases_stand_in_their_wording():
    assert all(f" {t.phrase} " in f" {' '.join(t.words)} " for t in TEMPLATES)


def test_licence_texts_are_told_apart_and_look_alikes_left_alone(spark):
    texts = {
        "This program is made available under the terms of the Eclipse Public License 2.0": "epl",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "under the terms of the GNU Lesser General Public License": "gpl,lgpl",
        "Unless agreed to in writing, software distributed under the License is distributed on an 'AS IS' BASIS": "apache",
        "Licensed under Apache 2.0 or later, as you like it": "apache", "code under the terms of a BSD license here": "bsd",
        # Made-up sentences that hold a short form but name no licence.
        "send it cc by Friday": "", "Apache 2.0 (Unix) is a web server": "", "the BSD license plate": "",
        "license " * 3000 + "by mit " * 3000: "", "mit license " * 3000: "mit",
    }
    rows = list(enumerate(texts)) + [(0, next(iter(texts)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = scan_licenses(docs, word_weights(docs)).collect()
    assert sorted((r.doc_id, r.labels) for r in found) == sorted((i, texts[t]) for i, t in rows)
    assert max(r.n_base for r in found) == 3000


@pytest.mark.parametrize("at_once", [20_000, 2])
def test_leaks_are_found_and_clean_texts_left_alone(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", at_once)  # 2: the benchmark is indexed in parts
    question = "Which of the seven planets near the quiet star has the longest winter of them all"
    answer = "the fourth planet keeps its snow for ninety years before any thaw sets in"
    items = [(1, f"{question}? {answer}."), (2, f"{question}? {answer}."), (3, "Été à la plage, où sont les grands voiliers blancs du port"),
             (4, None), (5, ""), (6, "one two three")]
    filler = " ".join(f"filler{i} the of and" for i in range(120))
    docs = [
        (10, f"{filler} {question.upper()} {answer} {filler}"), (11, f"{filler} {question} {filler}"), (12, filler),
        (13, f"{filler}\nÉTÉ À LA PLAGE, OÙ SONT LES GRANDS VOILIERS BLANCS DU PORT"), (14, None), (15, ""),
        (16, "winter star planets snow thaw years longest seven quiet fourth ninety"), (17, "so one, two, three it is"),
    ]
    found = find_leaks(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id long"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(10, 1), (10, 2), (13, 3), (17, 6)]


def test_leaks_are_found_within_paragraphs_without_spaces(spark):
    items = ["哪一颗行星的冬天最长？第四颗行星的雪九十年不化。", "港で一番大きな船はどれですか。白い帆の船です。",
             "ดาวดวงใดมีฤดูหนาวยาวนานที่สุด ดาวดวงที่สี่", "où est le voilier blanc du port ?"]
    around = ["今天的天气很好，我们去公园散步，", "昨日は雨だったので家で本を読みました。", "วันนี้อากาศดีมากเราไปเดินเล่น", "Il demande : «"]
    docs = [(i, a + item + a) for i, (a, item) in enumerate(zip(around, items))] + [(10 + i, a * 3) for i, a in enumerate(around)]
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    ).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found) == [(i, i, 1.0) for i in range(len(items))]


def test_words_follow_the_characters_of_every_script():
    texts = ["Été 2x—“ok”", "", "a中文b，c", "é", "𠀀𠀁 नमस्ते한국", None, "ไทย"]
    words = [["Été", "2x", "ok"], [], ["a", "中", "文", "b", "c"], ["é"], ["𠀀", "𠀁", "नमस्ते한국"], [], ["ไ", "ท", "ย"]]
    (part,) = slices(pa.array(texts))
    found = part.unicode_words()
    cut = [bytes(part.data[a:b]).decode() for a, b in zip(found.starts, found.ends)]
    assert [cut[a:b] for a, b in zip(found.first[:-1], found.first[1:])] == words


def test_leaks_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_the_longest_rule_decides_and_words_the_rest(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = {
        "http://WWW.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1?x=/y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://myexample.com/en/1#top": ("myexample.com", "/en/1", "com/", "allow"),
        "http://example.com": ("example.com", "", None, None),
        "a://b://c/d": ("b:", "//c/d", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = [(i, u, "<p>cheap pills and fine books</p>") for i, u in enumerate(urls)]
    pages += [(100 + i, f"http://cheappills{i}.example.com/en/{i}", "<b>cheap</b> pills") for i in range(20)]
    pages += [(200 + i, f"http://finebooks.org.com/de/{i}", "fine books") for i in range(20)]
    pages += [(300, "http://cheappills.org/en/7", None), (301, "http://finebooks.org/de/7", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in judge_urls(table, rules).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert (found[300].verdict, found[301].verdict) == ("block", "allow")
    assert judge_urls(table.limit(0), rules).count() == 0


def test_names_split_into_frequent_words():
    counts = {"cheap": 50, "pills": 40, "pill": 10, "s": 5, "heap": 3}
    assert split_name("cheappills", counts, 109) == ["cheap", "pills"] and split_name("", counts, 109) == []


def _plain_url_scores(pages, judged):
    """Scores of all addresses by plain counting in memory; ``judged`` holds True for blocked, by page_id."""
    words = Counter(w for _, _, html in pages for w in re.findall("[a-z]+", re.sub("<[^>]*>", " ", html or "").lower()))
    words = {w: n for w, n in words.items() if len(w) <= 20}
    total = sum(words.values()) + 1

    @cache
    def best(name):
        """(cost, words) of the cheapest of all ways to split a name."""
        if not name:
            return 0.0, ()
        ways = []
        for n in range(1, min(len(name), 20) + 1):
            seen = words.get(name[:n])
            cost, rest = best(name[n:])
            ways.append((cost + (math.log(total / seen) if seen else math.log(total) + 3 * n), (name[:n], *rest)))
        return min(ways)

    def tokens(url):
        host, _, path = (url or "").partition("://")[2].partition("/")
        parts = ["#%d" % len(x) if x.isdigit() else x for x in re.findall("[a-z0-9]+", path)]
        return [(0, w) for label in host.split(".") for w in best(label)[1]] + [(1, x) for x in parts]

    seen = {side: Counter(t for i, u, _ in pages if judged.get(i) is side for t in tokens(u)) for side in (True, False)}
    kinds = len(seen[True] | seen[False])
    size = {side: sum(c.values()) + kinds + 1 for side, c in seen.items()}
    blocked = sum(judged.values())
    prior = math.log((blocked + 1) / (len(judged) - blocked + 1))
    weight = lambda t: math.log((seen[True][t] + 1) / size[True]) - math.log((seen[False][t] + 1) / size[False])
    known = seen[True] | seen[False]
    return {i: 1 / (1 + math.exp(-prior - sum(weight(t) for t in tokens(u) if t in known))) for i, u, _ in pages}


def test_rare_words_count_however_many_words_there_are(spark):
    # Made-up words, each as rare as the next; more of them than any frequency list would hold.
    words = ["".join(w) for w in islice(product("bdfgklmnprst", "aeiou", "bdfgklmnprst", "aeiou", "bdfgklmnprst", "ae"), 60_000)]
    names = [words[k] + words[-k - 1] for k in range(0, 6000, 20)]
    html = [" ".join(words[k::300]) for k in range(300)]
    urls = [f"http://{name}.{('com', 'net', 'org')[k % 3]}/{words[k]}/{10 ** (k % 4)}" for k, name in enumerate(names)]
    # Addresses that no rule fits share a word with judged ones.
    urls = [u.replace(names[k], words[(k - 1 - k % 2) * 20] + words[k]) if k % 3 == 2 else u for k, u in enumerate(urls)]
    pages = [(k, u, h) for k, (u, h) in enumerate(zip(urls, html))] + [(300, urls[2], None), (300, urls[2], "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("score", F.lit("other"))
    found = judge_urls(table, {"com/": "allow", "net/": "block"}).collect()
    want = _plain_url_scores(pages, {k: k % 3 == 1 for k in range(300) if k % 3 < 2})
    assert len(found) == len(pages) and len(words) == len(set(words)) == 60_000
    for r in found:
        assert r.score == pytest.approx(want[r.page_id], abs=1e-6)
        assert (r.verdict == "block") == (r.page_id % 3 == 1 if r.rule else want[r.page_id] > 0.5)
    assert {r.verdict for r in found if not r.rule} == {"allow", "block"}


def test_very_long_addresses_are_judged(spark):
    pages = [(1, "http://" + "cheap" * 4000 + ".org/" + "a/" * 20_000, "cheap"), (2, "http://x.com/", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert sorted(r.page_id for r in judge_urls(table, {"com/": "allow"}).collect()) == [1, 2]
