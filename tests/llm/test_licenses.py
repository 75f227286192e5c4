"""License scans against a word-by-word reading of small made-up texts."""

from __future__ import annotations

import re
import time

from curata.llm.licenses import with_licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

TEXTS = [
    None, "", " .,; ", "MIT", "under the MIT License", "Released under the M.I.T. License",
    "x under, the\nMIT -- license y. UNDER THE MIT LICENSE", "éunder the mit license", "Apache License, Version 2.0 and Apache License Version 20",
    "Licensed under CC BY-NC 4.0.", "cc by nc by nc cc by nc", "Relesed under teh MIT License.", "GNU General Public Licence, version 3",
    "GNU General Public License, version 2", "word " * 200_000 + "CC-BY-NC", "Licensed undr the Apache Licence, Version 2.0",
]


def by_words(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_exact_phrases_and_notices_with_errors(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'old' AS labels")
    rows = {r.doc_id: r for r in with_licenses(docs, docs.columns).collect()}
    for k, text in enumerate(TEXTS):
        r = rows[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == by_words(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and r.text == text
        assert 0 <= r.score <= 1 and (r.score == 1 or not r.n_base)
    assert rows[11].labels == "mit" and 0.85 < rows[11].score < 1 and rows[11].notices[0].word == 0
    assert rows[12].labels == "gpl-3" and rows[13].labels == "gpl-2" and rows[13].score == 1
    assert rows[15].labels == "apache-2" and rows[0].labels == rows[3].labels == "" and rows[3].score == 0
    assert with_licenses(docs.where("false"), ["doc_id"]).collect() == []


def test_long_texts_full_of_notices_take_linear_time(spark):
    notice = "Released undr the MIT License. Licensed under CC BY-NC 4.0, all rights reserved. "
    docs = spark.createDataFrame([(k, notice * 8_000) for k in range(2)], "doc_id long, text string").coalesce(1)
    start = time.monotonic()
    found = with_licenses(docs, ["doc_id"]).selectExpr("doc_id", "n_base", "size(notices) AS n").collect()
    assert [(r.n_base, r.n) for r in found] == [(8_000, 24_000)] * 2
    assert time.monotonic() - start < 60
