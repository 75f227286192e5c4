"""Spelling variants against comparing all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from curata.llm import hot_keys, spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def by_comparing(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}
    found = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]])
    return found


@pytest.mark.parametrize("size,hot", [(10_000, 1000), (6, 4)])
def test_equals_comparing_all_words(spark, monkeypatch, size, hot):
    monkeypatch.setattr(spelling, "INDEX_WORDS", size)
    monkeypatch.setattr(hot_keys, "HOT", hot)
    rng = random.Random(size)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(4, 9))) for letters in ("ab", "abé", "abcdefÿÀ×") for _ in range(120)]
    words += ["prefix" + "".join(rng.choices("abc", k=3)) for _ in range(40)] + ["a" * k for k in range(4, 40)] + ["b" * 3000, "b" * 2999 + "c", "b" * 2999]
    texts = [None, "", " ", "123 😀", "Ünder ÜNDER ünder under UNDER under"]
    for w in words:
        texts += [f"{w}, {w.upper() if w.isascii() else w}"] * rng.choice([1, 2, 2, 3, 9, 40])
    rng.shuffle(texts)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = spelling.spelling_variants(docs).collect()
    plain = by_comparing(texts)
    assert len(found) == len(plain) and any(r.root != r.form for r in found if r.form)
    for r in found:
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == plain[r.word], r.word


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
