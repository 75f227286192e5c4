"""Near-duplicate groups against a comparison of all pairs on small rows."""

from __future__ import annotations

import random
import re

import pytest

from curata.llm import near_duplicates
from curata.llm.components import components


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(rows):
    sets = [shingle_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc)
    return {doc: (len(sets[i]), min(groups[find(i)])) for i, (doc, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a chain of ever more edited copies, exact copies, short, odd and very long texts."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(900)]
    texts = ["", None, "  \t\n", "One two", "one  TWO", "one two three", "É a b c d", "é a b c d", "x" * 3_000_000, "long " * 400_000]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([30, 150, 400]))]
        for _ in range(rng.choice([1, 3, 12])):
            texts.append((" " if rng.random() < 0.5 else "\n").join(base))
            if rng.random() < 0.8:
                base = list(base)
                base[rng.randrange(len(base))] = "edited"
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("block", [512, 3])
def test_equals_comparison_of_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS component", "'x' AS digest")
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_all_pairs(rows)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, None, True), (3, 3, True), (3, 3, True), (4, 3, False)]
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(50, 60)] + [(1, 1), (None, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(50, 60)]}


def test_removal_is_exact_where_ids_share_a_bit(spark, monkeypatch):
    """With few bits nearly every row is unsure, and the exact comparison decides."""
    from curata.llm import near_duplicates as module

    monkeypatch.setattr(module, "FILTER_BITS", 64)
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(30))
    rows = [(k, text(k % 70), "x") for k in range(100)] + [(None, text(1), "y"), (500, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").selectExpr("*", "1 AS _slot", "2 AS _word", "3 AS row")
    found = module.without_near_copies(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in found.where("doc_id is not null").collect()) == [(False, k) for k in [*range(70), 500]]
    assert found.where("doc_id is null").count() == 1


@pytest.mark.parametrize("percent", [1, 30, 50, 80, 85, 99, 100])
def test_few_pairs_are_missed_at_any_threshold(percent):
    bands, rows = near_duplicates.banding(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 1e-4


def test_rows_without_id_stay_whatever_ids_share_their_bit(spark, monkeypatch):
    """Of 64 bits, the one that a missing id falls on belongs to a dropped id alone."""
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", 64)
    slots = spark.range(1000).selectExpr("id", "pmod(xxhash64(id), 64) AS slot", "pmod(xxhash64(cast(NULL AS bigint)), 64) AS missing").collect()
    dropped = next(r.id for r in slots if r.id and r.slot == r.missing)
    kept = next(r.id for r in slots if 0 < r.id < dropped and r.slot != r.missing)
    docs = spark.createDataFrame([(kept, "a b c d e f"), (dropped, "a b c d e f"), (None, "a b c d e f"), (None, "g")], "doc_id long, text string")
    found = near_duplicates.without_near_copies(docs).collect()
    assert sorted((r.doc_id or -1, r.text) for r in found) == [(-1, "a b c d e f"), (-1, "g"), (kept, "a b c d e f")]
