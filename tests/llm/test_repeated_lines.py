"""Line and passage deduplication against a plain reading of small made-up texts."""

from __future__ import annotations

import random

from curata.llm.repeated_lines import MIN_WORDS, PASSAGE_WORDS, without_repeated_lines


def repeated_words(rows):
    """For each document, in order, which of its words stand in an earlier place."""
    lines, passages, found = {}, {}, {}
    for doc, text in rows:
        words, again, at = text.lower().split(), set(), 0
        units = []
        for line in text.split("\n"):
            size = len(line.split())
            units += [(lines, at, size)] if size >= MIN_WORDS else []
            at += size
        units += [(passages, k, PASSAGE_WORDS) for k in range(len(words) - PASSAGE_WORDS + 1)]
        for seen, at, size in units:
            first, start = seen.setdefault(tuple(words[at : at + size]), (doc, at))
            if (first, start) != (doc, at):
                again.update(range(max(at, start + size) if first == doc else at, at + size))
        found[doc] = again
    return found


def test_first_occurrence_stays(spark):
    rng = random.Random(9)
    pool = [" ".join(f"é{rng.randrange(99)}W" for _ in range(rng.choice([3, MIN_WORDS, 60]))) for _ in range(25)]
    spaced = lambda line: rng.choice([line, f"  {line} ", line.replace("W", "w").replace(" ", "\t")])
    rows = [(k, "\n".join(spaced(rng.choice(pool)) for _ in range(rng.randint(0, 7)))) for k in rng.sample(range(999), 150)]
    docs = spark.createDataFrame([*rows, (1000, None), (None, pool[0])], "doc_id long, text string").selectExpr("*", "1 AS removed")
    found = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    again = repeated_words(sorted(rows))
    for doc, text in rows:
        assert found[doc].text.split() == [w for k, w in enumerate(text.split()) if k not in again[doc]]
        left, at = "", 0
        for s in found[doc].removed:
            assert at <= s.start < s.end and s.kept_in <= doc
            left, at = left + text[at : s.start], s.end
        assert found[doc].text == left + text[at:]
    assert found[1000].text is None and len(found) == 152
    assert without_repeated_lines(docs.where("false")).collect() == []


def test_wrapped_and_embedded_passages_go(spark):
    words = [f"word{k}" for k in range(60)]
    wrapped = lambda size: "\n".join(" ".join(words[k : k + size]) for k in range(0, 60, size))
    texts = [
        "A heading\n" + wrapped(8) + "\none ends", "A heading\n" + wrapped(8) + "\ntwo end", "A heading\n" + wrapped(11) + "\nthree end",
        "before " + " ".join(words) + " after\nnext", "A heading\n" + " ".join(words[:47]), "so " * 70_000,
    ]
    found = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k] for k in range(5)] == [texts[0], "two end", "three end", "before after\nnext", texts[4]]
    assert found[5].split() == ["so"] * PASSAGE_WORDS


def test_copies_of_whole_texts(spark):
    long, short = " ".join(f"long{k}" for k in range(70)), "A heading\n" + " ".join(f"short{k}" for k in range(MIN_WORDS)) + "\nend"
    rows = [(7, long), (3, long), (3, long), (None, long), (5, short), (4, short), (9, "x\n" + long), (8, "few words"), (6, "few words"), (2, None), (1, None), (0, ""), (10, "")]
    found = {}
    for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, []).append((r.text, [tuple(s) for s in r.removed]))
    assert found.pop(3) == [(long, []), (long, [])]
    assert found == {
        7: [("", [(0, len(long), 3)])], None: [("", [(0, len(long), 3)])], 9: [("x\n", [(2, 2 + len(long), 3)])],
        4: [(short, [])], 5: [("A heading\nend", [(10, len(short) - 3, 4)])],
        8: [("few words", [])], 6: [("few words", [])], 2: [(None, [])], 1: [(None, [])], 0: [("", [])], 10: [("", [])],
    }
