"""Spelling variants: words of a corpus that differ by one letter, each led to the more frequent form.

Words with one error in them still have one half intact. A bidirectional index
over the suffix ranks of a delimited vocabulary matches that half exactly and
extends it across the other half with one error: from the right border of the
word to the left, and on reversed words from the left border to the right. Words
are dealt by their halves, so only words that can match meet in one index.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.bytestext import texts
from curata.llm.hot_keys import with_values
from curata.llm.stored import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_PLACES = 3
DOMINANCE = 2  # how many times as frequent a form must be
INDEX_WORDS = 10_000  # words in one index; halves that more words share are dealt over several
COUNTED_AT_ONCE = 500_000  # distinct words that a task counts before it passes them on

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
PLACES = "array<struct<asking: int, holding: int, asked: boolean, held: boolean>>"
State = tuple[np.ndarray, ...]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def found() -> pa.RecordBatch:
        long = [(w, n) for w, n in counts.items() if len(w) >= MIN_LETTERS]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

    for batch in batches:
        for text in texts(batch.column(0)):
            counts.update(WORD.findall(text.tobytes().translate(_LOWER).decode("utf-8", "replace")))
            if len(counts) > COUNTED_AT_ONCE:
                yield found()
                counts.clear()
    yield found()


def vocabulary(docs: DataFrame) -> DataFrame:
    """Words of all texts of `docs` with at least MIN_LETTERS letters and MIN_PLACES places: columns word and n (places).

    A word is a run of the letters A to Z and those from À to ÿ, with only A-Z in lower case.
    """
    return docs.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_PLACES)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of many ranges, one after the other, and the number of the range that each comes from."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner], owner


def _where(mask: np.ndarray, states: State) -> State:
    return tuple(x[mask] for x in states)


def _all(*states: State) -> State:
    return tuple(np.concatenate(x) for x in zip(*states))


def _distinct(states: State) -> State:
    states = _where(np.lexsort(states), states)
    return _where(np.append(True, np.any([x[1:] != x[:-1] for x in states], axis=0))[: len(states[0])], states)


class SuffixIndex:
    """An FM-index over words, each with a delimiter after it. It extends many matches to the left at once.

    A match is a range of suffix ranks [low, high): the suffixes that start with
    what has been matched. `letters` holds the words' letters (numbers from 1) one after
    the other, `lengths` their lengths.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray) -> None:
        self.words = len(lengths)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(len(letters) + self.words, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = letters
        end = np.repeat(ends, lengths + 1)
        rank, width = text, 1
        while width <= lengths.max(initial=0):
            later = np.minimum(np.arange(len(text)) + width, end)
            rank = np.unique(rank * (rank.max() + 1) + rank[later], return_inverse=True)[1]
            width *= 2
        order = np.argsort(rank, kind="stable")
        self.before = text[order - 1]  # the letter before each suffix, or 0 at the start of a word
        by_letter = np.argsort(self.before, kind="stable")
        self.next = np.empty(len(text), np.int64)  # rank of the suffix that is longer by that letter
        self.next[by_letter] = np.arange(len(text))
        self.size = len(text) + 1
        self.keys = self.before[by_letter] * self.size + by_letter
        self.alphabet = np.unique(letters)
        self.first = by_letter[: self.words]  # ranks of whole words
        self.word = np.searchsorted(ends, order[self.first])

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of matches with one more letter before them; they are empty where nothing matches."""
        return np.searchsorted(self.keys, letter * self.size + low), np.searchsorted(self.keys, letter * self.size + high)

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ways to extend each match by a letter: number of the match, letter, and the new range."""
        wide = np.flatnonzero(high - low > len(self.alphabet))
        owner, letter = np.repeat(wide, len(self.alphabet)), np.tile(self.alphabet, len(wide))
        start, end = self.extend(letter, low[owner], high[owner])
        some = end > start
        narrow = np.flatnonzero(high - low <= len(self.alphabet))
        ranks, match = _ranges(low[narrow], high[narrow])
        ranks, match = ranks[self.before[ranks] > 0], match[self.before[ranks] > 0]
        _, at, count = np.unique(match * self.size + self.before[ranks], return_index=True, return_counts=True)
        near = self.next[ranks[at]]
        join = lambda a, b: np.concatenate((a, b))
        return join(owner[some], narrow[match[at]]), join(letter[some], self.before[ranks[at]]), join(start[some], near), join(end[some], near + count)

    def one_error(self, letters: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that differ by one letter inserted, deleted or replaced, where the query's last `exact` letters match.

        States are a query, its letters left to match, and the range of what has been matched.
        """
        starts = np.cumsum(lengths) - lengths
        letter = lambda query, left: letters[starts[query] + left - 1]
        query, left = np.arange(len(lengths)), lengths.copy()
        low, high = np.zeros_like(left), np.full_like(left, self.words)
        while len(now := np.flatnonzero((left > lengths - exact) & (high > low))):
            low[now], high[now] = self.extend(letter(now, left[now]), low[now], high[now])
            left[now] -= 1
        clean = _where(high > low, (query, left, low, high))
        erred, found = _where(query < 0, (query, left, low, high)), []
        while len(clean[0]) or len(erred[0]):
            match, new, low, high = self.extensions(*clean[2:])
            query, left = clean[0][match], clean[1][match]
            same = (left > 0) & (new == letter(query, left))
            query_, left_, *ranges = _where(clean[1] > 0, clean)
            deleted = (query_, left_ - 1, *ranges)
            replaced = _where((left > 0) & ~same, (query, left - 1, low, high))
            clean = _where(same, (query, left - 1, low, high))

            query, left, low, high = _all(erred, (query, left, low, high))  # also where the word has one letter more
            found.append(_where(left == 0, (query, low, high)))
            query, left, low, high = _where(left > 0, (query, left, low, high))
            low, high = self.extend(letter(query, left), low, high)
            erred = _distinct(_all(_where(high > low, (query, left - 1, low, high)), replaced, deleted))
        query, low, high = _all(*found) if found else (starts[:0],) * 3
        at, match = _ranges(np.searchsorted(self.first, low), np.searchsorted(self.first, high))
        return query[match], self.word[at]


def _near(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words among those dealt to one index."""
    found = [(np.zeros(0, object), np.zeros(0, object), np.zeros(0, np.int64))]
    for side, part in rows.groupby("side"):
        part = part.groupby("word", as_index=False).max()
        held, asked = part[part.held], part[part.asked]
        if not len(held) or not len(asked):
            continue
        turned = [[w[::-1] if side == 0 else w for w in words] for words in (held.word, asked.word)]
        letters = [np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64) for words in turned]
        lengths = [np.array([len(w) for w in words]) for words in turned]
        query, word = SuffixIndex(letters[0], lengths[0]).one_error(letters[1], lengths[1], (lengths[1] + side) // 2)
        found.append((asked.word.to_numpy(object)[query], held.word.to_numpy(object)[word], held.n.to_numpy()[word]))
    return pd.DataFrame(dict(zip(("word", "near", "near_n"), _all(*found)))).drop_duplicates()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of `words` (word, n; each word once) that differ by exactly one letter inserted, deleted or replaced.

    Returns word, near and near_n, each pair in both directions. A word asks for
    words with the same left half, and for those with the same right half; it is
    found under the halves that words of its length, or one letter more or less, may have.
    """
    length = F.char_length("word")
    sides = []
    for side in (0, 1):
        own = F.floor((length + side) / 2).cast("int")
        sides += [F.struct(F.lit(side).alias("side"), size.alias("size"), (size == own).alias("asks")) for size in (F.floor((length + side + d) / 2).cast("int") for d in (-1, 0, 1))]
    halves = words.select("word", "n", F.explode(F.array_distinct(F.array(*sides))).alias("half")).select("word", "n", "half.*")
    text = F.when(F.col("side") == 0, F.expr("left(word, size)")).otherwise(F.expr("right(word, size)"))
    halves = stored(halves.withColumn("half", F.xxhash64("side", text)).drop("size"), "halves")
    shared = halves.groupBy("half").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / INDEX_WORDS).cast("int")
    shared = stored(shared.withColumn("blocks", blocks), "shared")
    total = shared.agg(F.sum("size")).first()[0] or 0

    rows = with_values(halves, shared, "half", total).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    place = lambda asking, holding, asked: F.struct(asking.alias("asking"), holding.alias("holding"), F.lit(asked).alias("asked"), F.lit(not asked).alias("held"))
    asked = F.when(F.col("asks"), F.transform(every, lambda k: place(F.col("own"), k, True)))
    dealt = rows.select("side", "half", "word", "n", F.explode(F.concat(F.coalesce(asked, F.array().cast(PLACES)), F.transform(every, lambda k: place(k, F.col("own"), False)))).alias("place"))
    index = F.pmod(F.xxhash64("half", "place.asking", "place.holding"), F.lit(max(1, -(-total // INDEX_WORDS))))
    dealt = dealt.select("side", "word", "n", "place.asked", "place.held", index.alias("index"))
    return dealt.groupBy("index").applyInPandas(_near, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow `forms` (word, form) to the last one: columns word, root. Every pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(roots.join(further, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Lead every word of the texts of `docs` to its more frequent spelling.

    Returns, for each word of the vocabulary, word; form, the most frequent of the
    words that differ by one letter, if it is at least DOMINANCE times as frequent
    (of equal ones the first in code-point order; else NULL); root, where forms of
    forms lead, or the word itself; n, its places; n_near, the number of words that
    differ by one letter; form_n, the form's places. NULL texts have no words,
    repeated rows count repeatedly, other columns are ignored, and an empty table
    gives an empty result.
    """
    words = stored(vocabulary(docs), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    found = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.less") >= DOMINANCE * F.col("n"), F.col("best")).alias("best"))
    found = stored(found.select("word", "n", "n_near", "best.form", (-F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(found.where("form IS NOT NULL"))
    led = found.where("form IS NOT NULL").join(roots, "word")
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    return led.select(columns).union(found.where("form IS NULL").withColumn("root", F.col("word")).select(columns))
