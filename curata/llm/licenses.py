"""License notices in documents: exact phrases, and short notices that were misspelt or reworded a little."""

from __future__ import annotations

import re
from bisect import bisect
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from curata.llm.bytestext import texts
from curata.llm.rows import with_text_columns
from curata.sources.tables import read_table

# Phrases that name a license wherever their words stand next to each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Short notices looked for with a bounded number of errors.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2 0": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "proprietary",
}
ERROR_SHARE = 0.1  # insertions, deletions and substitutions for each character of a notice

FIELDS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double,"
    " notices array<struct<label: string, word: bigint, n_words: bigint, errors: int>>"
)
_NOTICE = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64()), ("errors", pa.int32())]))

# Words are runs of digits, letters and non-ASCII characters; all else separates them.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_GAPS = re.compile(rb"  +")


@dataclass(frozen=True)
class _Notice:
    label: str
    text: bytes
    errors: int
    seeds: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern

    @classmethod
    def of(cls, text: str, label: str) -> _Notice:
        """With k errors, one of k + 1 pieces of the notice must stand in the text unchanged."""
        errors = int(len(text) * ERROR_SHARE)
        cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
        seeds = tuple((a, text[a:b].encode()) for a, b in zip(cuts, cuts[1:]))
        return cls(label, text.encode(), errors, seeds, regex.compile(rb"(?b)(?:%s){e<=%d}" % (text.encode(), errors)))

    def places(self, words: bytes) -> list[tuple[int, int, int]]:
        """Start, end and errors of every match, none overlapping another."""
        near = []
        for at, seed in self.seeds:
            found = words.find(seed)
            while found >= 0:
                near.append((max(0, found - at - self.errors), found - at + len(self.text) + self.errors))
                found = words.find(seed, found + 1)
        places, end = [], 0
        for first, last in sorted(near):
            if last <= end:
                continue
            if (exact := words.find(self.text, max(first, end), last)) >= 0:
                end = exact + len(self.text)
                places.append((exact, end, 0))
            elif m := self.pattern.search(words, max(first, end), last):
                places.append((m.start(), m.end(), sum(m.fuzzy_counts)))
                end = m.end()
        return places


def _reader():
    notices = [_Notice.of(text, label) for text, label in NOTICES.items()]
    phrases = [(b" %s " % text.encode(), label) for text, label in PHRASES.items()]

    def read(text: bytes) -> tuple:
        words = _GAPS.sub(b" ", b" %s " % text.translate(_PLAIN))
        gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
        word_at = lambda at: int(np.searchsorted(gaps, at))
        n_words = len(gaps) - 1
        base, exact = [], set()
        for phrase, label in phrases:
            at = words.find(phrase)
            while at >= 0:
                base.append(word_at(at))
                exact.add(label)
                at = words.find(phrase, at + 1)
        found = []
        for notice in notices:
            for start, end, errors in notice.places(words):
                found.append((1 - errors / len(notice.text), {"label": notice.label, "word": word_at(start + (words[start] == 32)) - (words[start] != 32), "n_words": len(words[start:end].split()), "errors": errors}))
        found = _clearest(found)
        labels = exact | {x["label"] for _, x in found}
        score = 1.0 if exact else max((likeness for likeness, _ in found), default=0.0)
        return n_words, len(base), min(base, default=None), max(base, default=None), ",".join(sorted(exact)), ",".join(sorted(labels)), score, [x for _, x in found]

    return read


def _clearest(found: list[tuple[float, dict]]) -> list[tuple[float, dict]]:
    """Where notices overlap, the one with the fewest errors stays; similar licenses differ in few letters."""
    kept: list[tuple[float, dict]] = []  # by place, so that only neighbours can overlap
    for likeness, x in sorted(found, key=lambda f: (-f[0], -f[1]["n_words"], f[1]["word"], f[1]["label"])):
        at = bisect(kept, x["word"], key=lambda f: f[1]["word"])
        if all(x["word"] + x["n_words"] <= y["word"] or y["word"] + y["n_words"] <= x["word"] for _, y in kept[max(at - 1, 0) : at + 1]):
            kept.insert(at, (likeness, x))
    return kept


def with_licenses(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Add what each whole text says about its license to the columns `keep`.

    n_words; n_base, first_word and last_word (places of exact phrases, words
    counted from 0); base_labels (licenses named by phrases) and labels (by
    notices too), sorted and joined by commas; score (likeness of the best
    match, 1 for an exact one, 0 without any); notices, each with its label,
    first word, length in words and number of errors. Upper-case A-Z equals
    lower case. A NULL text is an empty one. Kept columns with one of these
    names are replaced; repeated rows stay, and an empty table gives an empty one.
    """

    def prepare():
        read = _reader()

        def compute(column: pa.Array) -> list[pa.Array]:
            rows = list(zip(*[read(text.tobytes()) for text in texts(column)])) or [()] * 8
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _NOTICE]
            return [pa.array(values, kind) for values, kind in zip(rows, kinds)]

        return compute

    return with_text_columns(docs, keep, FIELDS, prepare)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document."""
    return with_licenses(read_table(spark, data_dir, "documents"), ["doc_id"])
