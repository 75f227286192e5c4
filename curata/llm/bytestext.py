"""Vectorised hashing of words in UTF-8 text: the shared ground of the operators that run numpy inside tasks.

Texts stay bytes. Word separators and upper case are ASCII, so a table over the
256 byte values decides both, and multi-byte characters never need decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20  # bytes hashed at once; bounds the memory a very long text takes
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow column, without copies; NULL is an empty text."""
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for row, known in enumerate(column.is_valid().to_numpy(zero_copy_only=False)):
        yield data[ends[row] : ends[row + 1]] if known else data[:0]


class WordHasher:
    """Hashes the words of a text: maximal runs of bytes outside `separators`, A-Z read as a-z.

    A word's hash is a polynomial over random values of its bytes; prefixes of
    words come from the same running sums.
    """

    def __init__(self, separators: bytes = WHITE_SPACE, prefixes: tuple[int, ...] = ()) -> None:
        values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        self.separator = np.zeros(256, bool)
        self.separator[list(separators)] = True
        values[self.separator] = 0
        self.values, self.prefixes = values, prefixes
        self.powers, self.inverses = self._powers(BLOCK)

    @staticmethod
    def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
        up, down = np.full(n, _STEP, np.uint64), np.full(n, pow(_STEP, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)

    def blocks(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Cut a long text at separators into parts of about BLOCK bytes."""
        while len(text) > BLOCK:
            gaps = np.flatnonzero(self.separator[text[:BLOCK]])
            if not len(gaps):
                gaps = np.flatnonzero(self.separator[text])[:1]
            cut = int(gaps[-1]) + 1 if len(gaps) else len(text)
            yield text[:cut]
            text = text[cut:]
        yield text

    def block(self, text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Start offsets of the words, and their hashes: whole words first, then each prefix length."""
        n = len(text)
        if n > len(self.powers):
            self.powers, self.inverses = self._powers(n)
        word = ~self.separator[text]
        starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
        if n and word[0]:
            starts = np.concatenate(([0], starts))
        if not len(starts):
            return starts, [np.zeros(0, np.uint64)] * (1 + len(self.prefixes))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[text] * self.powers[:n], out=sums[1:])
        before, back = sums[starts], self.inverses[starts]
        following = np.append(starts[1:], n)
        ends = [following] + [np.minimum(starts + size, following) for size in self.prefixes]
        return starts, [mix((sums[end] - before) * back) for end in ends]

    def words(self, text: np.ndarray) -> np.ndarray:
        """Hashes of all words in order."""
        parts = [self.block(part)[1][0] for part in self.blocks(text)]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    last = len(words) - size + 1
    runs = np.full(last, size, np.uint64)
    for k in range(size):
        runs *= _MULTIPLIER
        runs += words[k : k + last]
        runs ^= runs >> np.uint64(29)
    runs = np.sort(mix(runs))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
