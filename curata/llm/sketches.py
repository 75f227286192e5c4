"""Fast similarity sketches of hashed sets."""

from __future__ import annotations

import numpy as np

from curata.llm.bytestext import mix

_ROUND = np.uint64(0xA0761D6478BD642F)


def similarity_sketch(members: np.ndarray, size: int) -> np.ndarray:
    """`size` coordinates of a non-empty set; two sets agree in each with the probability of their Jaccard likeness.

    Round after round throws every member into a random bin with a random
    value; a bin keeps the least value of the first round that reached it. After
    `size` such rounds, further rounds fill the bins in turn, one each, so none
    can stay empty. Large sets fill all bins in the first round or two, which
    costs one pass over the set instead of `size` passes.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketch = np.full(size, empty, np.uint64)
    at_once = max(1, 4 * size // len(members))
    for first in range(0, size, at_once):
        rounds = np.arange(first, min(first + at_once, size), dtype=np.uint64)
        thrown = mix(members[None, :] + (rounds[:, None] + np.uint64(1)) * _ROUND)
        bins = (thrown >> np.uint64(32)) % np.uint64(size)
        values = (thrown & np.uint64(0xFFFFFFFF)) | (rounds[:, None] << np.uint64(32))
        np.minimum.at(sketch, bins.ravel().astype(np.int64), values.ravel())
        if sketch.max() != empty:
            return sketch
    for bin_ in np.flatnonzero(sketch == empty):
        turn = np.array([size + bin_], np.uint64)
        sketch[bin_] = (mix(members + (turn + np.uint64(1)) * _ROUND) & np.uint64(0xFFFFFFFF)).min() | (turn[0] << np.uint64(32))
    return sketch
