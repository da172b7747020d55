"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of bytes other than space and the control characters tab to
carriage return; ``A`` to ``Z`` count as lower case.  None of these bytes
occurs inside a longer UTF-8 character, so texts are handled as bytes.  All
words of a batch are hashed together with array operations, which costs a few
nanoseconds per byte instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

#: Texts are hashed in batches of about this many bytes, to bound memory.
BATCH_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over the whole word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class WordBatch:
    """The words of several texts: where they lie, their hashes and their text.

    ``data`` holds the lower-cased bytes of all texts, one after another,
    ``starts`` and ``ends`` the words' places in it, and ``first[i]`` to
    ``first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: list[bytes], apart: np.ndarray = _SPACE):
        """``apart`` tells for each byte whether it parts words."""
        joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.data = _LOWER[joined]
        inside = np.concatenate([[False], ~apart[joined]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        up, down = _powers_to(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        lengths = (self.ends - self.starts).astype(np.uint64)
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts] + lengths)


def batches(texts: pa.Array | pa.ChunkedArray, limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """Group a column's texts, as bytes, into lists of about ``limit`` bytes; NULL is empty."""
    held, size = [], 0
    # A few rows at a time, so that the column does not exist twice.
    slices = (texts.slice(at, 256).cast(pa.binary()).to_pylist() for at in range(0, len(texts), 256))
    for data in chain.from_iterable(slices):
        data = data or b""
        if held and size + len(data) > limit:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield held


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text, as sorted hashes.

    Returns all texts' hashes in one array and the places where each text's
    begin (one more than there are texts).  A text with fewer than ``width``
    words has its whole word sequence as its only shingle; one without words
    has none.
    """
    words = WordBatch(texts)
    hashes, first = words.hashes(), words.first
    factor = np.uint64(0xD6E8FEB86659FD93)
    n = len(hashes)
    rolled = np.zeros(max(n - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = rolled * factor + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= width:
            own = np.sort(rolled[begin : end - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif end > begin:
            whole = 0
            for h in hashes[begin:end].tolist():
                whole = (whole * int(factor) + h + 1) % (1 << 64)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.cumsum([0, *map(len, sets)])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), sizes
