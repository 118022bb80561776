"""Words and rolling hashes over UTF-8 bytes, vectorised with numpy.

A text is handled as its bytes: word separators and ASCII letters are single
bytes in UTF-8, so no decoding is needed. Hashes are 64-bit polynomial
(Rabin-Karp) hashes taken from prefix sums, so the hash of any span costs the
same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    """The first n powers of the base and of its inverse, kept between texts."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for i, b in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def byte_set(chars: bytes, others: bool = False) -> np.ndarray:
    """A 256-entry table that is true for the given bytes, or for all others."""
    table = np.full(256, others)
    table[list(chars)] = not others
    return table


#: Words parted by white space: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = byte_set(b" \t\n\v\f\r", others=True)


def word_spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes that the table marks."""
    padded = np.zeros(len(data) + 2, bool)
    padded[1:-1] = in_word[data]
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of the values."""
    n = len(values)
    powers, inverses = _powers_up_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(text: bytes, in_word: np.ndarray) -> np.ndarray:
    """One hash per word of the text, in order."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data, in_word)
    return span_hashes(BYTE_VALUES[data], starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; none when there are fewer."""
    starts = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, starts, starts + size)


class Lookup:
    """Positions of the values that are among some sorted keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.keys >> np.uint64(48)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in values, index of their key)."""
        if not len(self.keys):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.flatnonzero(self.maybe[values >> np.uint64(48)])
        key = np.minimum(np.searchsorted(self.keys, values[at]), len(self.keys) - 1)
        same = self.keys[key] == values[at]
        return at[same], key[same]


def byte_texts(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes."""
    return iter(column.cast(pa.binary()).to_pylist())


#: Translation table for ``bytes.translate`` that lower-cases A-Z only.
LOWER = bytes(range(256)).lower()
