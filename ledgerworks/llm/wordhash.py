"""Hashes of words and of word windows, for whole Arrow batches at once with numpy.

A word is a maximal run of bytes other than space, tab and the line breaks
``\\x0A``-``\\x0D``. Hashes are polynomials over 2**64 (Rabin-Karp), taken from
prefix sums, so that a window costs the same whatever its length; a final mix
spreads them over all 64 bits. Equal words and equal windows have equal hashes
in every task, and two different ones collide about once in 2**64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
#: Texts are hashed in runs of about this many bytes, which bounds the temporary arrays.
RUN_BYTES = 1 << 18



def byte_class(members: bytes) -> np.ndarray:
    """For every byte, whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


_SPACE = byte_class(b" \t\n\x0b\x0c\r")
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[starts])


def windows(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of k consecutive word hashes, by its first word."""
    first = np.arange(max(0, len(words) - k + 1))
    return _spans(words, first, first + k, WORD_BASE)


def sequence(words: np.ndarray) -> np.ndarray:
    """Hash of all the words as one window, in an array of one."""
    return windows(words, len(words))


@dataclass
class Run:
    """The words of consecutive texts: text ``i`` (``first + i`` in the batch) has words ``at[i]:at[i + 1]``."""

    first: int
    at: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def words(self, chosen: np.ndarray) -> pa.Array:
        """The words at the ascending places ``chosen``, A-Z folded."""
        if not len(chosen):
            return pa.array([], pa.string())
        # Words and what lies between them take turns.
        bounds = np.stack([self.starts[chosen], self.ends[chosen]], axis=1).ravel().astype(np.int64)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(_LOWER[self.data])]
        turns = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)
        return turns.take(pa.array(np.arange(0, len(bounds), 2))).cast(pa.string())


def word_runs(texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Iterator[Run]:
    """Words of all texts of an Arrow string array; null counts as empty. ``lower`` folds A-Z only.

    ``between`` is the class of the bytes that no word holds.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + RUN_BYTES, "right")) - 1)
        j = min(j, n)
        cuts = offsets[i : j + 1] - offsets[i]
        yield _run(i, whole[offsets[i] : offsets[j]], cuts, _LOWER if lower else _SAME, between)
        i = j


def _run(first: int, data: np.ndarray, cuts: np.ndarray, fold: np.ndarray, between: np.ndarray) -> Run:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = cuts[cuts < len(data)]
    begins[edges] = inside[1:-1][edges]
    last = cuts[cuts > 0] - 1
    stops[last] = inside[1:-1][last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    values = fold[data].astype(np.uint64) + np.uint64(1)
    return Run(first, np.searchsorted(starts, cuts), _spans(values, starts, ends, BYTE_BASE), starts, ends, data)
