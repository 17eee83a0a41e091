"""NumPy views of Arrow text columns: bytes, words and shingles of many texts at once.

Words are maximal runs of bytes other than space and the controls 9 to 13, with
A-Z lower-cased. Every hash is an unsigned 64-bit integer that depends only on
the hashed content, so it is the same in every task and every run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
"""Texts are handled in groups of about this many bytes, which bounds memory."""

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
EXACT = np.arange(256, dtype=np.uint8)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2^64."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 1024), _STEP | np.uint64(1), np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[:n]


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers live on from stage to stage. Without this, each keeps what its largest
    batch once took, beside the JVM in the same container.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text offsets of consecutive groups of texts, nulls as empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last
    release_memory()


def text_of(offsets: np.ndarray) -> np.ndarray:
    """For every byte, the number of the text that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def word_bounds(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every text plus an end mark.

    ``gap`` marks the byte values that separate words. No word spans two texts.
    """
    inside = ~gap[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    after[inner - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of every word, equal for words that differ only in the case of A-Z.

    ``letters`` maps the byte values before hashing; ``EXACT`` keeps them all apart.
    """
    out = np.empty(len(starts), np.uint64)
    total = np.cumsum(ends - starts)
    low = 0
    while low < len(starts):
        done = total[low - 1] if low else 0
        high = max(int(np.searchsorted(total, done + (SLICE_BYTES >> 1), side="right")), low + 1)
        size = (ends - starts)[low:high]
        first = np.cumsum(size) - size
        place = np.arange(int(size.sum())) - np.repeat(first, size)
        at = place + np.repeat(starts[low:high], size)
        values = BYTE_VALUES[letters[data[at]]] * powers(int(size.max()))[place]
        out[low:high] = np.add.reduceat(values, first)
        low = high
    return mix(out)


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and the first run of every text plus an end mark.

    A text of one to ``n - 1`` words gives one run, its whole sequence.
    """
    size = np.diff(first)
    factor = powers(n + 1)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        runs[: len(hashes) - k] += hashes[k:] * factor[k]
    keep = np.ones(len(hashes), bool)
    for k in range(1, n):
        keep[first[1:][size >= k] - k] = False
    short = np.flatnonzero((size > 0) & (size < n))
    for t in short:
        a, b = first[t], first[t + 1]
        keep[a] = True
        runs[a] = (hashes[a:b] * factor[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
    count = np.where(size >= n, size - n + 1, (size > 0).astype(size.dtype))
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(count)])
