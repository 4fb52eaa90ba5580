"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a longest run of bytes other than ASCII white space, with A-Z
lower-cased.  A batch of texts is hashed by a few numpy passes over its bytes, so
the cost does not depend on a Python loop over words, and a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20

_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_STEP = 0x9E3779B97F4A7C15 | 5


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[_IS_SPACE] = 0
    return codes


_CODES = _byte_codes()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for every byte position."""
    if len(_powers["up"]) < size:
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * np.uint64(0x9FB21C651E98DF25) + right)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES, rows: int = 1 << 31) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of at most ``rows`` texts and ``limit`` bytes (or one longer text), with their first row."""
    if not len(texts):
        return
    ends = np.cumsum(byte_lengths(texts))
    first, done = 0, 0
    while first < len(texts):
        last = min(first + rows, max(first + 1, int(np.searchsorted(ends, done + limit, "right"))))
        yield first, texts.slice(first, last - first)
        first, done = last, int(ends[last - 1])


def _offsets(texts: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    return np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text (null: 0)."""
    return np.diff(_offsets(texts)) if len(texts) else np.zeros(0, np.int64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds: text i has words ``bounds[i]:bounds[i + 1]``."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    offsets = _offsets(texts)
    offsets, base = offsets - offsets[0], int(offsets[0])
    size = int(offsets[-1])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[base : base + size]
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < size]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    up, down = _power_tables(max(size, CHUNK_BYTES))
    sums = np.add.reduceat(_CODES[data] * up[:size], starts)
    return mix(sums * down[starts]), bounds


def row_of_word(bounds: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the words' values for each text (0 for a text without words)."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]
