"""Hashing the words and word shingles of Arrow text columns with numpy.

A word is a run of characters other than space and the control characters tab
to carriage return; A-Z count as a-z.  Every word becomes a 64-bit hash, and
every run of five words (a shingle) a 64-bit hash of its word hashes, so whole
batches are handled by array operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
# Text handled at once: a bound on memory, not on a text (a longer text is a piece of its own).
PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True
# Everything in ASCII but letters and digits.
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every input bit."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``size`` bytes of the column's text, or one row."""
    for batch in batches:
        text = batch.column(column)
        ends = _offsets(text)[1:].astype(np.int64)
        start = 0
        while start < batch.num_rows:
            begun = int(ends[start - 1] if start else _offsets(text)[0])
            stop = max(start + 1, int(np.searchsorted(ends, begun + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _offsets(text: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(text.type) or pa.types.is_large_binary(text.type) else np.int32
    return np.frombuffer(text.buffers()[1], width)[text.offset : text.offset + len(text) + 1]


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, and where each row starts and ends in them (nulls are empty)."""
    if text.null_count:
        text = text.fill_null("")
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = _offsets(text).astype(np.int64)
    data = text.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(text: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each row's first word (one more at the end).

    ``plain`` words are runs of letters and digits in lower case, whatever marks stand between or on them.
    """
    raw, bounds = text_bytes(pc.utf8_lower(text) if plain else text)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(text) + 1, np.int64)
    inside = ~(_MARKS if plain else _GAP)[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[1:-1][bounds[1:-1] < len(raw)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(1 << max(21, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * up[: len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingle_sets(text: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each row's distinct shingle hashes in ascending order.

    A row with fewer words than ``size`` has its whole word sequence as its only
    shingle; a row without words has none.
    """
    words, rows = word_hashes(text)
    return sets_of(words, rows, size)


def sets_of(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """``shingle_sets`` from the words and row starts that ``word_hashes`` gives."""
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += mix(words[k : k + len(runs)], k + 1)
    runs = mix(runs)
    found = []
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if end - start >= size:
            own = np.sort(runs[start : end - size + 1])
            found.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif end > start:
            whole = sum((mix(words[start + k : start + k + 1], k + 1) for k in range(end - start)), np.zeros(1, np.uint64))
            found.append(mix(whole, end - start))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
