"""Similarity sketches of sets that fill every coordinate.

Each element of a set is thrown into one of the sketch's bins per round, and a
bin keeps the smallest value that falls into it; a later round's values are
larger than any earlier round's.  Rounds go on until no bin is empty, and after
as many rounds as bins every element visits the bins one by one, so the sketch
is full after at most twice that many rounds.  Two sets agree in a coordinate
with a probability equal to their Jaccard similarity, and the share of agreeing
coordinates is concentrated around it, also for sets smaller than the sketch.
"""

from __future__ import annotations

import numpy as np

from headline_engine.llm.words import mix

EMPTY = np.uint64(2**64 - 1)
_VALUE_BITS = np.uint64(52)


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` values per set; a set without elements has only ``EMPTY``."""
    out = np.full(len(sets) * bins, EMPTY, np.uint64)
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return out.reshape(-1, bins)
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * bins):
        drawn = mix(items, turn + 11)
        value = (np.uint64(turn) << _VALUE_BITS) | (drawn >> np.uint64(12))
        if turn < bins:
            place = (mix(drawn, 5) % np.uint64(bins)).astype(np.int64)
        else:
            place = np.full(len(items), turn - bins)
        np.minimum.at(out, owner * bins + place, value)
        open_rows = (out.reshape(-1, bins) == EMPTY).any(axis=1)
        going = open_rows[owner]
        if not going.any():
            break
        if not going.all():
            items, owner = items[going], owner[going]
    return out.reshape(-1, bins)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` consecutive coordinates; sets share a key when they agree in the band."""
    count, bins = sketches.shape
    keys = np.zeros((count, bins // rows), np.uint64)
    for k in range(rows):
        keys += mix(sketches[:, k : bins // rows * rows : rows], k + 1)
    return mix(keys + np.arange(bins // rows, dtype=np.uint64)).view(np.int64)
