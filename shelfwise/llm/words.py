"""Hashes of whole columns of words at once, without a Python object per word.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D), or other
than all ASCII signs (``SIGNS``), with A-Z lower-cased. Its hash is a polynomial over the bytes, taken from running sums, so
a batch of texts costs a few numpy passes whatever its number of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
SIGNS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)
_BYTE[65:91] = _BYTE[97:123]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < length + 1:
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(length, b, np.uint64))])
                        for b in (_BASE, _INVERSE))
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _cut(data: np.ndarray, offsets: np.ndarray, at: int, between: np.ndarray) -> int:
    """End of the slice starting at ``at``: a row's end or white space, so no word is cut."""
    stop = at + SLICE
    if stop >= offsets[-1]:
        return int(offsets[-1])
    row = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
    spaces = np.flatnonzero(between[data[max(at, row):stop]])
    if len(spaces):
        return max(at, row) + int(spaces[-1]) + 1
    if row > at:
        return row
    row_end = int(offsets[np.searchsorted(offsets, stop, "right")])
    spaces = np.flatnonzero(between[data[stop:row_end]])
    return stop + int(spaces[0]) + 1 if len(spaces) else row_end


def word_hashes(column: pa.Array, stem: int = 0,
                between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Hashes of all words in order, the offsets of each row's words, and with
    ``stem`` also the hashes of the words' first ``stem`` bytes."""
    data, offsets = text_bytes(column)
    hashes, stems, places = [], [], []
    at = int(offsets[0])
    while at < offsets[-1]:
        end = _cut(data, offsets, at, between)
        part = data[at:end]
        inside = ~between[part]
        breaks = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[breaks] = inside[breaks]
        last[breaks - 1] = inside[breaks - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * power[:len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        if stem:
            stems.append(mix((sums[np.minimum(starts + stem, ends)] - sums[starts]) * inverse[starts]))
        places.append(starts + at)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return (join(hashes, np.uint64), np.searchsorted(join(places, np.int64), offsets),
            join(stems, np.uint64) if stem else None)
