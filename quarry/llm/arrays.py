"""Words, windows and their hashes for many texts at once, in NumPy.

Arrow hands a worker thousands of texts in one buffer; these helpers work on
slices of that buffer of about a megabyte, so memory stays bounded and no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_BYTE = BYTE.copy()
LOWER_BYTE[65:91] = BYTE[97:123]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2 ** 64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            values = np.full(1 << (n - 1).bit_length(), base & _MASK, np.uint64)
            values[0] = 1
            _powers[i] = np.cumprod(values, dtype=np.uint64)
    return _powers[0], _powers[1]


class Sums:
    """Hashes of any span of a sequence from one running sum."""

    def __init__(self, values: np.ndarray) -> None:
        power, self.inverse = _power(len(values) + 1)
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self.total[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of every ``size`` consecutive values."""
        n = max(len(self.total) - size, 0)
        return mix((self.total[size : size + n] - self.total[:n]) * self.inverse[:n] + np.uint64(size))


def text_slices(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows with about ``size`` bytes,
    of single rows for 0; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = row + 1
        if size:
            end = max(end, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first): byte span of every word, and where each text's words begin."""
    solid = ~SPACE[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:] = ~np.append(solid, False)[: len(data)]
    fresh[offsets] = True
    start = np.flatnonzero(solid & fresh[:-1])
    last = np.ones(len(data), bool)
    last[:-1] = ~solid[1:]
    last[offsets[offsets > 0] - 1] = True
    end = np.flatnonzero(solid & last) + 1
    return start, end, np.searchsorted(start, offsets)


def list_array(flat: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Arrow lists of ``counts`` consecutive values of ``flat``."""
    places = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=places[1:])
    return pa.ListArray.from_arrays(pa.array(places), pa.array(flat))
