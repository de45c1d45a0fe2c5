"""Vectorised hashing of the UTF-8 bytes of many texts at once.

The helpers work on the data buffer of an Arrow string column, so a batch of texts is
hashed with a few numpy passes instead of a Python loop over its characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xFF51AFD7ED558CCD)


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** -i and BASE ** i modulo 2 ** 64 for i below ``n``."""
    down = np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up = np.full(n, BASE, np.uint64)
    down[0] = up[0] = 1
    return np.cumprod(down, dtype=np.uint64), np.cumprod(up, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hash`` gets the hash of any stretch of ``values``."""
    down, _ = _powers(_rounded(len(values)))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * down[: len(values)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the stretches from ``start`` to ``end``, equal for equal content anywhere."""
    _, up = _powers(_rounded(len(sums) - 1))
    return mixed((sums[end] - sums[start]) * up[: len(sums)][start])


def _rounded(n: int) -> int:
    return 1 << max(16, int(n).bit_length())


def slices(offsets: np.ndarray, size: int, overlap: int = 0) -> Iterator[tuple[int, int, int, int]]:
    """Cut a batch into pieces ``(first text, last text, first byte, last byte)``.

    A piece holds several whole texts of together about ``size`` bytes, or one stretch of
    a longer text; stretches of one text overlap by ``overlap`` bytes.
    """
    row, rows = 0, len(offsets) - 1
    while row < rows:
        last = max(int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1, row)
        if last > row:
            yield row, last, int(offsets[row]), int(offsets[last])
            row = last
            continue
        begin, end = int(offsets[row]), int(offsets[row + 1])
        while begin < end:
            yield row, row + 1, begin, min(end, begin + size)
            if begin + size >= end:
                break
            begin += size - overlap
        row += 1
