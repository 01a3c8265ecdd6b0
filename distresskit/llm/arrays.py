"""Word and shingle hashing over Arrow text columns with NumPy.

Texts are hashed from their UTF-8 bytes in blocks of a few megabytes, so the
cost per word is a few array operations and memory stays flat however long a
column is. Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP = np.uint64(0xD1342543DE82EF97)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into blocks of whole texts: (first row, offsets, bytes).

    A null text counts as empty. A text longer than the block size forms a
    block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1)
        end = min(end, n)
        yield start, offsets[start : end + 1] - offsets[start], data[offsets[start] : offsets[end]]
        start = end


@lru_cache(maxsize=2)
def _byte_tables(fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A random code for each byte, A-Z as a-z if asked; which bytes separate words (space, 0x09 to 0x0D)."""
    lower = np.arange(256)
    lower[65:91] += 32 * fold_case
    codes = mix((lower.astype(np.uint64) + np.uint64(1)) * _ODD)
    separates = np.zeros(256, bool)
    separates[[0x20, *range(0x09, 0x0E)]] = True
    return codes, separates


class _Powers:
    """Powers of an odd number modulo 2^64 and their inverses, grown when needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, factor in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0x5851F42D4C957F2D)
_WORD_POWERS = _Powers(0x2545F4914F6CDD1D)


def byte_run_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hash of each run of bytes ``data[first:last]``, the same wherever the run stands."""
    codes, _ = _byte_tables(fold_case)
    up, down = _BYTE_POWERS.get(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=total[1:])
    return mix((total[last] - total[first]) * down[first])


def words(offsets: np.ndarray, data: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block: their hashes, first and end byte, and the number of words before each text.

    A word hashes alike in upper and lower case, unless ``fold_case`` is false.
    """
    _, separates = _byte_tables()
    if not len(data):
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    inside = ~separates[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[cuts] = inside[cuts]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    inner = cuts[cuts > 0]
    ends[inner] = inside[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    return byte_run_hashes(data, first, last, fold_case), first, last, np.searchsorted(first, offsets)


def run_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of each run ``hashes[first:last]``, the same wherever the run stands."""
    up, down = _WORD_POWERS.get(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64) * _STEP)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words is one shingle of all its words; one without words
    has an empty set.
    """
    for row, offsets, data in text_blocks(column):
        hashes, _, _, before = words(offsets, data)
        starts = np.arange(max(0, len(hashes) - width + 1))
        shingles = run_hashes(hashes, starts, starts + width)
        for i, (a, b) in enumerate(zip(before[:-1].tolist(), before[1:].tolist())):
            if b - a >= width:
                yield row + i, np.unique(shingles[a : b - width + 1])
            elif b > a:
                yield row + i, run_hashes(hashes[a:b], np.array([0]), np.array([b - a]))
            else:
                yield row + i, hashes[:0]
