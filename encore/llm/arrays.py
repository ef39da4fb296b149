"""Text columns as byte arrays: slicing Arrow batches and hashing words without Python loops.

All functions work on the UTF-8 bytes of a column, so a task's memory follows
the slice it is working on and not the batch that Spark sends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Odd multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts together stay near `limit` bytes (one row at least).

    After the last one, memory that is free again goes back to the system: Spark keeps its Python
    workers for later tasks, and each would hold on to the most that it ever used.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def release_memory() -> None:
    """Give free memory back to the system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and len + 1 row offsets; a null counts as empty."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_binary()), b"")])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    powers, inverses = np.full(size, BASE, np.uint64), np.full(size, INVERSE, np.uint64)
    powers[0] = inverses[0] = 1
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    return np.cumprod(powers), np.cumprod(inverses), values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Hasher:
    """64-bit hashes of any stretches of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        size = max(SLICE_BYTES * 2, 1 << int(len(data) + 1).bit_length())
        # Only tables of the usual size are kept: those of a very long text take 16 bytes for each of its bytes.
        powers, self._inverses, values = (_tables if size == SLICE_BYTES * 2 else _tables.__wrapped__)(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all stretches of `width` bytes, by start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverses[:n])


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word. `table` maps bytes to bytes, and to 0 where words end.

    Returns the hashes in text order and len(offsets) offsets into them by row.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    mapped = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = mapped != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Hasher(mapped)(starts, ends), np.searchsorted(starts, offsets)


def byte_table(separators: bytes) -> np.ndarray:
    """A table for `words`: A-Z in lower case, the separators and NUL to their own kinds."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 0xFF  # never part of UTF-8, so NUL keeps a value of its own
    table[list(separators)] = 0
    return table


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Gather consecutive rows of equal key from a sorted stream of batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[-1].column(batch.schema.get_field_index(key))[-1].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
