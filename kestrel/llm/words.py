"""Array-wise word hashing of text columns, shared by the operators that compare word sequences.

Words are cut from the UTF-8 bytes of an Arrow column without creating a Python object per word. Each word
gets a 64-bit hash; sequences of words get one by combining those of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once, which bounds the memory of a task; one longer text is handled by itself.
SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table over byte values, true inside the given closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Space and the ASCII controls tab to carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Words of some texts: byte ranges, hashes, and the first word of each text (with a last entry for the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of a string or binary column, without copying; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset:column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64) - first


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches so that each holds about ``limit`` bytes of text; yields (batch, bytes, offsets)."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
            row = end


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64, for ``size`` positions at least."""
    if len(_powers[0]) < size:
        size = max(size, SLICE_BYTES + (1 << 16))
        for i, base in enumerate((_FACTOR, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
    codes = _BYTE_CODES
    if fold_case:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def cut_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold_case: bool = False) -> Words:
    """Maximal runs of bytes outside ``separators``; none crosses from one text into the next.

    ``fold_case`` gives words that differ only in the case of A to Z the same hash.
    """
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    first[filled] = inside[filled]
    stops = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    last[stops] = inside[stops]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, span_hashes(data, starts, ends, fold_case), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive entries; entry i covers i to i + width - 1."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    factor, part, done, result = _FACTOR, hashes, 0, None
    length = 1
    while True:  # binary composition: part covers `length` entries, result covers `done`
        if width & length:
            if result is None:
                result = part
            else:
                count = len(hashes) - done - length + 1
                result = result[:count] * np.uint64(pow(factor, length, 1 << 64)) + part[done:done + count]
            done += length
        if done == width:
            return mix(result[:len(hashes) - width + 1])
        count = len(part) - length
        part = part[:count] * np.uint64(pow(factor, length, 1 << 64)) + part[length:length + count]
        length *= 2


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. Sorting is many times faster than NumPy's ``unique`` on mostly different ones."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def repeat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, one range after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
