"""Text columns as NumPy arrays inside Arrow batches.

The text operators hash words and word windows of whole documents.  Doing
that on the UTF-8 bytes of a slice of documents at once costs a few
nanoseconds per byte, and a slice bounds the memory a task needs however long
its partition is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer document is a slice of its own.
SLICE_BYTES = 1 << 21

PAD = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)

#: Words between white space: every byte but space and tab to carriage return.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = False

#: Words of lower-cased text made of digits, a to z and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES, rows: int = 1 << 31) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``size`` bytes of ``column`` and at most ``rows`` rows, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, min(begin + rows, int(np.searchsorted(ends, before + size, "right"))))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, padded at the end, and the offset of each row (null: empty); ``lower`` turns A-Z into a-z."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(PAD, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = data[bounds[0] : bounds[-1]].to_pybytes() if data is not None else b""
    return np.frombuffer((raw.lower() if lower else raw) + bytes(PAD), np.uint8), bounds - bounds[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each row (with the total at the end)."""
    mask = inside[data[: len(data) - PAD]]
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    left, right = np.zeros(len(mask), bool), np.zeros(len(mask), bool)
    left[1:], right[:-1] = mask[:-1], mask[1:]
    left[offsets[:-1][offsets[:-1] < len(mask)]] = False
    right[offsets[1:] - 1] = False
    starts = np.flatnonzero(mask & ~left)
    return starts, np.flatnonzero(mask & ~right) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, in place."""
    values ^= values >> np.uint64(30)
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    eights = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    length = ends - starts
    hashes = mix((eights[starts] & _LOW_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64) * _ODD)
    at, rest = 8, np.flatnonzero(length > 8)
    while len(rest):
        piece = eights[starts[rest] + at] & _LOW_BYTES[np.minimum(length[rest] - at, 8)]
        hashes[rest] = mix(hashes[rest] * _ODD + piece)
        at += 8
        rest = rest[length[rest] > at]
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, made by joining windows of half that width."""
    size = 1
    while size < width:
        step = min(size, width - size)
        if len(hashes) <= step:
            return hashes[:0]
        hashes = mix(hashes[:-step] * _ODD + hashes[step:])
        size += step
    return hashes


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def within_rows(first: np.ndarray, width: int) -> np.ndarray:
    """The words at which a window of ``width`` words starts that ends in the same row."""
    return np.flatnonzero(np.repeat(first[1:], np.diff(first)) - np.arange(first[-1]) >= width)


def as_binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())
