"""Whole-batch text handling for the functions that run inside Spark tasks.

An Arrow column of texts is seen as one array of UTF-8 bytes, so words, hashes
and windows of all texts of a slice are found by a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; arrays of eight bytes a character stay small.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: True for the bytes of words that white space separates.
NOT_SPACE = ~_SPACE
#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_SYMBOLS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in the data buffer, one more than there are texts."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(texts.buffers()[1], kind)
    return raw[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def bytes_of(texts: pa.Array, end: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, each followed by ``end``, and their offsets. A null text is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if end:
        texts = pc.binary_join_element_wise(texts, "", end)
    at = offsets_of(texts)
    data = texts.buffers()[2] if len(texts) else None
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        at = offsets_of(column)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
            last = min(last, batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def word_spans(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes for which the table ``inside`` holds."""
    marks = np.zeros(len(data) + 2, np.int8)
    marks[1:-1] = inside[data]
    edges = np.flatnonzero(marks[1:] != marks[:-1])
    return edges[::2], edges[1::2]


def mix(x: np.ndarray) -> np.ndarray:
    """A finalizer that spreads every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Hashes:
    """Hashes of any stretch of a sequence in constant time, from prefix sums modulo 2**64."""

    def __init__(self, symbols: np.ndarray):
        self.up, self.down = _powers(1 << max(16, (len(symbols) + 1).bit_length()))
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.up[:len(symbols)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + length)

    def of_length(self, length: int) -> np.ndarray:
        """Hash of each stretch of ``length`` symbols, by its start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:length + n] - self.sums[:n]) * self.down[:n] + np.uint64(length))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _SYMBOLS[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return Hashes(byte_symbols(data)).of(starts, ends)


def per_text(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the stretches that begin at ``first`` (one more entry than stretches)."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def pack(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as binary values; they may overlap."""
    lengths = ends - starts
    at = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=at[1:])
    index = np.arange(at[-1]) + np.repeat(starts - at[:-1], lengths)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(data[index])]).cast(pa.binary())


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int = SLICE_BYTES // 2) -> Iterator[pa.Table]:
    """Tables of about ``size`` bytes from batches sorted by ``key``; no key's rows are split between two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.nbytes for b in held) < size:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if last:
            yield table.slice(0, last)
            held = table.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with one space after each, and their starts and ends in the new bytes."""
    keep = np.zeros(len(data) + 1, np.int8)
    keep[starts] = 1
    keep[np.minimum(ends + 1, len(data))] -= 1
    # Adjacent words are apart by at least one byte, so each keeps exactly one byte after it.
    mask = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    out = data[mask]
    new_ends = np.cumsum(ends - starts + 1) - 1
    out = out.copy()
    out[new_ends] = 32
    return out, new_ends - (ends - starts), new_ends
