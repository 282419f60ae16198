"""Removal of byte strings that occur more than once in a corpus.

Suffixes are sorted by the difference-cover method: the suffixes that start at
two of every three positions are named by their sorted triples, ordered by
recursion on the names, and then the rest is merged in.  Neighbours in the
order with an equal prefix are repeats.  Spark deals the text to the sorting
tasks so that equal strings always meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from epicurate.llm import repeats
from epicurate.llm import texts as T

#: Bytes whose hash decides the task that compares a string.
SEED_BYTES = 40


def _names(*columns: np.ndarray) -> np.ndarray:
    """Numbers from 1 in the order of the tuples that the columns hold; equal tuples share one."""
    out = columns[0].astype(np.int64)
    for column in columns[1:]:
        width = int(column.max()) + 1
        if int(out.max()) > (2**62) // width:
            out = np.unique(out, return_inverse=True)[1]
        out = out * width + column
    return np.unique(out, return_inverse=True)[1] + 1


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (integers over 0) in ascending order."""
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    t = np.concatenate([symbols, [0, 0, 0]]).astype(np.int64)
    ones, twos = np.arange(1, n, 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names = _names(t[sample], t[sample + 1], t[sample + 2])
    if names.max() < len(sample):
        # The zero ends the first half, so no name reads on into the second.
        order = suffix_order(np.concatenate([names[:len(ones)] + 1, [1], names[len(ones):] + 1]))
        order = order[order != len(ones)]
        sample = sample[order - (order > len(ones))]
    else:
        sample = sample[np.argsort(names)]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    rest = np.arange(0, n, 3)
    width = n + 1
    key = t[rest] * width + rank[rest + 1]
    order = np.argsort(key)
    rest, key = rest[order], key[order]
    sampled_ones, sampled_twos = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = np.searchsorted(t[sampled_ones] * width + rank[sampled_ones + 1], key)
    pairs = t[:-1] * (int(t.max()) + 1) + t[1:]
    if int(pairs.max()) > (2**62) // width:
        pairs = np.unique(pairs, return_inverse=True)[1]
    before += np.searchsorted(pairs[sampled_twos] * width + rank[sampled_twos + 2], pairs[rest] * width + rank[rest + 2])
    merged = np.full(n, -1, np.int64)
    merged[before + np.arange(len(rest))] = rest
    merged[merged < 0] = sample
    return merged


def _equal_prefixes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each of ``a`` equal those from the same place of ``b``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    step = min(8, length)
    eights = np.zeros(len(data), np.uint64)
    for k in range(step):
        eights |= padded[k:k + len(data)].astype(np.uint64) << np.uint64(8 * k)
    alive = np.arange(len(a))
    for k in [*range(0, length - step, step), length - step]:
        alive = alive[eights[a[alive] + k] == eights[b[alive] + k]]
    out = np.zeros(len(a), bool)
    out[alive] = True
    return out


def _compare_suffixes(length: int):
    def compare(table: pa.Table) -> pa.RecordBatch:
        """The strings of ``length`` bytes in the pieces that start at two places or more."""
        n = table.column("n").to_numpy().astype(np.int64)
        pieces = table.column("piece").combine_chunks()
        data, at = T.bytes_of(pieces)
        piece = np.repeat(np.arange(len(n)), n)
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        whole = np.zeros(len(data), bool)  # starts with enough bytes left in their piece
        whole[at[piece] + inner] = True
        order = suffix_order(data.astype(np.int64) + 1)
        order = order[whole[order]]
        same = _equal_prefixes(data, order[:-1], order[1:], length)
        repeated = np.zeros(len(data), bool)
        repeated[order[:-1][same]] = True
        repeated[order[1:][same]] = True
        flags = repeated[at[piece] + inner]
        new = np.diff(piece, prepend=-1) != 0
        before = np.append(False, flags[:-1])
        start = np.flatnonzero(flags & (new | ~before))
        last = np.flatnonzero(flags & np.append(new[1:] | ~flags[1:], True))
        take = pa.array(piece[start])
        return pa.RecordBatch.from_arrays(
            [*(table.column(name).combine_chunks().take(take) for name in ("key", "content")), pa.array(inner[start].astype(np.int32)),
             pa.array((inner[last] + 1).astype(np.int32)), table.column("first_doc").combine_chunks().take(take)],
            ["key", "content", "low", "high", "first_doc"])
    return compare


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        data, at = T.bytes_of(batch.column(1))
        gone = repeats.covered(len(data), at, batch.column(2))
        kept = np.concatenate([[0], np.cumsum(~gone)])[at]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = at[:-1][np.diff(at) > 0]
        begins[edges] = gone[edges]
        left = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(at)), pa.array(np.diff(at) - np.diff(kept)), pa.array(T.per_text(at, begins)), left.cast(pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_strings(docs: DataFrame, length: int = 200, seed: int = SEED_BYTES) -> DataFrame:
    """Spans, as ``repeats.with_spans`` takes them, of texts with strings of ``length`` bytes that also start anywhere else in the corpus.

    Spans are byte ranges (``low`` included, ``high`` not) and may overlap.
    """
    return repeats.repeated_spans(docs.select("doc_id", "text"), "byte", length, seed, False, _compare_suffixes(length))


def remove_repeated_strings(docs: DataFrame, length: int = 200, seed: int = SEED_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are UTF-8 bytes.  A byte goes if it lies in a string of ``length``
    bytes that also starts anywhere else, in the same text or another; matches
    never cross texts and are judged on the input.  ``n_spans`` counts the
    maximal removed runs and ``kept`` is what remains, as bytes.

    A null text is empty.  Texts shorter than ``length`` stay whole, and so do
    rows without an id, which are compared with nothing.  Rows that share an id
    are texts of their own, equal or not; they lose what they share.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    return repeats.with_spans(docs, repeated_strings(docs, length, seed)).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def strings_removed(docs: DataFrame) -> DataFrame:
    """How much of every document is strings of 200 bytes that occur elsewhere too, and a digest of the rest."""
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _shorten(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        column, spans = batch.column(batch.schema.get_field_index("text")), batch.column(batch.num_columns - 1)
        data, at = T.bytes_of(column)
        gone = repeats.covered(len(data), at, spans)
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        if len(characters):
            whole = np.logical_and.reduceat(gone, characters)
            gone = np.repeat(whole, np.diff(characters, append=len(data)))
        kept = np.concatenate([[0], np.cumsum(~gone)])[at]
        texts = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])]).cast(pa.string())
        cut = pc.greater(pc.list_value_length(spans), 0)
        new = {"text": pc.if_else(cut, texts, column.cast(pa.string()))}
        if "n_chars" in schema.names:
            old = batch.column(batch.schema.get_field_index("n_chars"))
            new["n_chars"] = pc.if_else(cut, pc.utf8_length(texts).cast(old.type), old)
        yield pa.RecordBatch.from_arrays([new.get(name, batch.column(k)) for k, name in enumerate(schema.names)], names=schema.names)


def shorten(docs: DataFrame, length: int = 200, seed: int = SEED_BYTES) -> DataFrame:
    """``docs`` with the same columns and rows, and without the repeated strings in ``text``.

    A character goes if all its bytes do.  ``n_chars``, where it is a column,
    follows the new text.  Texts without repeated strings stay as they are,
    null ones and rows without an id too.
    """
    extra = next(name for name in (f"spans_{k}" for k in range(len(docs.columns) + 1)) if name not in docs.columns)
    schema = to_arrow_schema(docs.schema)
    return repeats.with_spans(docs, repeated_strings(docs, length, seed), extra).mapInArrow(lambda batches: _shorten(batches, schema), docs.schema)
