"""Removal of passages of words that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurate.llm import repeats
from epicurate.llm import texts as T

#: Words whose hash decides the bucket of a window; windows of 50 words sharing them travel together.
SEED_WORDS = 12


def _window_names(words: np.ndarray, window: int) -> np.ndarray:
    """Equal numbers for equal stretches of ``window`` words, exactly, by sorting pairs of names of half the length."""
    names, span = words.astype(np.int64), 1
    while span < window:
        step = min(span, window - span)
        pairs = names[:-step] * (names.max() + 1) + names[step:]
        names = np.unique(pairs, return_inverse=True)[1]
        span += step
    return names


def _count_windows(window: int):
    def compare(table: pa.Table) -> pa.RecordBatch:
        """The smallest document id of every window of the pieces, as stretches with the same id."""
        n = table.column("n").to_numpy().astype(np.int64)
        data, starts, ends, first = repeats.words_of(table.column("piece").combine_chunks().cast(pa.string()))
        data, starts, ends = T.joined_words(data, starts, ends)
        at = np.concatenate([starts, [len(data)]])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(data)])
        names = _window_names(words.dictionary_encode().indices.to_numpy(), window)
        piece = np.repeat(np.arange(len(n)), n)
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        names = names[first[piece] + inner]
        own = table.column("first_doc").to_numpy()[piece]
        order = np.argsort(names, kind="stable")
        begin = np.flatnonzero(np.diff(names[order], prepend=-1))
        smallest = np.empty(len(names), np.int64)
        smallest[order] = np.repeat(np.minimum.reduceat(own[order], begin), np.diff(begin, append=len(order)))
        edge = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(smallest, prepend=smallest[0]) != 0))
        last = np.append(edge[1:], len(piece)) - 1
        earlier = smallest[edge] < own[edge]
        edge, last = edge[earlier], last[earlier]
        take = pa.array(piece[edge])
        return pa.RecordBatch.from_arrays(
            [table.column("key").combine_chunks().take(take), table.column("content").combine_chunks().take(take),
             pa.array(inner[edge].astype(np.int32)), pa.array((inner[last] + 1).astype(np.int32)), pa.array(smallest[edge])],
            ["key", "content", "low", "high", "first_doc"])
    return compare


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        data, starts, ends, first = repeats.words_of(batch.column(1))
        gone = repeats.covered(len(starts), first, batch.column(2))
        data, starts, ends = T.joined_words(data, starts[~gone], ends[~gone])
        kept = np.concatenate([[0], np.cumsum(~gone)])[first]
        at = np.append(starts, len(data))[kept]
        texts = [data[low:max(low, high - 1)].tobytes() for low, high in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(kept)), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 50, seed: int = SEED_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs without ASCII white space.  A word goes if it lies in
    ``window`` consecutive words that also start, in the same order, in a
    document with a smaller id; the first holder keeps its passage.  All
    windows are judged on the input.

    A null or blank text has no words.  Texts shorter than the window stay
    whole, and so do rows without an id, which are compared with nothing.  Rows that share an id are one document, whether their texts are equal or not, so they take nothing
    from each other.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    spans = repeats.repeated_spans(docs, "word", window, seed, True, _count_windows(window))
    return repeats.with_spans(docs, spans).mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def passages_removed(docs: DataFrame) -> DataFrame:
    """How much of every document is a passage of 50 words that an earlier document holds, and a digest of the rest."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
