"""Repeated windows across a corpus, found without comparing every window.

A window is a fixed number of consecutive symbols (words or bytes) of one
text.  Consecutive windows whose smallest seed hash is the same seed travel as
one *run*, keyed by that seed.  Equal windows have equal seeds, so:

1. runs whose seed occurs in no other run hold no repeated window and are
   dropped after one count;
2. runs with the same content form a class, which is settled once for all its
   members however many copies there are;
3. only classes that share a seed with a different class are compared window
   by window, from one member's text each;
4. a seed with very many classes, such as one in a notice that half of the
   corpus carries, is settled by counting its windows over all tasks.

The comparison in step 3 is the caller's; it sees complete seed groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicurate.config import new_work_dir
from epicurate.llm import texts as T

_RUN = "doc_id long, row long, start int, n int, key long, content long"
_PIECE = "key long, content long, copies long, first_doc long, n int, piece binary"
VERDICT = "key long, content long, low int, high int, first_doc long"
_WINDOW = "key long, content long, first_doc long, low int, name long"

#: Classes of one seed that a task compares at once.
GROUP_CLASSES = 4096
#: Bits of a seed's hash that its position replaces; the same for all texts, so equal windows choose alike.
_POSITION_BITS = np.uint64(32)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a table into the shared work folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, by doubling."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def window_runs(symbols: np.ndarray, first: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Text number, start, window count, seed hash and content hash of each run.

    ``first`` holds where each text begins in ``symbols``, and the end.  Equal
    seeds in one window are told apart by position (the leftmost counts), so
    two equal windows always lie in different runs.
    """
    if len(symbols) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = T.Hashes(symbols)
    seeds = hashes.of_length(seed)
    low = sliding_min((seeds >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(seeds), dtype=np.uint64), window - seed + 1)
    low &= (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    marks = np.zeros(len(low) + 2, np.int64)
    long_enough = first[1:] - first[:-1] >= window
    marks[first[:-1][long_enough] + 1] += 1
    marks[first[1:][long_enough] - window + 2] -= 1
    inside = np.cumsum(marks) > 0
    inside[-1] = False
    valid = inside[1:-1]
    new = np.ones(len(low) + 1, bool)
    new[1:-1] = low[1:] != low[:-1]
    start = np.flatnonzero(valid & (new[:-1] | ~inside[:-2]))
    last = np.flatnonzero(valid & (new[1:] | ~inside[2:]))
    text = np.searchsorted(first, start, "right") - 1
    content = hashes.of(start, last + window)
    return text, start - first[text], last - start + 1, seeds[low[start]].view(np.int64), content.view(np.int64)


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word starts, word ends, and the number of the first word of each text (and the end)."""
    data, at = T.bytes_of(column, "\n")
    starts, ends = T.word_spans(data, T.NOT_SPACE)
    return data, starts, ends, np.searchsorted(starts, at)


def _symbols(column: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    if unit == "byte":
        data, at = T.bytes_of(column)
        return T.byte_symbols(data), at
    data, starts, ends, first = words_of(column)
    return T.word_hashes(data, starts, ends), first


def _runs(batches: Iterator[pa.RecordBatch], unit: str, window: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        symbols, first = _symbols(batch.column(1), unit)
        text, start, n, key, content = window_runs(symbols, first, window, seed)
        ids, rows = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[text]), pa.array(rows[text]), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(key), pa.array(content)],
            ["doc_id", "row", "start", "n", "key", "content"])


def _listed(listed: pa.ListArray) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs listed with each text, with text number, start and window count."""
    run = listed.flatten()
    start, n = (run.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("start", "n"))
    return run, np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy())), start, n


def _pieces(batches: Iterator[pa.RecordBatch], unit: str, window: int) -> Iterator[pa.RecordBatch]:
    """The content of the runs listed with each text."""
    for batch in T.slices(batches):
        run, text, start, n = _listed(batch.column(2))
        if unit == "byte":
            data, at = T.bytes_of(batch.column(1))
            low = at[text] + start
            high = low + n - 1 + window
        else:
            data, starts, ends, first = words_of(batch.column(1))
            data, starts, ends = T.joined_words(data, starts, ends)
            low, high = starts[first[text] + start], ends[first[text] + start + n - 2 + window]
        yield pa.RecordBatch.from_arrays(
            [*(run.field(name) for name in ("key", "content", "copies", "first_doc", "n")), T.pack(data, low, high)],
            ["key", "content", "copies", "first_doc", "n", "piece"])


def _windows(batches: Iterator[pa.RecordBatch], unit: str, window: int) -> Iterator[pa.RecordBatch]:
    """Every window of the runs listed with each text, named by its hash."""
    for batch in T.slices(batches):
        run, text, start, n = _listed(batch.column(2))
        symbols, first = _symbols(batch.column(1), unit)
        low = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        names = T.Hashes(symbols).of_length(window)[np.repeat(first[text] + start, n) + low]
        own = run.take(pa.array(np.repeat(np.arange(len(n)), n)))
        yield pa.RecordBatch.from_arrays(
            [*(own.field(name) for name in ("key", "content", "first_doc")), pa.array(low.astype(np.int32)), pa.array(names.view(np.int64))],
            ["key", "content", "first_doc", "low", "name"])


def _count_windows(windows: DataFrame, across: bool) -> DataFrame:
    """Rows of ``VERDICT`` from one row a window; equal windows are added up in every task before they meet."""
    totals = windows.groupBy("key", "name").agg(F.count("*").alias("times"), F.min("first_doc").alias("smallest"))
    found = windows.join(store(totals.where("times > 1").drop("times"), "repeated-windows"), ["key", "name"])
    if across:
        found = found.where("smallest < first_doc").withColumn("first_doc", F.col("smallest"))
    stretch = ["key", "content", "first_doc"]
    before = F.row_number().over(Window.partitionBy(stretch).orderBy("low"))
    return found.select(*stretch, "low", (F.col("low") - before).alias("shift")).groupBy(*stretch, "shift").agg(
        F.min("low").alias("low"), (F.max("low") + 1).alias("high")).drop("shift")


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id, text, row``; ``row`` tells texts apart that share an id."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def _by_text(classes: DataFrame) -> DataFrame:
    """One holder of every class, with the runs that stand for the classes."""
    return classes.groupBy("row").agg(
        F.collect_list(F.struct("key", "content", "copies", "first_doc", "start", "n")).alias("runs"))


def repeated_spans(docs: DataFrame, unit: str, window: int, seed: int, across: bool,
                   compare: Callable[[pa.Table], pa.RecordBatch]) -> DataFrame:
    """``row, spans``: the stretches of windows of each text that are repeats; ``row`` is the text's number in ``_numbered``.

    ``docs`` has exactly ``doc_id`` and ``text``.  With ``across``, a window is a
    repeat if it also starts in a text with a smaller id; otherwise, if it
    also starts anywhere else.  ``compare`` gets pieces of whole seed groups
    and returns rows of ``VERDICT``: stretches of windows of a class, with the
    smallest id of a text that holds them (any id below all others will do
    where ``across`` is off).  Texts without an id are left out.
    """
    docs = _numbered(docs.where("doc_id IS NOT NULL"))
    runs = docs.mapInArrow(lambda batches: _runs(batches, unit, window, seed), _RUN)
    repeated = F.min("doc_id") < F.max("doc_id") if across else F.count("*") > 1
    # Stored, so that the join below can split a seed that very many runs share.
    shared = store(runs.groupBy("key").agg(repeated.alias("repeated")).where("repeated").drop("repeated"), "shared-seeds")
    runs = store(runs.join(shared, "key", "left_semi"), "shared-runs")
    classes = store(runs.groupBy("key", "content").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"),
        F.min("row").alias("row"), F.min_by("start", "row").alias("start"), F.min("n").alias("n")), "run-classes")
    seeds = classes.groupBy("key").agg(F.count("*").alias("classes")).where("classes > 1")
    crowded = store(seeds.where(F.col("classes") > GROUP_CLASSES).select("key"), "crowded-seeds")
    compared_in_groups = classes.join(seeds.where(F.col("classes") <= GROUP_CLASSES), "key", "left_semi")
    pieces = docs.join(_by_text(compared_in_groups), "row").select("doc_id", "text", "runs").mapInArrow(lambda batches: _pieces(batches, unit, window), _PIECE)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in T.whole_groups(batches, "key"):
            yield compare(table)

    compared = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(solve, VERDICT)
    same = classes.where("copies > 1").select("key", "content", F.lit(0).alias("low"), F.col("n").alias("high"), "first_doc")
    verdicts = same.unionByName(compared)
    if not crowded.isEmpty():
        # Stored, so that Spark knows its size and moves the texts only if it is large.
        listed = store(_by_text(classes.join(crowded, "key", "left_semi")), "crowded-runs")
        windows = docs.join(listed, "row").select("doc_id", "text", "runs").mapInArrow(lambda batches: _windows(batches, unit, window), _WINDOW)
        verdicts = verdicts.unionByName(_count_windows(store(windows, "crowded-windows"), across))
    found = runs.join(verdicts, ["key", "content"])
    if across:
        found = found.where("doc_id > first_doc")
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") - 1 + window).alias("high"))
    return found.groupBy("row").agg(F.collect_list(span).alias("spans"))


def covered(size: int, first: np.ndarray, spans: pa.Array) -> np.ndarray:
    """For each of ``size`` symbols of a slice of texts, whether one of its text's spans covers it."""
    marks = np.zeros(size + 1, np.int64)
    counts = np.diff(spans.offsets.to_numpy())
    flat = spans.flatten()
    shift = np.repeat(first[:-1][:len(counts)], counts)
    np.add.at(marks, flat.field("low").to_numpy(zero_copy_only=False) + shift, 1)
    np.add.at(marks, flat.field("high").to_numpy(zero_copy_only=False) + shift, -1)
    return np.cumsum(marks[:-1]) > 0


def with_spans(docs: DataFrame, spans: DataFrame, name: str = "spans") -> DataFrame:
    """Every row of ``docs`` with its spans in column ``name``, an empty list where it has none."""
    none = F.array().cast("array<struct<low:int,high:int>>")
    number = F.xxhash64(docs["doc_id"], docs["text"])
    return docs.join(spans, number == spans["row"], "left").select(*(docs[c] for c in docs.columns), F.coalesce(spans["spans"], none).alias(name))
