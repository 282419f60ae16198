"""Document quality by rules, and by how unusual the rules' statistics are.

Fixed rules reject the plain cases.  An isolation forest judges the rest: it
splits documents at random values of random statistics, and a document that
few splits set apart is an anomaly.  All labelled documents together say how
anomalous a document may be before it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurate.llm import repeats
from epicurate.llm import texts as T

#: Characters that prose seldom has.
SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_letters", "n_digits", "n_upper"]

_IS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "n_symbols": SYMBOLS, "n_digits": range(48, 58), "n_upper": range(65, 91),
    "n_letters": [*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)], "word_chars": set(range(33, 256)) - set(range(0x80, 0xC0)) | set(range(9)) | set(range(14, 32)),
}.items()}


def _repeated_in_text(text: np.ndarray, codes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """For each word, whether it lies in ``width`` consecutive words that its text holds twice or more."""
    covered = np.zeros(len(codes) + 1, np.int64)
    if len(codes) >= width:
        windows = T.Hashes(T.mix(codes.astype(np.uint64) + np.uint64(1))).of_length(width)
        whole = np.flatnonzero(text[:len(windows)] == text[width - 1:])
        keys = T.mix(windows[whole] + text[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
            found = whole[twice[place] == keys]
            covered[found] += 1
            np.subtract.at(covered, found + width, 1)
    return np.cumsum(covered[:-1]) > 0


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        data, starts, ends, first = repeats.words_of(batch.column(1))
        _, at = T.bytes_of(batch.column(1), "\n")
        text = np.repeat(np.arange(batch.num_rows), np.diff(first))
        joined, low, _ = T.joined_words(data, starts, ends)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(low, len(joined))), pa.py_buffer(joined)])
        codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        seen = np.sort(text * (len(codes) + 1) + codes)
        distinct = np.bincount(seen[np.flatnonzero(np.diff(seen, prepend=-1))] // (len(codes) + 1), minlength=batch.num_rows)

        # The newline that ends each text ends its last line too.
        breaks = np.flatnonzero(data == 10) + 1
        lines = pa.Array.from_buffers(pa.large_binary(), len(breaks), [None, pa.py_buffer(np.concatenate([[0], breaks])), pa.py_buffer(data)])
        of_text = np.searchsorted(at, breaks - 1, "right") - 1
        held = np.searchsorted(starts, np.concatenate([[0], breaks]))
        filled = np.diff(held) > 0
        codes_of_lines = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
        keys = np.sort((of_text * (len(lines) + 1) + codes_of_lines)[filled])
        again = keys[1:][keys[1:] == keys[:-1]] // (len(lines) + 1)

        columns = {name: T.per_text(at, table[data]) for name, table in _IS.items()}
        columns |= {
            "n_words": np.diff(first), "n_distinct_words": distinct, "n_lines": np.bincount(of_text[filled], minlength=batch.num_rows),
            "n_dup_lines": np.bincount(again, minlength=batch.num_rows),
            "n_repeat_words": T.per_text(first, _repeated_in_text(text, codes, first, 5))}
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(columns[name].astype(np.int64)) for name in STATISTICS)], ["doc_id", *STATISTICS])


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts named in ``STATISTICS`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs without ASCII white space; lines end at a newline and count
    if they hold a word.  A null text has none of anything.
    """
    return docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS))


#: What the forest may split on, each in proportion to the length of the text.
RATIOS = ["symbols", "word_length", "repeated_lines", "repeated_words", "distinct_words", "letters", "digits", "upper_case"]
#: Trees of the forest, and rows that each is grown from: more would hide anomalies behind each other.
TREES, TREE_ROWS = 100, 256
#: Decimals of a score that are compared with the threshold, few enough to count the documents of each score.
DECIMALS = 4


def ratios(rows: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``RATIOS`` a document."""
    words, chars = np.maximum(rows["n_words"], 1), np.maximum(rows["word_chars"], 1)
    return np.column_stack([
        np.log1p(100 * rows["n_symbols"] / words), rows["word_chars"] / words, rows["n_dup_lines"] / np.maximum(rows["n_lines"], 1),
        rows["n_repeat_words"] / words, rows["n_distinct_words"] / words, rows["n_letters"] / chars, rows["n_digits"] / chars, rows["n_upper"] / words])


def base_failed(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or over a fifth of the words in passages that the text repeats."""
    return (rows["n_words"] < 10) | (100 * rows["n_repeat_words"] > 20 * rows["n_words"])


class IsolationForest:
    """Trees of random splits; ``score`` is near 1 for rows that few splits set apart and below 0.5 for common ones."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.sample = min(sample, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.sample, 2)))))
        self.trees = [self._grow(rows[draw.choice(len(rows), self.sample, replace=False)], draw) for _ in range(trees)]

    @staticmethod
    def _mean_path(n: int) -> float:
        """Mean path length of an unsuccessful search among ``n`` rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0

    def _grow(self, rows: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, ...]:
        column, cut, left, right, path = [], [], [], [], []
        waiting = [(rows, 0, None)]
        while waiting:
            own, depth, parent = waiting.pop()
            here = len(column)
            if parent is not None:
                (left if parent[1] else right)[parent[0]] = here
            column.append(0), cut.append(np.inf), left.append(here), right.append(here), path.append(depth + self._mean_path(len(own)))
            low, high = own.min(0), own.max(0)
            usable = np.flatnonzero(high > low)
            if depth < self.depth and len(usable):
                column[here] = int(draw.choice(usable))
                cut[here] = draw.uniform(low[column[here]], high[column[here]])
                below = own[:, column[here]] <= cut[here]
                waiting += [(own[below], depth + 1, (here, True)), (own[~below], depth + 1, (here, False))]
        return tuple(map(np.array, (column, cut, left, right, path)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, index = np.zeros(len(rows)), np.arange(len(rows))
        for column, cut, left, right, path in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = np.where(rows[index, column[at]] <= cut[at], left[at], right[at])
            total += path[at]
        return 2.0 ** (-total / len(self.trees) / max(self._mean_path(self.sample), 1.0))


def _tally(batches: Iterator[pa.RecordBatch], forests: dict[int, tuple[list[int], IsolationForest]]) -> Iterator[pa.RecordBatch]:
    """For each forest, how many good and bad documents of a batch have each score."""
    for batch in batches:
        rows = ratios({name: batch.column(name).to_numpy() for name in STATISTICS})
        good = batch.column("quality").to_numpy() == 1
        for k, (columns, forest) in forests.items():
            scores, place = np.unique(forest.score(rows[:, columns]).round(DECIMALS), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(scores), k)), pa.array(scores), *(pa.array(np.bincount(place[of], minlength=len(scores))) for of in (good, ~good))],
                ["ratio", "score", "good", "bad"])


def calibrate(known: DataFrame, lost: float = 0.002) -> tuple[list[int], IsolationForest | None, float]:
    """The ratios to use, their forest and the score above which a document is rejected.

    ``known`` has the rule statistics and ``quality`` of the labelled
    documents.  All of them are scored to set the threshold, which gives up at
    most the share ``lost`` of the good ones.  Ratios are added one by one
    while they let the forest catch at least one in a hundred more of the bad
    ones.  Without both kinds nothing is rejected.
    """
    chosen, best = ([], None, np.inf), 0.0
    n_good, n_bad = known.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    if not n_good or not n_bad:
        return chosen
    # An isolation forest grows each tree from a few rows of its own; these are the rows of all trees.
    grown_from = known.orderBy(F.xxhash64("doc_id"), "doc_id", *STATISTICS).limit(TREES * TREE_ROWS).orderBy("doc_id").toPandas()
    rows = ratios({name: grown_from[name].to_numpy() for name in STATISTICS})
    while len(chosen[0]) < len(RATIOS):
        forests = {}
        for k in sorted(set(range(len(RATIOS))) - set(chosen[0])):
            columns = [*chosen[0], k]
            forests[k] = columns, IsolationForest(rows[:, columns])
        tally = known.mapInArrow(lambda batches, forests=forests: _tally(batches, forests), "ratio long, score double, good long, bad long")
        totals = tally.groupBy("ratio", "score").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).orderBy("ratio", "score").toPandas()
        found = None
        for k, of in totals.groupby("ratio"):
            at = int(np.searchsorted(of["good"].cumsum().to_numpy(), np.ceil((n_good - 1) * (1 - lost)), "right"))
            caught = of["bad"].to_numpy()[at + 1:].sum() / n_bad
            if caught > best + 0.01:
                found, best = (*forests[k], float(of["score"].iloc[at])), caught
        if found is None:
            return chosen
        chosen = found
    return chosen


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the rule statistics, ``base_failed``, ``anomaly`` and ``kept`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored)
    for some documents.  All of those that pass the fixed rules set the
    forest's threshold; the statistics cover every document and all of its text.  ``anomaly`` is the forest's score, zero
    where there are no labels of both kinds.  Null and empty texts fail the
    fixed rules.  Repeated rows get the same verdict.
    """
    rows = repeats.store(rule_statistics(docs), "rule-statistics")
    known = labels.select("doc_id", "quality").where("quality IN (0, 1)")
    passing = "n_words >= 10 AND 100 * n_repeat_words <= 20 * n_words"
    labelled = repeats.store(rows.where(passing).join(known, "doc_id"), "labelled-statistics")
    columns, forest, limit = calibrate(labelled)

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {name: batch.column(k + 1).to_numpy() for k, name in enumerate(STATISTICS)}
            anomaly = forest.score(ratios(own)[:, columns]) if forest else np.zeros(batch.num_rows)
            failed = base_failed(own)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(failed), pa.array(anomaly), pa.array(~failed & (anomaly.round(DECIMALS) <= limit))],
                ["doc_id", *STATISTICS, "base_failed", "anomaly", "kept"])

    return rows.mapInArrow(verdicts, "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS) + ", base_failed boolean, anomaly double, kept boolean")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return judge(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
