"""Hard negatives: rows of other labels that score just below an anchor's positives.

Scores are exact integer inner products, computed in single precision.  The
components are taken modulo a few small primes, so that no sum of products
leaves the integers that a float32 holds exactly; the Chinese remainder
theorem then puts the residues of the matrix products back together.

Anchors and rows are dealt into blocks by the hash of their ids, and every
block of anchors meets every block of rows in a group of its own.  Each group
returns only the best few rows of each anchor.  Positives come first, because
their scores set the windows in which negatives count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from epicurate.llm.repeats import store

#: Components in a block of rows or of anchors; at most this many are multiplied before residues are taken again.
BLOCK_COMPONENTS, PRODUCT_COMPONENTS = 1 << 19, 1024
#: Scores held at once.
_TILE = 1 << 22
#: Squared lengths from here on could give scores that no 64-bit number holds during reconstruction.
MAX_SQUARED_LENGTH = 2.0**50


def _primes_for(width: int, bound: float) -> list[int]:
    """Primes whose residues keep sums of ``width`` products exact in float32, until their product exceeds ``2 * bound``."""
    limit = int((2.0**26 / width) ** 0.5)
    sieve = np.ones(limit + 1, bool)
    sieve[:2] = False
    for k in range(2, int(limit**0.5) + 1):
        if sieve[k]:
            sieve[k * k::k] = False
    chosen, product = [], 1
    for prime in np.flatnonzero(sieve)[::-1].tolist():
        if product > 2 * bound:
            break
        chosen.append(prime)
        product *= prime
    return chosen


def _residues(x: np.ndarray, prime: int) -> np.ndarray:
    """The representatives nearest to zero, as float32."""
    return ((x + prime // 2) % prime - prime // 2).astype(np.float32)


class Scorer:
    """Exact inner products of integer vectors with a fixed matrix of them."""

    def __init__(self, rows: np.ndarray, longest: float):
        """``longest`` is the greatest length of any vector that will be multiplied with ``rows``."""
        own = np.sqrt((rows.astype(np.float64) ** 2).sum(1).max(initial=0))
        self.width = max(1, min(rows.shape[1], PRODUCT_COMPONENTS))
        self.primes = _primes_for(self.width, own * longest * 1.001 + 1)
        self.rows = [_residues(rows, prime).T.copy() for prime in self.primes]

    def _remainder(self, vectors: np.ndarray, k: int) -> np.ndarray:
        left, total = _residues(vectors, self.primes[k]), 0
        for at in range(0, left.shape[1], self.width):
            part = left[:, at:at + self.width] @ self.rows[k][at:at + self.width]
            total = (total + part.astype(np.int64)) % self.primes[k]
        return total

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        score, product = np.zeros((len(vectors), self.rows[0].shape[1]), np.int64), 1
        for k, prime in enumerate(self.primes):
            digit = (self._remainder(vectors, k) - score) * pow(product, -1, prime) % prime if k else self._remainder(vectors, k)
            score += product * digit
            product *= prime
        return np.where(score > product // 2, score - product, score)


def _matrix(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Scaled and floored components, one row a vector; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _distinct(table: pa.Table) -> pa.Table:
    """One row an id, in order of the ids: the one with the smallest label, then the smallest vector."""
    ids = table.column("id").to_numpy()
    if len(np.unique(ids)) < len(ids):
        rows = sorted(zip(ids.tolist(), table.column("label").to_pylist(), table.column("vector").to_pylist(), range(len(ids))))
        order = [row[3] for k, row in enumerate(rows) if not k or rows[k - 1][0] != row[0]]
    else:
        order = np.argsort(ids)
    return table.take(pa.array(order))


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the greatest ``count`` entries of each row, ties by column; the lowest value stands for none."""
    none, every, found = np.iinfo(np.int64).min, np.arange(len(scores)), []
    for _ in range(min(count, scores.shape[1])):
        column = scores.argmax(1)
        value = scores[every, column]
        found.append((every[value > none], column[value > none], value[value > none]))
        scores[every, column] = none
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def _blocks(anchors: pa.Table, rows: pa.Table, scale: int) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    anchors, rows = _distinct(anchors), _distinct(rows)
    width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() or 1 for t in (anchors, rows))
    return anchors, rows, _matrix(anchors.column("vector"), width, scale), _matrix(rows.column("vector"), width, scale)


def _longest(vectors: np.ndarray) -> float:
    return float(np.sqrt((vectors.astype(np.float64) ** 2).sum(1).max(initial=0)))


def _find_positives(scale: int, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if anchors.num_rows and rows.num_rows:
            anchors, rows, queries, vectors = _blocks(anchors, rows, scale)
            ids, own = rows.column("id").to_numpy(), anchors.column("id").to_numpy()
            labels, wanted = rows.column("label").to_numpy(), anchors.column("label").to_numpy()
            by_label, by_wanted = np.argsort(labels, kind="stable"), np.argsort(wanted, kind="stable")
            for label in np.intersect1d(labels, wanted):
                mine = by_label[slice(*np.searchsorted(labels[by_label], [label, label + 1]))]
                asking = by_wanted[slice(*np.searchsorted(wanted[by_wanted], [label, label + 1]))]
                scorer, step = Scorer(vectors[mine], _longest(queries[asking])), _TILE // len(mine) + 1
                for at in range(0, len(asking), step):
                    some = asking[at:at + step]
                    scores = scorer(queries[some])
                    scores[own[some][:, None] == ids[mine]] = np.iinfo(np.int64).min
                    anchor, row, score = _best(scores, count)
                    found.append((own[some[anchor]], ids[mine[row]], score))
        return pa.table(list(map(np.concatenate, zip(*found))), ["anchor_id", "positive_id", "positive_score"])
    return find


def _find_negatives(scale: int, count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if anchors.num_rows and rows.num_rows:
            anchors, rows, queries, vectors = _blocks(anchors, rows, scale)
            ids, own = rows.column("id").to_numpy(), anchors.column("id").to_numpy()
            labels, wanted = rows.column("label").to_numpy(), anchors.column("label").to_numpy()
            listed = anchors.column("positives").combine_chunks()
            sizes = np.diff(listed.offsets.to_numpy())
            first, positives = np.cumsum(sizes) - sizes, listed.flatten()
            positive_id, positive_score = (positives.field(name).to_numpy() for name in ("positive_id", "positive_score"))
            none = np.iinfo(np.int64).min
            scorer, step = Scorer(vectors, _longest(queries)), _TILE // len(ids) + 1
            for at in range(0, len(own), step):
                some = np.arange(at, min(at + step, len(own)))
                scores = scorer(queries[some])
                scores[wanted[some][:, None] == labels] = none
                for k in range(sizes[some].max(initial=0)):
                    asking = np.flatnonzero(sizes[some] > k)
                    positive = first[some[asking]] + k
                    limit = positive_score[positive]
                    # Whole numbers s with low * limit <= 100 * s <= high * limit.
                    least, most = -(-low * limit // 100), high * limit // 100
                    window = scores[asking]
                    window[(window < least[:, None]) | (window > most[:, None])] = none
                    anchor, row, score = _best(window, count)
                    found.append((own[some[asking[anchor]]], positive_id[positive[anchor]], limit[anchor], ids[row], score))
        return pa.table(list(map(np.concatenate, zip(*found))), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return find


def _first(rows: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    """The ``count`` rows of each key with the highest score, ties by id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a condition on
    ``vec_id``.  A row's score is the inner product of its vector with the
    anchor's, each component first multiplied by ``scale`` and rounded down.
    An anchor's positives are the ``positives`` other rows of its label with the highest scores.
    For each of them, the ``negatives`` best rows of other labels are returned
    whose score is ``low`` to ``high`` per cent of the positive's.  Ties go to the smaller id.

    Rows with a null id, label or vector, or any null or non-finite component,
    take no part; nor do vectors so long that scores could pass 64 bits
    (``MAX_SQUARED_LENGTH`` after scaling).  Shorter vectors are filled up with zeros.  Rows that
    share an id count as one, with the smallest label, then the smallest
    vector.  Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squared = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.floor(x * scale).cast("double") ** 2)
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(finite).where(squared < MAX_SQUARED_LENGTH).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), vector.alias("vector"), anchors.alias("asks"))
    own, asking = rows.agg(F.sum(F.size("vector")), F.sum(F.when(F.col("asks"), F.size("vector")))).first()
    row_blocks, anchor_blocks = (own or 0) // BLOCK_COMPONENTS + 1, (asking or 0) // BLOCK_COMPONENTS + 1

    def dealt(table: DataFrame, by: str, blocks: int, other: str, others: int) -> GroupedData:
        """``table`` in blocks by the hash of the id, each once for every block of the other side."""
        own_block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(by)
        return table.select("*", own_block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).groupBy("row_block", "anchor_block")

    asked = store(rows.where("asks").drop("asks"), "anchors")
    all_rows = dealt(rows.drop("asks"), "row_block", row_blocks, "anchor_block", anchor_blocks)
    found = dealt(asked, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(all_rows).applyInArrow(
        _find_positives(scale, positives), "anchor_id long, positive_id long, positive_score long")
    found = store(_first(found, ["anchor_id"], "positive_score", "positive_id", positives), "positives")
    listed = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = dealt(asked.join(listed, "id"), "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(all_rows).applyInArrow(
        _find_negatives(scale, negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
