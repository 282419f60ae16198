"""Data-quality operators: repeated rows, conflicting resends, quarantines and
keys that find no dimension row.

All of them are aggregations with map-side partial results, so a hot key (a
country holding a large share of rows) is pre-aggregated in every task
before it is shuffled; no group is ever collected into one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicurate import functions as X


def repeated_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct full rows that occur more than once, with their number of copies.

    Rows are counted by a hash first, so a task that reads many different rows
    holds eight bytes of each; only rows whose hash comes back are compared.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    copies = hashed.join(again.hint("shuffle_hash"), "_hash", "left_semi").groupBy("_hash", *df.columns).agg(F.count(F.lit(1)).alias(name))
    return copies.where(F.col(name) > 1).drop("_hash")


def conflicting_values(
    df: DataFrame, keys: Sequence[str], value: str, arrival: str
) -> DataFrame:
    """Keys sent with at least two distinct non-NULL values of ``value`` (32-bit counts).

    ``latest_count`` is the value of the key's row that arrived last (greatest
    ``arrival``), ties going to the larger value; it is NULL when that row's
    value is NULL.
    """
    latest = X.packed_count(F.max(X.arrival_and_count(arrival, value))).cast(df.schema[value].dataType)
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(value)).alias("distinct_counts"),
            F.min(value).alias("min_count"),
            F.max(value).alias("max_count"),
            latest.alias("latest_count"),
        )
        .where(F.col("distinct_counts") >= 2)
    )


def first_failing(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose failure condition holds, else NULL."""
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def quarantine(df: DataFrame, checks: Sequence[tuple[str, Column]], reason: str = "reason") -> DataFrame:
    """Rows failing any check, each with the first failing check's name."""
    return df.withColumn(reason, first_failing(checks)).where(F.col(reason).isNotNull())


def unmatched_keys(df: DataFrame, key: str, dim: DataFrame, dim_key: str, name: str = "row_count") -> DataFrame:
    """Distinct values of ``key`` (NULL included) equal to no ``dim_key`` value,
    with their row counts.  The fact is counted per key before the anti join,
    so the join sees one row per distinct key."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    known = dim.select(F.col(dim_key).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    return counted.join(known, counted[key] == known["_known"], "left_anti")


def repeated_keys(dim: DataFrame, key: str) -> DataFrame:
    """Key values (NULL included) on more than one row, with the number of rows
    and of distinct full rows among them."""
    row = F.struct(*[F.col(c) for c in dim.columns])
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )
