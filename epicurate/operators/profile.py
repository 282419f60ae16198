"""Profiling operators: summary statistics, previews, distinct values and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric column.

    All statistics of all columns come from one aggregation (one pass, partial
    aggregation per task), then are turned into one row per column.  Unlike
    ``DataFrame.describe`` the values stay numeric.
    """
    stats = []
    for c in columns:
        v = F.col(c).cast("double")
        stats += [
            F.count(F.col(c)).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*stats)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("bigint").alias("value_count"),
            F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows (all rows if fewer); which rows is not defined."""
    return df.limit(n)


def distinct_values(df: DataFrame, column: str | Column) -> DataFrame:
    """Distinct values of one column, NULL included once if present."""
    return df.select(column).distinct()


def count_by(df: DataFrame, *keys: str | Column, name: str = "row_count") -> DataFrame:
    """Rows per key value, NULL keys forming one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def labelled_counts(df: DataFrame, label: Column, labels: Sequence[str], key: str, name: str = "row_count") -> DataFrame:
    """Rows per label, with a row (possibly 0) for every one of ``labels``.

    One aggregation counts all labels at once, so every label is present even
    when no row carries it.
    """
    tagged = df.select(label.alias("_label"))
    counts = tagged.agg(*[F.count(F.when(F.col("_label") == F.lit(lb), 1)).alias(f"_{i}") for i, lb in enumerate(labels)])
    cells = [F.struct(F.lit(lb).alias(key), F.col(f"_{i}").cast("bigint").alias(name)) for i, lb in enumerate(labels)]
    return counts.select(F.explode(F.array(*cells)).alias("r")).select("r.*")
