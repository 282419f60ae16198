"""Long-to-wide reshaping, conditional routing and column-name cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str | Column],
    category: str,
    measure: str,
    values: Sequence[str],
    names: Mapping[str, str] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per key group, one summed ``measure`` column per ``category`` value.

    Repeated rows add up.  A cell with no row, or only NULL measures, is NULL
    rather than 0.  NULL keys form a group.  A group made only of rows whose
    category is not in ``values`` still yields a row with NULL cells.

    This is a single aggregation (partial aggregation on the map side, one
    shuffle); ``extra`` aggregates are taken along.
    """
    names = dict(names or {})
    cells = [
        F.sum(F.when(F.col(category) == F.lit(v), F.col(measure))).alias(names.get(v, v))
        for v in values
    ]
    return df.groupBy(*keys).agg(*cells, *extra)


def conditional_split(df: DataFrame, column: str, branches: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """Route rows to named branches by exact value of ``column``.

    Each branch is a filter over the same input; rows matching no branch
    (other spellings, NULL) are in none of them.
    """
    return {name: df.where(F.col(column).isin(list(vals))) for name, vals in branches.items()}


def branch_label(column: str, branches: Mapping[str, Sequence[str]], other: str = "discarded") -> Column:
    """The branch name a row is routed to, or ``other``."""
    expr = None
    for name, vals in branches.items():
        cond = F.col(column).isin(list(vals))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace spaces in every column name with underscores, keeping case."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])
