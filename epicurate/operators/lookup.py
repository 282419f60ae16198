"""Left lookups from a fact table to a small dimension.

The join strategy is Spark's size-checked choice: the planner broadcasts a
side whose measured size (file sizes for scans, estimates for derived tables)
is under ``spark.sql.autoBroadcastJoinThreshold``, adaptive execution
re-checks the actual size at run time, and anything larger is joined by
shuffling both sides.  This costs no extra job.

Lookup keys are not deduplicated: a key listed k times yields k matches, as
the reporting jobs require.  NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column, how: str = "left") -> DataFrame:
    """Join ``fact`` to ``dim`` on ``on``."""
    return fact.join(dim, on, how)


def country_codes(countries: DataFrame, *columns: str) -> DataFrame:
    """The lookup's ``country`` with the requested attribute columns."""
    return countries.select("country", *columns)


def lookup_by_name(fact: DataFrame, countries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add lookup ``columns`` by exact, case-sensitive country name."""
    return lookup(fact, country_codes(countries, *columns), "country")


def lookup_by_code(fact: DataFrame, code_column: str, countries: DataFrame, how: str = "left") -> DataFrame:
    """Add the country name and both codes by 2-letter code."""
    dim = countries.select("country", "country_code_2_digit", "country_code_3_digit")
    return lookup(fact, dim, F.col(code_column) == dim["country_code_2_digit"], how)
