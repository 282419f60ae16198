"""Names that differ by a few characters, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(name: Column, most: int) -> Column:
    """``name`` and all texts that result from leaving out up to ``most`` of its characters."""
    out = F.array(name)
    for _ in range(most):
        shorter = F.flatten(F.transform(out, lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
            lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))))
        out = F.array_distinct(F.concat(out, shorter))
    return out


def similar_names(names: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """``name, known, distance`` for every pair of names at an edit distance of at most ``most``.

    ``names`` and ``known`` have one column each.  Two names that close have a
    text in common after leaving out up to ``most`` characters of each, so the
    join is on these texts, and only pairs that share one are measured.
    """
    a = names.toDF("name").select("name", F.explode(deletions(F.col("name"), most)).alias("part"))
    b = known.toDF("known").select("known", F.explode(deletions(F.col("known"), most)).alias("part"))
    pairs = a.join(b, "part").select("name", "known").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "known")).where(F.col("distance") <= most)
