"""Validity intervals: what is in force on each day, and totals within windows.

Windows are never joined to facts pair by pair.  ``in_force_per_day`` sweeps
over the days where coverage changes and expands only its output to days.  ``window_totals`` answers "sum of a daily series over
[start, end]" with prefix sums: the series is first aggregated to one row per
key and day, laid on a dense per-key day grid (its size is bounded by keys x
days, independent of the number of facts), and each window then costs two
equi-join lookups into that grid.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicurate.operators.lookup import lookup


def valid_intervals(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with a start and an end that is open (NULL) or not before the start."""
    return df.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))


def in_force_per_day(
    df: DataFrame,
    key: str,
    value: str,
    start: str,
    end: str,
    first_day: _dt.date,
    last_day: _dt.date,
    name: str = "active",
) -> DataFrame:
    """Distinct ``value``s in force per (key, day) within [first_day, last_day].

    An open interval runs to ``last_day``.  Repeated rows and overlapping
    intervals of the same value count once.

    The count is a sweep over change points rather than an expansion of every
    interval: coverage deltas (+1 on the first day, -1 after the last) are
    summed per (key, value, day); a running sum per (key, value) gives the
    stretches where the value is in force; their starts and ends become
    deltas per (key, day), whose running sum is the number in force.  Every
    window partition therefore holds at most one row per change day of one
    key, however many rows a hot key has, and only the output itself is
    expanded to days.
    """
    lo, hi = F.lit(first_day), F.lit(last_day)
    clipped = valid_intervals(df, start, end).select(
        key, value,
        F.greatest(F.col(start), lo).alias("_from"),
        F.least(F.coalesce(F.col(end), hi), hi).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    edges = clipped.select(key, value, F.explode(F.array(
        F.struct(F.col("_from").alias("date"), F.lit(1).alias("delta")),
        F.struct(F.date_add("_to", 1).alias("date"), F.lit(-1).alias("delta")),
    )).alias("_e")).select(key, value, "_e.date", "_e.delta")
    per_value = edges.groupBy(key, value, "date").agg(F.sum("delta").alias("delta"))
    by_value = Window.partitionBy(key, value).orderBy("date")
    coverage = per_value.select(
        key, value, "date",
        F.sum("delta").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cover"),
        F.lead("date").over(by_value).alias("_next"),
    ).where(F.col("_cover") > 0)
    # A stretch of a NULL value keeps its day present but adds nothing to the count.
    weight = F.when(F.col(value).isNotNull(), 1).otherwise(0)
    stretch_edges = coverage.select(key, F.explode(F.array(
        F.struct(F.col("date").alias("date"), weight.alias("dn"), F.lit(1).alias("dp")),
        F.struct(F.col("_next").alias("date"), (-weight).alias("dn"), F.lit(-1).alias("dp")),
    )).alias("_e")).select(key, "_e.date", "_e.dn", "_e.dp")
    per_key = stretch_edges.groupBy(key, "date").agg(F.sum("dn").alias("dn"), F.sum("dp").alias("dp"))
    by_key = Window.partitionBy(key).orderBy("date")
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = per_key.select(
        key, "date",
        F.sum("dn").over(running).alias("_n"),
        F.sum("dp").over(running).alias("_p"),
        F.lead("date").over(by_key).alias("_next"),
    ).where(F.col("_p") > 0)
    days = F.explode(F.sequence(F.col("date"), F.date_sub("_next", 1))).alias("date")
    return counts.select(key, days, F.col("_n").cast("int").alias(name))


def in_force_spans(
    df: DataFrame, key: str, value: str, start: str, end: str, open_end: _dt.date
) -> DataFrame:
    """Maximal stretches of days in which each (key, value) is in force.

    Overlapping, adjacent and repeated intervals merge; an open interval runs
    to ``open_end``.  Coverage deltas are summed per (key, value, day) and a
    running sum over each (key, value)'s change days marks where coverage
    starts (rises from 0) and ends (falls to 0); windows hold change days of
    one (key, value) only, however many rows it has.  ``intervals`` counts
    the distinct intervals merged into each stretch.
    """
    valid = valid_intervals(df, start, end).select(
        key, value, F.col(start).alias("_from"), F.coalesce(F.col(end), F.lit(open_end)).alias("_to"),
    ).where(F.col("_from") <= F.col("_to")).distinct()
    edges = valid.select(key, value, F.explode(F.array(
        F.struct(F.col("_from").alias("date"), F.lit(1).alias("delta"), F.lit(1).alias("opened")),
        F.struct(F.date_add("_to", 1).alias("date"), F.lit(-1).alias("delta"), F.lit(0).alias("opened")),
    )).alias("_e")).select(key, value, "_e.*")
    per_day = edges.groupBy(key, value, "date").agg(F.sum("delta").alias("delta"), F.sum("opened").alias("opened"))
    order = Window.partitionBy(key, value).orderBy("date")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cover = per_day.select(key, value, "date", "opened", F.sum("delta").over(running).alias("_cover"))
    marked = cover.select(
        key, value, "date", "opened", "_cover",
        (F.coalesce(F.lag("_cover").over(order), F.lit(0)) == 0).alias("_rises"),
    )
    islands = marked.select(
        key, value, "date", "opened", "_cover",
        F.sum(F.when(F.col("_rises") & (F.col("_cover") > 0), 1).otherwise(0)).over(running).alias("_island"),
    )
    return islands.groupBy(key, value, "_island").agg(
        F.min(F.when(F.col("_cover") > 0, F.col("date"))).alias("span_start"),
        F.date_sub(F.max(F.when(F.col("_cover") == 0, F.col("date"))), 1).alias("span_end"),
        F.sum("opened").cast("bigint").alias("intervals"),
    ).where(F.col("span_start").isNotNull()).drop("_island")


def day_span(daily: DataFrame, key: str) -> DataFrame:
    """First and last day per key of a daily series."""
    return daily.groupBy(key).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))


def prefix_grid(daily: DataFrame, key: str, value: str, span: DataFrame | None = None) -> DataFrame:
    """Dense day grid per key with running totals of ``value`` and of days
    that carry a value.

    ``daily`` has at most one row per (key, date).  Each key's grid spans its
    first to last day; ``before_*`` columns exclude the day itself.
    """
    span = day_span(daily, key) if span is None else span
    grid = span.select(key, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    filled = grid.join(daily, [key, "date"], "left")
    running = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.coalesce(F.col(value), F.lit(0))
    has = F.when(F.col(value).isNotNull(), 1).otherwise(0)
    upto_total, upto_days = F.sum(v).over(running), F.sum(has).over(running)
    return filled.select(
        key, "date",
        upto_total.alias("upto_total"), upto_days.alias("upto_days"),
        (upto_total - v).alias("before_total"), (upto_days - has).alias("before_days"),
    )


def window_totals(
    windows: DataFrame, key: str, start: str, end: str, daily: DataFrame, value: str
) -> DataFrame:
    """For each window row, the total of ``daily.value`` over days in
    [start, end] with the same key, and the number of such days with a value.

    ``total`` is NULL when no day contributes.  ``windows`` keeps all its
    columns; ``end`` must not be NULL.  ``daily`` is read several times
    (span, grid, values), so callers pass it materialized when it is costly
    to recompute.
    """
    span = day_span(daily, key)
    grid = prefix_grid(daily, key, value, span)
    clamped = lookup(windows, span, key).withColumns({
        "_from": F.greatest(F.col(start), F.col("_lo")),
        "_to": F.least(F.col(end), F.col("_hi")),
    })
    upto = grid.select(F.col(key).alias("_k1"), F.col("date").alias("_d1"), "upto_total", "upto_days")
    before = grid.select(F.col(key).alias("_k2"), F.col("date").alias("_d2"), "before_total", "before_days")
    nonempty = F.col("_from") <= F.col("_to")
    joined = (
        lookup(clamped, upto, (F.col(key) == F.col("_k1")) & (F.col("_to") == F.col("_d1")) & nonempty)
        .transform(lambda d: lookup(d, before, (F.col(key) == F.col("_k2")) & (F.col("_from") == F.col("_d2"))
                                    & nonempty))
    )
    days = F.coalesce(F.col("upto_days") - F.col("before_days"), F.lit(0)).cast("bigint")
    total = F.when(days > 0, F.col("upto_total") - F.col("before_total")).cast("bigint")
    return joined.select(*windows.columns, total.alias("total"), days.alias("days"))
