"""Low-latency daily cases and deaths from a stream.

A row counts only if it arrives within ``max_delay_days`` of its reported day,
measured from the day to the UTC arrival date.  The rule looks at the row
alone, so it does not depend on how rows fall into batches, and it closes
every day by itself: once the days have passed, no later row can change its
totals.  A stream-wide watermark would not do: one row dated in the future
would close days that still receive rows.

Open days are readable too.  Progress is checkpointed, and a restart resumes
after the last committed batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epicurate import functions as X
from epicurate import schemas
from epicurate.plans.curated import european_cases
from epicurate.streaming.totals import current_totals, read_feed_stream, start_totals

KEYS = ["country", "country_code", "population", "source", "reported_date"]
VALUES = ["confirmed_cases", "deaths"]


def start_timely_cases(
    spark: SparkSession,
    source: str,
    state_root: str,
    max_delay_days: int = 7,
    files_per_batch: int | None = None,
    available_now: bool = True,
    continent: str = "Europe",
) -> StreamingQuery:
    """Keep the totals of timely rows current from the feed under ``source``."""
    feed = read_feed_stream(spark, source, schemas.CASES_FEED_ARRIVING, files_per_batch)
    timely = european_cases(feed, continent).where(
        F.col("date").isNotNull() & (X.delay_days("date", "published_at") <= max_delay_days))
    sums = [F.sum(F.when(F.col("indicator") == F.lit(text), F.col("daily_count"))).alias(name)
            for text, name in ((X.CONFIRMED_CASES, "confirmed_cases"), (X.DEATHS, "deaths"))]
    return start_totals(timely.withColumnRenamed("date", "reported_date"), KEYS, sums, state_root, available_now)


def timely_cases(
    spark: SparkSession, state_root: str, final_on: _dt.date | None = None, max_delay_days: int = 7
) -> DataFrame:
    """Totals as of the last committed batch; with ``final_on``, only of the days that are closed on that date."""
    totals = current_totals(spark, state_root, KEYS, VALUES)
    if final_on is None:
        return totals
    return totals.where(F.date_add("reported_date", max_delay_days) < F.lit(final_on))
