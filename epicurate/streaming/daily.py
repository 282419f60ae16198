"""The daily cases-and-deaths and hospital-occupancy tables kept current from
their feeds read as streams.

After all rows have arrived, the tables equal the batch builds over the whole
feeds: same groups, same sums, same lookup fan-out.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epicurate import functions as X
from epicurate import schemas
from epicurate.operators.lookup import lookup_by_name
from epicurate.operators.reshape import sanitize_names
from epicurate.plans.curated import european_cases
from epicurate.streaming.totals import current_totals, read_feed_stream, start_totals

CASES_KEYS = ["country", "country_code_3_digit", "population", "source", "reported_date"]
CASES_VALUES = ["confirmed_cases", "deaths"]
HOSPITAL_KEYS = ["country", "country_code_2_digit", "country_code_3_digit", "population", "reported_date", "source"]
HOSPITAL_VALUES = ["Daily_ICU_occupancy", "Daily_hospital_occupancy"]


def start_cases_stream(
    spark: SparkSession,
    source: str,
    state_root: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep per-group case and death totals current from the feed under ``source``."""
    kept = european_cases(read_feed_stream(spark, source, schemas.CASES_FEED_ARRIVING, files_per_batch)).select(
        "country", F.col("country_code").alias("country_code_3_digit"), "population", "source",
        F.col("date").alias("reported_date"), "indicator", "daily_count")
    sums = [
        F.sum(F.when(F.col("indicator") == F.lit(X.CONFIRMED_CASES), F.col("daily_count"))).alias("confirmed_cases"),
        F.sum(F.when(F.col("indicator") == F.lit(X.DEATHS), F.col("daily_count"))).alias("deaths"),
    ]
    return start_totals(kept, CASES_KEYS, sums, state_root, available_now, compact_every=compact_every)


def current_cases_deaths(
    spark: SparkSession, state_root: str, countries: DataFrame, run_date: _dt.date | None = None
) -> DataFrame:
    """The daily cases and deaths table as of the last committed batch."""
    totals = current_totals(spark, state_root, CASES_KEYS, CASES_VALUES)
    coded = lookup_by_name(totals, countries, ["country_code_2_digit"])
    return coded.select(*schemas.CASES_DEATHS_COLUMNS[:-1], X.load_date(run_date).alias("creat_dt"))


def start_hospital_stream(
    spark: SparkSession,
    source: str,
    countries: DataFrame,
    state_root: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep daily hospital and ICU occupancy totals current.

    Each arriving row is joined to the (small, static) lookup before
    summing, so a name listed k times counts k times, as in the batch build.
    """
    feed = read_feed_stream(spark, source, schemas.HOSPITAL_FEED_ARRIVING, files_per_batch)
    daily = feed.where(F.col("indicator").isin(X.DAILY_INDICATORS))
    dim = countries.select("country", "country_code_2_digit", "country_code_3_digit", "population")
    enriched = daily.join(dim, "country", "left").withColumnRenamed("date", "reported_date")
    sums = [F.sum(F.when(F.col("indicator") == F.lit(v), F.col("value"))).alias(v.replace(" ", "_"))
            for v in sorted(X.DAILY_INDICATORS)]
    return start_totals(enriched, HOSPITAL_KEYS, sums, state_root, available_now, compact_every=compact_every)


def current_hospital_daily(spark: SparkSession, state_root: str) -> DataFrame:
    """The daily hospital table as of the last committed batch."""
    return sanitize_names(current_totals(spark, state_root, HOSPITAL_KEYS, HOSPITAL_VALUES)).select(
        *schemas.HOSPITAL_DAILY_COLUMNS)
