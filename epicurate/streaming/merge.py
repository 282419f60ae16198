"""Loading the cases feed into the curated daily table one publication day at a
time by merging, instead of rebuilding the table.

Each load takes the rows published on given UTC days, sums them per group
and merges the sums into the table: new groups are inserted, existing ones
updated.  The table is stored by reported month: a load rewrites only the
months its rows fall in, as a new numbered version of those months
(``versions/v=<n>/m=<yyyy-MM>``), and then appends to the load log the days it
loaded and the months it rewrote.  The append is the commit: readers take,
for every month, the folder of the last committed version that rewrote it.
A stopped load therefore leaves the table as it was (its unfinished folders
are unreferenced and are rewritten by the next load), and reloading a day
already in the log changes nothing.  A load costs the size of the months it
touches, not of the whole table.

Merging sums is associative, so a backlog of several days can be merged in
one load with the same result as day-by-day loads.  Older month versions are
kept, like table history.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicurate import functions as X
from epicurate.config import new_work_dir, read_table
from epicurate.operators.lookup import lookup_by_name
from epicurate.plans.curated import european_cases

KEYS = ["country", "country_code_3_digit", "population", "source", "reported_date"]
OUTPUT_COLUMNS = [
    "country", "country_code_2_digit", "country_code_3_digit", "population", "source", "reported_date",
    "confirmed_cases", "deaths", "last_published_at",
]
TABLE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("country_code_3_digit", T.StringType()),
    T.StructField("population", T.IntegerType()), T.StructField("source", T.StringType()),
    T.StructField("reported_date", T.DateType()), T.StructField("confirmed_cases", T.LongType()),
    T.StructField("deaths", T.LongType()), T.StructField("last_published_at", T.TimestampType()),
])
# One log row per loaded day (kind "day") and per rewritten month (kind "month").
LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()), T.StructField("kind", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("month", T.StringType()),
])
# Folder name Spark gives a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _month(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


def published_on(days: list[_dt.date]) -> F.Column:
    """Rows published on one of ``days`` (UTC).  The enclosing time range is
    stated on the column itself so that it is pushed into the scan."""
    utc = _dt.timezone.utc
    lo = _dt.datetime.combine(min(days), _dt.time(), utc)
    hi = _dt.datetime.combine(max(days) + _dt.timedelta(days=1), _dt.time(), utc)
    in_range = (F.col("published_at") >= F.lit(lo)) & (F.col("published_at") < F.lit(hi))
    return in_range & X.utc_date("published_at").isin(days)


def day_partials(cases: DataFrame, days: Iterable[_dt.date], continent: str = "Europe") -> DataFrame:
    """Per-group sums of the rows published on ``days`` (UTC) that pass the
    continent and code filter, with their latest arrival time."""
    rows = european_cases(cases, continent).where(published_on(sorted(set(days))))
    return rows.groupBy(
        "country", F.col("country_code").alias("country_code_3_digit"), "population", "source",
        F.col("date").alias("reported_date"),
    ).agg(
        F.sum(F.when(F.col("indicator") == F.lit(X.CONFIRMED_CASES), F.col("daily_count"))).alias("confirmed_cases"),
        F.sum(F.when(F.col("indicator") == F.lit(X.DEATHS), F.col("daily_count"))).alias("deaths"),
        F.max("published_at").alias("last_published_at"),
    )


def merge_sums(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Insert new groups and add ``delta``'s sums to existing ones (NULL keys
    match NULL keys; a sum stays NULL only if both sides are NULL)."""
    return current.unionByName(delta).groupBy(*KEYS).agg(
        F.sum("confirmed_cases").alias("confirmed_cases"),
        F.sum("deaths").alias("deaths"),
        F.max("last_published_at").alias("last_published_at"),
    )


class DailyCasesTable:
    """The merged daily cases table stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        # An empty log is created on first use ("ignore" leaves an existing one).
        path = f"{self.root}/loads"
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(path)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def _state(self, days: list[_dt.date]) -> tuple[int, set[_dt.date], dict[str | None, int]]:
        """Committed version, which of ``days`` are loaded, and the version
        holding each month.  The log has a few rows per load, so it is read
        on the driver."""
        log = self._log()
        version = log.agg(F.max("version")).first()[0] or 0
        done = {r["day"] for r in log.where((F.col("kind") == "day") & F.col("day").isin(days)).collect()}
        months = {r["month"]: r["v"] for r in log.where(F.col("kind") == "month").groupBy("month")
                  .agg(F.max("version").alias("v")).collect()}
        return version, done, months

    def _read(self, months: dict[str | None, int]) -> DataFrame | None:
        paths = [f"{self.root}/versions/v={v}/m={m if m is not None else NULL_PARTITION}" for m, v in months.items()]
        return self.spark.read.schema(TABLE_SCHEMA).parquet(*paths) if paths else None

    def load(self, cases: DataFrame, days: Iterable[_dt.date]) -> int:
        """Merge the rows published on ``days`` (those not loaded yet) into the
        table; returns the committed version afterwards."""
        days = sorted(set(days))
        if not days:
            return self._state([])[0]
        version, done, months = self._state(days)
        pending = [d for d in days if d not in done]
        if not pending:
            return version
        delta = day_partials(cases, pending).persist(StorageLevel.MEMORY_AND_DISK)
        touched = [r[0] for r in delta.select(_month("reported_date")).distinct().collect()]
        current = self._read({m: months[m] for m in touched if m in months})
        merged = delta if current is None else merge_sums(current, delta)
        target = version + 1
        (merged.withColumn("m", _month("reported_date")).write.mode("overwrite")
         .partitionBy("m").parquet(f"{self.root}/versions/v={target}"))
        delta.unpersist()
        entries = [(target, "day", d, None) for d in pending] + [(target, "month", None, m) for m in touched]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        return target

    def loaded_days(self) -> DataFrame:
        return self._log().where(F.col("kind") == "day").select("day").distinct()

    def current(self, countries: DataFrame) -> DataFrame:
        """The table as of the last committed load, with lookup codes."""
        stored = self._read(self._state([])[2])
        if stored is None:
            stored = self.spark.createDataFrame([], TABLE_SCHEMA)
        coded = lookup_by_name(stored, countries, ["country_code_2_digit"])
        return coded.select(*OUTPUT_COLUMNS)


def publication_days(cases: DataFrame) -> list[_dt.date]:
    """Distinct UTC publication days of the feed, in order (one per calendar day)."""
    rows = cases.select(X.utc_date("published_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def cases_deaths_upsert_query(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed into a fresh merged table: the first publication day on its
    own, then the backlog in one merge, then the first day again (a no-op)."""
    cases = read_table(spark, root, "case_reports")
    table = DailyCasesTable(spark, new_work_dir(spark, "cases_merged"))
    days = publication_days(cases)
    if days:
        table.load(cases, days[:1])
        table.load(cases, days[1:])
        table.load(cases, days[:1])
    return table.current(read_table(spark, root, "country_lookup"))


CASES_DEATHS_UPSERT_SQL = """
WITH pivoted AS (
  SELECT country, country_code AS country_code_3_digit, population, source, date AS reported_date,
         CAST(SUM(CASE WHEN indicator = 'confirmed cases' THEN daily_count END) AS BIGINT) AS confirmed_cases,
         CAST(SUM(CASE WHEN indicator = 'deaths' THEN daily_count END) AS BIGINT) AS deaths,
         MAX(published_at) AS last_published_at
  FROM case_reports
  WHERE continent = 'Europe' AND country_code IS NOT NULL
  GROUP BY country, country_code, population, source, date
)
SELECT p.country, l.country_code_2_digit, p.country_code_3_digit, p.population, p.source,
       p.reported_date, p.confirmed_cases, p.deaths, p.last_published_at
FROM pivoted p LEFT JOIN country_lookup l ON p.country = l.country
"""
