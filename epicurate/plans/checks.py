"""Run checks and data-quality reports over the feeds and dimensions.

These answer the questions an operator asks before trusting a run: how many
rows each stage kept, which rows are repeated or corrected, which names and
week labels find no dimension row, and which values cannot be cleaned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicurate import functions as X
from epicurate.config import new_work_dir, read_table
from epicurate.operators import profile, quality, weeks
from epicurate.operators.reshape import branch_label
from epicurate.operators.spelling import similar_names
from epicurate.plans.curated import population_shares
from epicurate.plans.panel import clean_name
from epicurate.sinks import files
from epicurate.sources.feeds import Feeds

HOSPITAL_BRANCHES = {"daily": X.DAILY_INDICATORS, "weekly": X.WEEKLY_INDICATORS}
CASES_NUMERIC = ["population", "daily_count", "rate_14_day"]
TESTING_NUMERIC = ["new_cases", "population", "testing_rate", "positivity_rate"]



def case_checks() -> list[tuple[str, Column]]:
    """Checks a cases row must pass to be usable by the daily build, in order:
    each is a reason and the condition under which the row fails it."""
    return [
        ("missing country", F.col("country").isNull()),
        ("missing country_code", F.col("country_code").isNull() | (F.length("country_code") == 0)),
        ("missing date", F.col("date").isNull()),
        ("unknown indicator", ~F.coalesce(F.col("indicator").isin(X.CONFIRMED_CASES, X.DEATHS), F.lit(False))),
        ("missing daily_count", F.col("daily_count").isNull()),
    ]


def _cases_all(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_reports")


def describe_case_reports_query(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_columns(Feeds(spark, root).cases(), CASES_NUMERIC)


def describe_testing_reports_query(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe_columns(Feeds(spark, root).testing(), TESTING_NUMERIC)


def preview_lookup_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview(Feeds(spark, root).countries(), 5)


def distinct_clean_percentages_query(spark: SparkSession, root: str) -> DataFrame:
    shares = Feeds(spark, root).population().select(X.to_percentage("y2019").alias("percentage_2019"))
    return profile.distinct_values(shares, "percentage_2019")


def parse_week_labels_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    labels = feeds.hospital().select("year_week").unionByName(feeds.testing().select("year_week"))
    return weeks.parse_week_labels(labels)


def split_population_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return population_shares(Feeds(spark, root).population()).withColumnRenamed("percentage", "percentage_2019")


def unmatched_feed_countries_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    countries = feeds.countries()
    parts = []
    for name, feed in [("case_reports", feeds.cases()), ("hospital_reports", feeds.hospital()),
                       ("testing_reports", feeds.testing()), ("response_measures", feeds.measures())]:
        missing = quality.unmatched_keys(feed.select("country"), "country", countries, "country")
        parts.append(missing.select(F.lit(name).alias("feed_name"), "country", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def country_name_suggestions(names: DataFrame, countries: DataFrame, most: int = 2) -> DataFrame:
    """The lookup countries meant by names that the lookup doesn't know, with the rows that carry each name.

    ``names`` has one ``country`` per feed row.  Names are compared without surrounding spaces and
    in upper case; all countries at the smallest distance are suggested, if it is at most
    ``most`` characters.  A name without any gets one row with NULLs.
    """
    counts = names.where("country IS NOT NULL").groupBy("country").agg(F.count(F.lit(1)).alias("row_count"))
    known = countries.where("country IS NOT NULL").select(F.col("country").alias("suggested_country")).distinct()
    unknown = counts.join(known, F.col("country") == F.col("suggested_country"), "left_anti").withColumn("_name", clean_name("country"))
    known = known.withColumn("_known", clean_name("suggested_country"))
    longest = known.agg(F.max(F.length("_known"))).scalar()
    comparable = unknown.where(F.length("_name") <= longest + most).select("_name").distinct()
    near = similar_names(comparable, known.select("_known").distinct(), most)
    smallest = near.groupBy("name").agg(F.min("distance").alias("distance"))
    meant = near.join(smallest, ["name", "distance"]).join(known, F.col("known") == F.col("_known")).select("name", "suggested_country", "distance")
    return unknown.join(meant, F.col("_name") == F.col("name"), "left").select("country", "suggested_country", "distance", "row_count")


def country_name_suggestions_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    names = [feed.select("country") for feed in (feeds.cases(), feeds.hospital(), feeds.testing(), feeds.measures())]
    return country_name_suggestions(names[0].union(names[1]).union(names[2]).union(names[3]), feeds.countries())


def _medians(rows: np.ndarray) -> np.ndarray:
    """The median of each row's numbers, the mean of the middle two for an even count; NaN is no number."""
    ordered, size, row = np.sort(rows, axis=1), np.count_nonzero(~np.isnan(rows), axis=1), np.arange(len(rows))
    return (ordered[row, (size - 1) // 2] + ordered[row, size // 2]) / 2


def _unlike_neighbours(batches: Iterator[pa.RecordBatch], least: int, limit: float) -> Iterator[pa.RecordBatch]:
    """Scores the counts of a batch, whose columns after the fifth are the neighbours, and keeps those beyond ``limit``."""
    for batch in batches:
        around = np.column_stack([column.cast(pa.float64()).to_numpy(zero_copy_only=False) for column in batch.columns[5:]])
        judged = np.flatnonzero(np.count_nonzero(~np.isnan(around), axis=1) >= least)
        around, counts = around[judged], batch.column("daily_count").to_numpy()[judged]
        expected = _medians(around)
        deviation = _medians(np.abs(around - expected[:, None]))
        score = (counts - expected) / np.maximum(np.maximum(1.0, np.sqrt(np.maximum(expected, 0.0))), 1.4826 * deviation)
        far = np.flatnonzero(np.abs(score) > limit)
        kept = batch.select(range(5)).take(pa.array(judged[far]))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(expected[far]), pa.array(score[far])], [*kept.schema.names, "expected_count", "score"])


def unusual_daily_counts(cases: DataFrame, weeks_around: int = 4, least: int = 6, limit: float = 5.0) -> DataFrame:
    """Daily counts that don't fit the same weekday in the weeks around them.

    A count is compared with those of the same country, indicator and source up to
    ``weeks_around`` weeks before and after; with fewer than ``least`` of them it
    is not judged.  ``score`` is the difference from their median over their
    spread, and counts beyond ``limit`` are returned.  Resent rows count once, as last sent.

    A window holds one weekday of one source, so none grows beyond the weeks reported.
    """
    rows = cases.where(F.col("country").isNotNull() & F.col("date").isNotNull() & F.col("indicator").isin(X.CONFIRMED_CASES, X.DEATHS))
    current = rows.groupBy(clean_name("country").alias("country"), "indicator", "source", "date").agg(
        X.packed_count(F.max(X.arrival_and_count("published_at", "daily_count"))).cast("int").alias("daily_count")).where("daily_count IS NOT NULL")
    same_day = Window.partitionBy("country", "indicator", "source", F.dayofweek("date")).orderBy("date")
    # A weekday's dates are a week apart or more, so no neighbour is further away than ``weeks_around`` rows.
    around = [
        F.when(F.abs(F.datediff(F.lag("date", k).over(same_day), "date")) <= 7 * weeks_around, F.lag("daily_count", k).over(same_day)).alias(f"_{k}")
        for k in range(-weeks_around, weeks_around + 1) if k]
    return current.select("country", "indicator", "source", "date", "daily_count", *around).mapInArrow(
        lambda batches: _unlike_neighbours(batches, least, limit),
        "country string, indicator string, source string, date date, daily_count int, expected_count double, score double")


def unusual_daily_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return unusual_daily_counts(Feeds(spark, root).cases(with_arrival=True))


def lookup_duplicate_names_query(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_keys(Feeds(spark, root).countries(), "country")


def case_reports_duplicate_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_rows(_cases_all(spark, root))


def case_reports_conflicting_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_values(
        Feeds(spark, root).cases(with_arrival=True), ["country", "date", "indicator", "source"],
        "daily_count", "published_at",
    )


def quarantine_case_reports(cases: DataFrame) -> DataFrame:
    """Cases rows the daily build cannot use, with the first failing check.

    Negative counts are corrections and pass.
    """
    return quality.quarantine(cases, case_checks())


def write_quarantine(cases: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store the quarantine as its own table, replacing the previous one."""
    files.write_curated(quarantine_case_reports(cases), path, fmt)


def quarantine_case_reports_query(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "quarantine")
    write_quarantine(_cases_all(spark, root), path)
    return files.read_curated(spark, path)


def hospital_indicator_split_counts_query(spark: SparkSession, root: str) -> DataFrame:
    hospital = Feeds(spark, root).hospital()
    label = branch_label("indicator", HOSPITAL_BRANCHES, "discarded")
    return profile.labelled_counts(hospital, label, ["daily", "weekly", "discarded"], "branch")


def hospital_unlabelled_rows_query(spark: SparkSession, root: str) -> DataFrame:
    hospital = Feeds(spark, root).hospital()
    known = X.DAILY_INDICATORS + X.WEEKLY_INDICATORS
    rest = hospital.where(~F.coalesce(F.col("indicator").isin(known), F.lit(False)))
    return profile.count_by(rest, "indicator")


def testing_unmapped_weeks_query(spark: SparkSession, root: str) -> DataFrame:
    """Week labels without week dates; labels are counted first, so the week
    join sees each distinct label once."""
    feeds = Feeds(spark, root)
    per_label = profile.count_by(feeds.testing(), "year_week")
    bounded = weeks.attach_week_bounds(per_label, feeds.calendar(), "year_week", "parsed")
    return bounded.where(F.col("reported_week_start_date").isNull()).select("year_week", "row_count")


def population_unparsed_values_query(spark: SparkSession, root: str) -> DataFrame:
    population = Feeds(spark, root).population()
    return population.where(X.to_percentage("y2019").isNull()).select(
        "packed_key", F.col("y2019").alias("raw_2019"))


def response_measures_invalid_intervals_query(spark: SparkSession, root: str) -> DataFrame:
    measures = Feeds(spark, root).measures()
    return measures.where(
        F.col("date_start").isNotNull() & F.col("date_end").isNotNull() & (F.col("date_end") < F.col("date_start")))


def cases_with_country_code_query(spark: SparkSession, root: str) -> DataFrame:
    cases = _cases_all(spark, root)
    return cases.where(F.col("country_code").isNotNull() & (F.length("country_code") > 0))


def cases_country_point(cases: DataFrame, country: str) -> DataFrame:
    """Feed rows of one country (exact text)."""
    return cases.where(F.col("country") == F.lit(country))


def cases_busiest_country_point_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the country that sends the most rows (ties: smallest name).

    The country is chosen by an aggregation and applied by a broadcast semi
    join of one row, so nothing passes through the driver.
    """
    cases = _cases_all(spark, root)
    top = (
        cases.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("country").asc()).limit(1).select("country")
    )
    return cases.join(F.broadcast(top), "country", "left_semi").select(*cases.columns)


def calendar_week_bounds_query(spark: SparkSession, root: str) -> DataFrame:
    return weeks.week_bounds(Feeds(spark, root).calendar())


def calendar_iso_week_bounds_query(spark: SparkSession, root: str) -> DataFrame:
    return weeks.iso_week_bounds(Feeds(spark, root).calendar())


def calendar_week_count_query(spark: SparkSession, root: str) -> DataFrame:
    return weeks.week_count_sql(spark, Feeds(spark, root).calendar())


# --------------------------------------------------------------------------
# SQL statements (DuckDB dialect) of what the reports above return.


def _describe_sql(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS value_count, AVG(CAST({c} AS DOUBLE)) AS mean, "
        f"STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min_value, "
        f"CAST(MAX({c}) AS DOUBLE) AS max_value FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


DESCRIBE_CASE_REPORTS_SQL = _describe_sql("case_reports", CASES_NUMERIC)
DESCRIBE_TESTING_REPORTS_SQL = _describe_sql("testing_reports", TESTING_NUMERIC)

DISTINCT_CLEAN_PERCENTAGES_SQL = """
SELECT DISTINCT TRY_CAST(regexp_replace(y2019, '[a-z]', '', 'g') AS DECIMAL(4,2)) AS percentage_2019
FROM population_age
"""

PARSE_WEEK_LABELS_SQL = """
SELECT year_week,
       TRY_CAST(split_part(year_week, '-', 1) AS INTEGER) AS year,
       TRY_CAST(regexp_replace(regexp_replace(
           CASE WHEN len(string_split(year_week, '-')) >= 2 THEN string_split(year_week, '-')[2] END,
           '^[A-Z]', ''), '^0', '') AS INTEGER) AS week
FROM (SELECT year_week FROM hospital_reports UNION SELECT year_week FROM testing_reports)
WHERE year_week IS NOT NULL
"""

SPLIT_POPULATION_KEYS_SQL = """
SELECT packed_key,
       replace(split_part(packed_key, ',', 1), 'PC_', '') AS age_group,
       CASE WHEN len(string_split(packed_key, ',')) >= 2 THEN string_split(packed_key, ',')[2] END AS geo,
       TRY_CAST(regexp_replace(y2019, '[a-z]', '', 'g') AS DECIMAL(4,2)) AS percentage_2019
FROM population_age
"""

UNMATCHED_FEED_COUNTRIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed_name, country, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t} "
    f"WHERE country IS NULL OR country NOT IN (SELECT country FROM country_lookup WHERE country IS NOT NULL) "
    f"GROUP BY country"
    for t in ["case_reports", "hospital_reports", "testing_reports", "response_measures"]
)

LOOKUP_DUPLICATE_NAMES_SQL = """
WITH counts AS (SELECT country, COUNT(*) AS copies FROM country_lookup GROUP BY country HAVING COUNT(*) > 1),
rows AS (SELECT DISTINCT * FROM country_lookup)
SELECT c.country, CAST(c.copies AS BIGINT) AS copies,
       CAST((SELECT COUNT(*) FROM rows r WHERE r.country IS NOT DISTINCT FROM c.country) AS BIGINT) AS distinct_rows
FROM counts c
"""

CASE_REPORTS_DUPLICATE_ROWS_SQL = """
SELECT country, country_code, continent, population, indicator, daily_count, date, rate_14_day, source,
       published_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM case_reports GROUP BY ALL HAVING COUNT(*) > 1
"""

CASE_REPORTS_CONFLICTING_KEYS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, date, indicator, source
                               ORDER BY published_at DESC, daily_count DESC NULLS LAST) AS rn
  FROM case_reports)
SELECT country, date, indicator, source, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT daily_count) AS BIGINT) AS distinct_counts,
       MIN(daily_count) AS min_count, MAX(daily_count) AS max_count,
       MAX(CASE WHEN rn = 1 THEN daily_count END) AS latest_count
FROM ranked
GROUP BY country, date, indicator, source
HAVING COUNT(DISTINCT daily_count) >= 2
"""

QUARANTINE_CASE_REPORTS_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN country IS NULL THEN 'missing country'
      WHEN country_code IS NULL OR length(country_code) = 0 THEN 'missing country_code'
      WHEN date IS NULL THEN 'missing date'
      WHEN indicator IS NULL OR indicator NOT IN ('confirmed cases', 'deaths') THEN 'unknown indicator'
      WHEN daily_count IS NULL THEN 'missing daily_count'
    END AS reason
  FROM case_reports) WHERE reason IS NOT NULL
"""

HOSPITAL_INDICATOR_SPLIT_COUNTS_SQL = """
WITH labelled AS (
  SELECT CASE
      WHEN indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy') THEN 'daily'
      WHEN indicator IN ('Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k')
        THEN 'weekly'
      ELSE 'discarded' END AS branch
  FROM hospital_reports)
SELECT b.branch, CAST(COUNT(l.branch) AS BIGINT) AS row_count
FROM (VALUES ('daily'), ('weekly'), ('discarded')) b(branch) LEFT JOIN labelled l ON l.branch = b.branch
GROUP BY b.branch
"""

HOSPITAL_UNLABELLED_ROWS_SQL = """
SELECT indicator, CAST(COUNT(*) AS BIGINT) AS row_count FROM hospital_reports
WHERE indicator IS NULL OR indicator NOT IN ('Daily hospital occupancy', 'Daily ICU occupancy',
      'Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k')
GROUP BY indicator
"""

TESTING_UNMAPPED_WEEKS_SQL = """
WITH weeks AS (SELECT year, week_of_year FROM calendar_days GROUP BY year, week_of_year),
labels AS (
  SELECT year_week, COUNT(*) AS row_count,
         TRY_CAST(split_part(year_week, '-', 1) AS INTEGER) AS y,
         TRY_CAST(regexp_replace(regexp_replace(
             CASE WHEN len(string_split(year_week, '-')) >= 2 THEN string_split(year_week, '-')[2] END,
             '^[A-Z]', ''), '^0', '') AS INTEGER) AS w
  FROM testing_reports GROUP BY year_week)
SELECT l.year_week, CAST(l.row_count AS BIGINT) AS row_count
FROM labels l LEFT JOIN weeks c ON l.y = c.year AND l.w = c.week_of_year
WHERE c.year IS NULL
"""

POPULATION_UNPARSED_VALUES_SQL = """
SELECT packed_key, y2019 AS raw_2019 FROM population_age
WHERE TRY_CAST(regexp_replace(y2019, '[a-z]', '', 'g') AS DECIMAL(4,2)) IS NULL
"""

RESPONSE_MEASURES_INVALID_INTERVALS_SQL = """
SELECT country, Response_measure, date_start, date_end FROM response_measures
WHERE date_start IS NOT NULL AND date_end IS NOT NULL AND date_end < date_start
"""

CASES_WITH_COUNTRY_CODE_SQL = """
SELECT * FROM case_reports WHERE country_code IS NOT NULL AND length(country_code) > 0
"""

CASES_COUNTRY_POINT_SQL = """
SELECT * FROM case_reports WHERE country = (
  SELECT country FROM case_reports WHERE country IS NOT NULL
  GROUP BY country ORDER BY COUNT(*) DESC, country ASC LIMIT 1)
"""

CALENDAR_WEEK_BOUNDS_SQL = """
SELECT year, week_of_year, MIN(date) AS reported_week_start_date, MAX(date) AS reported_week_end_date
FROM calendar_days GROUP BY year, week_of_year
"""

CALENDAR_ISO_WEEK_BOUNDS_SQL = """
SELECT CAST(year_week // 100 AS INTEGER) AS iso_year, CAST(year_week % 100 AS INTEGER) AS iso_week,
       MIN(date) AS week_start_date, MAX(date) AS week_end_date
FROM calendar_days GROUP BY year_week
"""

CALENDAR_WEEK_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS week_count FROM (SELECT DISTINCT year, week_of_year FROM calendar_days)
"""

COUNTRY_NAME_SUGGESTIONS_SQL = """
WITH names AS (
  SELECT country, COUNT(*) AS row_count
  FROM (SELECT country FROM case_reports UNION ALL SELECT country FROM hospital_reports
        UNION ALL SELECT country FROM testing_reports UNION ALL SELECT country FROM response_measures)
  WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM country_lookup WHERE country IS NOT NULL)
  GROUP BY country
), pairs AS (
  SELECT n.country, l.country AS suggested_country, levenshtein(upper(trim(n.country)), upper(trim(l.country))) AS distance
  FROM names n, (SELECT DISTINCT country FROM country_lookup WHERE country IS NOT NULL) l
), best AS (
  SELECT * FROM pairs WHERE distance <= 2 QUALIFY distance = MIN(distance) OVER (PARTITION BY country)
)
SELECT n.country, b.suggested_country, CAST(b.distance AS INTEGER) AS distance, n.row_count
FROM names n LEFT JOIN best b USING (country)
"""

UNUSUAL_DAILY_COUNTS_SQL = """
WITH counts AS (
  SELECT upper(trim(country)) AS country, indicator, source, date, daily_count
  FROM case_reports
  WHERE country IS NOT NULL AND date IS NOT NULL AND indicator IN ('confirmed cases', 'deaths')
  QUALIFY row_number() OVER (PARTITION BY upper(trim(country)), indicator, source, date
                             ORDER BY published_at DESC, daily_count DESC NULLS LAST) = 1
), near AS (
  SELECT c.country, c.indicator, c.source, c.date, c.daily_count, n.daily_count AS neighbour,
         median(n.daily_count) OVER w AS expected_count, COUNT(*) OVER w AS n
  FROM (SELECT * FROM counts WHERE daily_count IS NOT NULL) c JOIN counts n
    ON n.country = c.country AND n.indicator = c.indicator AND n.source IS NOT DISTINCT FROM c.source
   AND n.daily_count IS NOT NULL AND abs(n.date - c.date) IN (7, 14, 21, 28)
  WINDOW w AS (PARTITION BY c.country, c.indicator, c.source, c.date)
), spread AS (
  SELECT country, indicator, source, date, daily_count, expected_count, median(abs(neighbour - expected_count)) AS deviation
  FROM near WHERE n >= 6 GROUP BY country, indicator, source, date, daily_count, expected_count
), scored AS (
  SELECT * EXCLUDE (deviation),
         (daily_count - expected_count) / greatest(1.0, sqrt(greatest(expected_count, 0)), 1.4826 * deviation) AS score
  FROM spread
)
SELECT * FROM scored WHERE abs(score) > 5
"""
