"""Analyses across feeds: weekly overviews, continent and hospital-versus-cases
daily series, response measures, arrival delays, approximate distributions
and correction-aware daily totals.

Every analysis aggregates each feed to its output grain before any join, so
joins see one row per key and day (or week) rather than raw rows; hot keys
are pre-aggregated in every task by partial aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicurate import functions as X
from epicurate import schemas
from epicurate.config import PERIOD_END, PERIOD_START, read_table, shared_root, today_utc
from epicurate.operators.intervals import in_force_per_day, in_force_spans, valid_intervals, window_totals
from epicurate.operators.lookup import lookup
from epicurate.plans.curated import european_cases
from epicurate.sources.feeds import Feeds


def _cases_and_deaths() -> list:
    return [
        F.sum(F.when(F.col("indicator") == F.lit(X.CONFIRMED_CASES), F.col("daily_count"))).alias("confirmed_cases"),
        F.sum(F.when(F.col("indicator") == F.lit(X.DEATHS), F.col("daily_count"))).alias("deaths"),
    ]


def _exact_mean(column: str, scale: int = 6) -> F.Column:
    """Mean of a rate sent with ``scale`` decimals, rounded half up to those
    decimals.  The values are summed as decimals, so the result does not
    depend on the order of addition."""
    return F.round(F.avg(F.col(column).cast(f"decimal(18,{scale})")), scale).cast("double")


def _known_countries(countries: DataFrame) -> DataFrame:
    return countries.select("country").where(F.col("country").isNotNull()).distinct()


# --------------------------------------------------------------------------


def country_week_overview(
    cases: DataFrame, testing: DataFrame, countries: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Weekly cases and deaths beside national testing per known country.

    Both feeds are reduced to their contributions per (country, ISO
    year_week), stacked, and summed in one aggregation: one shuffle of
    partial sums, and a week found on only one side keeps NULLs for the other.
    """
    known = _known_countries(countries)
    week_of_day = calendar.select("date", "year_week")
    case_rows = lookup(cases.where(F.col("date").isNotNull()), week_of_day, "date", how="inner").select(
        "country", "year_week",
        F.when(F.col("indicator") == F.lit(X.CONFIRMED_CASES), F.col("daily_count")).cast("bigint").alias("c"),
        F.when(F.col("indicator") == F.lit(X.DEATHS), F.col("daily_count")).cast("bigint").alias("d"),
        F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("t"),
    )
    week_key = (X.week_label_year("year_week").cast("long") * 100 + X.week_label_week("year_week")).try_cast("int")
    tests = F.trim(F.col("tests_done"))
    test_rows = testing.where(F.col("level") == "national").select(
        "country", week_key.alias("year_week"),
        F.lit(None).cast("bigint").alias("c"), F.lit(None).cast("bigint").alias("d"),
        F.col("new_cases").cast("bigint").alias("n"),
        F.when(tests.rlike("^[0-9]+$"), tests.try_cast("bigint")).alias("t"),
    ).where(F.col("year_week").isNotNull())
    stacked = case_rows.unionByName(test_rows).join(known, "country", "left_semi")
    return stacked.groupBy("country", "year_week").agg(
        F.sum("c").alias("confirmed_cases"), F.sum("d").alias("deaths"),
        F.sum("n").alias("new_cases"), F.sum("t").alias("tests_done"),
    )


def continent_daily_totals(cases: DataFrame, countries: DataFrame) -> DataFrame:
    """Daily cases and deaths per continent, the continent taken from the lookup.

    The feed is summed per (country, day) first; each known country then
    contributes once per distinct continent the lookup gives it.
    """
    per_country = cases.where(F.col("date").isNotNull()).groupBy("country", "date").agg(*_cases_and_deaths())
    continents = countries.select("country", "continent").where(F.col("country").isNotNull()).distinct()
    return (
        lookup(per_country, continents, "country", how="inner")
        .groupBy("continent", "date")
        .agg(F.sum("confirmed_cases").alias("confirmed_cases"), F.sum("deaths").alias("deaths"))
    )


def hospital_vs_cases_daily(cases: DataFrame, hospital: DataFrame) -> DataFrame:
    """Cases and deaths beside hospital and ICU occupancy per country and day,
    all sources summed.

    Both feeds' contributions are stacked and summed in one aggregation, so
    there is one shuffle of partial sums and no join; a NULL country forms
    its own key.
    """
    case_rows = cases.where(
        F.col("date").isNotNull() & F.col("indicator").isin(X.CONFIRMED_CASES, X.DEATHS)
    ).select(
        "country", "date",
        F.when(F.col("indicator") == F.lit(X.CONFIRMED_CASES), F.col("daily_count")).cast("bigint").alias("c"),
        F.when(F.col("indicator") == F.lit(X.DEATHS), F.col("daily_count")).cast("bigint").alias("d"),
        F.lit(None).cast("double").alias("h"), F.lit(None).cast("double").alias("i"),
    )
    hosp_rows = hospital.where(F.col("date").isNotNull() & F.col("indicator").isin(X.DAILY_INDICATORS)).select(
        "country", "date", F.lit(None).cast("bigint").alias("c"), F.lit(None).cast("bigint").alias("d"),
        F.when(F.col("indicator") == "Daily hospital occupancy", F.col("value")).alias("h"),
        F.when(F.col("indicator") == "Daily ICU occupancy", F.col("value")).alias("i"),
    )
    return case_rows.unionByName(hosp_rows).groupBy("country", "date").agg(
        F.sum("c").alias("confirmed_cases"), F.sum("d").alias("deaths"),
        F.sum("h").alias("hospital_occupancy"), F.sum("i").alias("icu_occupancy"),
    )


def active_measures_daily(
    measures: DataFrame, first_day: _dt.date = PERIOD_START, last_day: _dt.date = PERIOD_END
) -> DataFrame:
    """Number of distinct response measures in force per country and day."""
    return in_force_per_day(
        measures, "country", "Response_measure", "date_start", "date_end", first_day, last_day, "active_measures")


def measure_case_totals(measures: DataFrame, cases: DataFrame, open_end: _dt.date = PERIOD_END) -> DataFrame:
    """Confirmed cases reported in each country while each measure was in force.

    Cases are summed per (country, day) and the window sums come from running
    totals over each country's day grid, so the cost grows with measures plus
    country-days, not with measures times days.  The daily sums (one row per
    country and day) are checkpointed to the session's checkpoint folder, so
    the feed is scanned once although the grid reads them several times.
    """
    windows = valid_intervals(measures, "date_start", "date_end").distinct().withColumn(
        "_end", F.coalesce(F.col("date_end"), F.lit(open_end)))
    daily = (
        cases.where((F.col("indicator") == F.lit(X.CONFIRMED_CASES)) & F.col("date").isNotNull()
                    & F.col("daily_count").isNotNull() & F.col("country").isNotNull())
        .groupBy("country", "date").agg(F.sum("daily_count").alias("cases"))
    )
    shared_root(cases.sparkSession)
    totals = window_totals(windows, "country", "date_start", "_end", daily.checkpoint(), "cases")
    return totals.select(
        "country", "Response_measure", "date_start", "date_end",
        F.col("total").alias("confirmed_cases"), F.col("days").alias("report_days"))


def late_case_reports(cases: DataFrame) -> DataFrame:
    """Arrival delay per country as sent: rows, rows later than seven days and
    the longest delay (days from the reported day to the UTC arrival day)."""
    delay = X.delay_days("date", "published_at")
    return cases.select("country", delay.alias("_delay")).groupBy("country").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("_delay") > 7, 1)).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def daily_count_quantiles(cases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily counts per country and
    indicator, with the exact number of values.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot group is
    summarized in every task and merged, never gathered whole.  Its rank error
    is at most n / accuracy.
    """
    values = cases.where(F.col("indicator").isin(X.CONFIRMED_CASES, X.DEATHS) & F.col("daily_count").isNotNull())
    q = F.percentile_approx("daily_count", [0.5, 0.9], accuracy)
    return values.groupBy("country", "indicator").agg(
        F.count(F.lit(1)).alias("value_count"), q.alias("_q")
    ).select("country", "indicator", "value_count",
             F.col("_q")[0].cast("int").alias("median_count"), F.col("_q")[1].cast("int").alias("p90_count"))


def distinct_sources(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct sources per continent as sent (HyperLogLog++)."""
    return cases.groupBy("continent").agg(F.approx_count_distinct("source", rsd).alias("approx_sources"))


def population_shares_long(population: DataFrame, countries: DataFrame) -> DataFrame:
    """Cleaned share per known country, age band and year 2008-2019, long form."""
    unpacked = population.select(
        X.strip_prefix(X.split_item("packed_key", ",", 0)).alias("age_group"),
        X.split_item("packed_key", ",", 1).alias("geo"),
        *[f"y{y}" for y in schemas.POPULATION_YEARS],
    ).where(F.col("age_group").isin(schemas.AGE_BANDS))
    dim = countries.distinct().select("country", "country_code_2_digit", "country_code_3_digit")
    matched = lookup(unpacked, dim, F.col("geo") == dim["country_code_2_digit"], how="inner")
    years = F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"), X.to_percentage(f"y{y}").alias("percentage"))
        for y in schemas.POPULATION_YEARS
    ])).alias("_y")
    return matched.select("country", "country_code_2_digit", "country_code_3_digit", "age_group", years).select(
        "country", "country_code_2_digit", "country_code_3_digit", "age_group", "_y.year", "_y.percentage")


def cases_deaths_latest_corrections(
    cases: DataFrame, countries: DataFrame, run_date: _dt.date | None = None, continent: str = "Europe"
) -> DataFrame:
    """Daily cases and deaths where resent rows count once and a correction
    replaces the value it corrects.

    Per (country, code, population, source, day) and indicator, the kept value
    is that of the last-arrived row (ties: larger count, NULL smallest).  Both
    indicators are reduced in one hash aggregation, which merges
    partial results per task, so no group is sorted or gathered whole.
    """
    kept = european_cases(cases, continent)

    def latest(indicator: str, name: str):
        sent = F.when(F.col("indicator") == F.lit(indicator), X.arrival_and_count("published_at", "daily_count"))
        return X.packed_count(F.max(sent)).alias(name)

    wide = kept.groupBy(
        "country", F.col("country_code").alias("country_code_3_digit"), "population", "source",
        F.col("date").alias("reported_date"),
    ).agg(latest(X.CONFIRMED_CASES, "confirmed_cases"), latest(X.DEATHS, "deaths"))
    dim = countries.distinct().select("country", "country_code_2_digit")
    coded = lookup(wide, dim, "country")
    return coded.select(*schemas.CASES_DEATHS_COLUMNS[:-1], X.load_date(run_date).alias("creat_dt"))


def cases_daily_watermarked(cases: DataFrame, max_delay_days: int = 7, continent: str = "Europe") -> DataFrame:
    """Daily cases and deaths counting only rows that arrived within
    ``max_delay_days`` of their day, as a low-latency stream finalizes them."""
    timely = european_cases(cases, continent).where(
        F.col("date").isNotNull() & (X.delay_days("date", "published_at") <= max_delay_days))
    return timely.groupBy(
        "country", "country_code", "population", "source", F.col("date").alias("reported_date")
    ).agg(*_cases_and_deaths())


def cases_rate_14_day(cases: DataFrame) -> DataFrame:
    """14-day confirmed cases per 100,000 per country and day, recomputed from
    the daily counts, beside the mean of the feed's own ``rate_14_day`` (to
    its six decimals, rounded half up).

    Counts are summed per (country, day) over all sources first; the rolling
    sum then runs over each country's days (a range of 14 calendar days), so
    a window partition holds one row per reported day of one country however
    many rows the feed sends for it.  The population is the feed's largest
    figure for the country and day; a zero or missing population gives NULL.
    """
    confirmed = cases.where(
        (F.col("indicator") == F.lit(X.CONFIRMED_CASES)) & F.col("date").isNotNull() & F.col("country").isNotNull())
    per_day = confirmed.groupBy("country", "date").agg(
        F.sum("daily_count").alias("_cases"), F.max("population").alias("_population"),
        _exact_mean("rate_14_day").alias("feed_rate_14_day"),
    )
    last_14 = Window.partitionBy("country").orderBy(F.unix_date("date")).rangeBetween(-13, 0)
    cases_14 = F.sum("_cases").over(last_14)
    return per_day.select(
        "country", "date", cases_14.alias("cases_14_day"),
        F.try_divide(cases_14.cast("double") * F.lit(100000.0), F.col("_population").cast("double"))
        .alias("rate_14_day"),
        "feed_rate_14_day",
    )


def weekly_positivity(testing: DataFrame) -> DataFrame:
    """National test positivity per country and ISO week, recomputed as
    100 * new cases / tests done from the summed returns, beside the mean of
    the feed's own ``positivity_rate`` (to six decimals).  Tests count only where their text,
    trimmed of spaces, is digits only; no tests gives NULL positivity."""
    week_key = (X.week_label_year("year_week").cast("long") * 100 + X.week_label_week("year_week")).try_cast("int")
    tests = F.trim(F.col("tests_done"))
    weekly = (
        testing.where(F.col("level") == "national")
        .select("country", week_key.alias("year_week"), "new_cases",
                F.when(tests.rlike("^[0-9]+$"), tests.try_cast("bigint")).alias("_tests"), "positivity_rate")
        .where(F.col("year_week").isNotNull())
        .groupBy("country", "year_week")
        .agg(F.sum("new_cases").alias("new_cases"), F.sum("_tests").alias("tests_done"),
             _exact_mean("positivity_rate").alias("feed_positivity_rate"))
    )
    positivity = F.when(F.col("tests_done") > 0,
                        F.col("new_cases").cast("double") * F.lit(100.0) / F.col("tests_done").cast("double"))
    return weekly.select("country", "year_week", "new_cases", "tests_done", positivity.alias("positivity_rate"),
                         "feed_positivity_rate")


def measures_in_force_spans(measures: DataFrame, open_end: _dt.date = PERIOD_END) -> DataFrame:
    """Maximal stretches in which each country has each response measure in
    force, merging overlapping, adjacent and repeated intervals; an open
    measure runs to ``open_end``."""
    return in_force_spans(measures, "country", "Response_measure", "date_start", "date_end", open_end)


def cases_weekly_change(cases: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly confirmed cases and deaths per country (ISO weeks) with the
    change from the previous calendar week.

    The weekly totals are joined to themselves on (country, week start - 7
    days), an equi-join of two tables of countries x weeks, so no window
    needs to order a country's weeks.  The weekly totals are checkpointed so
    that both sides of the join read them instead of scanning the feed twice.
    """
    week_of_day = calendar.select("date", "year_week")
    week_start = calendar.groupBy("year_week").agg(F.min("date").alias("week_start_date"))
    weekly = (
        lookup(cases.where(F.col("date").isNotNull() & F.col("country").isNotNull()), week_of_day, "date",
               how="inner")
        .groupBy("country", "year_week").agg(*_cases_and_deaths())
        .join(week_start, "year_week")
    )
    shared_root(cases.sparkSession)
    weekly = weekly.checkpoint()
    previous = weekly.select(
        F.col("country").alias("_pc"), F.date_add("week_start_date", 7).alias("_pw"),
        F.col("confirmed_cases").alias("previous_confirmed_cases"), F.col("deaths").alias("previous_deaths"),
    )
    joined = weekly.join(
        previous, (F.col("country") == F.col("_pc")) & (F.col("week_start_date") == F.col("_pw")), "left")
    return joined.select(
        "country", "year_week", "week_start_date", "confirmed_cases", "deaths",
        "previous_confirmed_cases", "previous_deaths",
        (F.col("confirmed_cases") - F.col("previous_confirmed_cases")).alias("confirmed_change"),
        (F.col("deaths") - F.col("previous_deaths")).alias("deaths_change"),
    )


def hospital_weekly_from_daily(hospital: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly occupancy per country and ISO week derived from the daily rows:
    all sources are summed per day first, then the week's days give the mean
    and peak of the daily hospital and ICU occupancy and the number of days
    with a value.  It sets the daily series beside the weekly one."""
    per_day = (
        hospital.where(F.col("date").isNotNull() & F.col("indicator").isin(X.DAILY_INDICATORS))
        .groupBy("country", "date")
        .agg(
            F.sum(F.when(F.col("indicator") == "Daily hospital occupancy", F.col("value"))).alias("_h"),
            F.sum(F.when(F.col("indicator") == "Daily ICU occupancy", F.col("value"))).alias("_i"),
        )
    )
    weeks = calendar.select("date", "year_week")
    return lookup(per_day, weeks, "date", how="inner").groupBy("country", "year_week").agg(
        F.min("date").alias("first_reported_date"),
        F.count("_h").alias("hospital_days"),
        F.avg("_h").alias("mean_hospital_occupancy"),
        F.max("_h").alias("peak_hospital_occupancy"),
        F.count("_i").alias("icu_days"),
        F.avg("_i").alias("mean_icu_occupancy"),
        F.max("_i").alias("peak_icu_occupancy"),
    )


def testing_subnational_coverage(testing: DataFrame) -> DataFrame:
    """Per country and ISO week: national tests beside the summed tests of the
    subnational returns, the number of distinct subregions reporting, and the
    ratio of subnational to national tests (NULL without national tests).
    Tests count where their text, trimmed of spaces, is digits only; one
    aggregation serves both levels."""
    week_key = (X.week_label_year("year_week").cast("long") * 100 + X.week_label_week("year_week")).try_cast("int")
    tests = F.trim(F.col("tests_done"))
    rows = testing.select(
        "country", week_key.alias("year_week"), "level", "region",
        F.when(tests.rlike("^[0-9]+$"), tests.try_cast("bigint")).alias("_tests"),
    ).where(F.col("year_week").isNotNull() & F.col("level").isin("national", "subnational"))
    national, sub = F.col("level") == "national", F.col("level") == "subnational"
    weekly = rows.groupBy("country", "year_week").agg(
        F.sum(F.when(national, F.col("_tests"))).alias("national_tests"),
        F.sum(F.when(sub, F.col("_tests"))).alias("subnational_tests"),
        F.count_distinct(F.when(sub, F.col("region"))).alias("subregions_reporting"),
    )
    ratio = F.when(F.col("national_tests") > 0,
                   F.col("subnational_tests").cast("double") / F.col("national_tests").cast("double"))
    return weekly.withColumn("coverage_ratio", ratio)


# --------------------------------------------------------------------------
# registered queries


def country_week_overview_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return country_week_overview(f.cases(), f.table("testing_reports"), f.countries(), f.calendar())


def continent_daily_totals_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return continent_daily_totals(f.cases(), f.countries())


def hospital_vs_cases_daily_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return hospital_vs_cases_daily(f.cases(), f.hospital())


def active_measures_daily_query(spark: SparkSession, root: str) -> DataFrame:
    return active_measures_daily(Feeds(spark, root).measures())


def measure_case_totals_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return measure_case_totals(f.measures(), f.cases())


def late_case_reports_query(spark: SparkSession, root: str) -> DataFrame:
    return late_case_reports(Feeds(spark, root).cases(with_arrival=True))


def daily_count_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_count_quantiles(Feeds(spark, root).cases())


def distinct_sources_query(spark: SparkSession, root: str) -> DataFrame:
    return distinct_sources(Feeds(spark, root).cases())


def population_shares_long_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return population_shares_long(f.population(), f.countries())


def cases_deaths_latest_corrections_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return cases_deaths_latest_corrections(f.cases(with_arrival=True), f.countries(), today_utc())


def cases_daily_watermarked_query(spark: SparkSession, root: str) -> DataFrame:
    return cases_daily_watermarked(read_table(spark, root, "case_reports"))


def cases_rate_14_day_query(spark: SparkSession, root: str) -> DataFrame:
    return cases_rate_14_day(Feeds(spark, root).cases())


def weekly_positivity_query(spark: SparkSession, root: str) -> DataFrame:
    return weekly_positivity(Feeds(spark, root).table("testing_reports"))


def measures_in_force_spans_query(spark: SparkSession, root: str) -> DataFrame:
    return measures_in_force_spans(Feeds(spark, root).measures())


def cases_weekly_change_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return cases_weekly_change(f.cases(), f.calendar())


def hospital_weekly_from_daily_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return hospital_weekly_from_daily(f.hospital(), f.calendar())


def testing_subnational_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    return testing_subnational_coverage(Feeds(spark, root).table("testing_reports"))


# --------------------------------------------------------------------------
# SQL statements (DuckDB dialect) of what the queries above return

_WEEK_KEY_SQL = """TRY_CAST(CAST(TRY_CAST(split_part(year_week, '-', 1) AS INTEGER) AS BIGINT) * 100 +
      TRY_CAST(regexp_replace(regexp_replace(
          CASE WHEN len(string_split(year_week, '-')) >= 2 THEN string_split(year_week, '-')[2] END,
          '^[A-Z]', ''), '^0', '') AS INTEGER) AS INTEGER)"""

COUNTRY_WEEK_OVERVIEW_SQL = """
WITH known AS (SELECT DISTINCT country FROM country_lookup WHERE country IS NOT NULL),
c AS (
  SELECT r.country, k.year_week,
         CAST(SUM(CASE WHEN indicator = 'confirmed cases' THEN daily_count END) AS BIGINT) AS confirmed_cases,
         CAST(SUM(CASE WHEN indicator = 'deaths' THEN daily_count END) AS BIGINT) AS deaths
  FROM case_reports r JOIN calendar_days k ON r.date = k.date
  WHERE r.country IN (SELECT country FROM known)
  GROUP BY r.country, k.year_week),
tw AS (
  SELECT country, """ + _WEEK_KEY_SQL + """ AS week_key, new_cases,
         CASE WHEN regexp_full_match(trim(tests_done, ' '), '[0-9]+')
              THEN TRY_CAST(trim(tests_done, ' ') AS BIGINT) END AS tests
  FROM testing_reports
  WHERE level = 'national' AND country IN (SELECT country FROM known)),
t AS (
  SELECT country, week_key AS year_week, CAST(SUM(new_cases) AS BIGINT) AS new_cases,
         CAST(SUM(tests) AS BIGINT) AS tests_done
  FROM tw WHERE week_key IS NOT NULL
  GROUP BY country, week_key)
SELECT COALESCE(c.country, t.country) AS country, COALESCE(c.year_week, t.year_week) AS year_week,
       c.confirmed_cases, c.deaths, t.new_cases, t.tests_done
FROM c FULL OUTER JOIN t ON c.country = t.country AND c.year_week = t.year_week
"""

CONTINENT_DAILY_TOTALS_SQL = """
WITH dim AS (SELECT DISTINCT country, continent FROM country_lookup WHERE country IS NOT NULL)
SELECT d.continent, r.date,
       CAST(SUM(CASE WHEN indicator = 'confirmed cases' THEN daily_count END) AS BIGINT) AS confirmed_cases,
       CAST(SUM(CASE WHEN indicator = 'deaths' THEN daily_count END) AS BIGINT) AS deaths
FROM case_reports r JOIN dim d ON r.country = d.country
WHERE r.date IS NOT NULL
GROUP BY d.continent, r.date
"""

HOSPITAL_VS_CASES_DAILY_SQL = """
WITH c AS (
  SELECT country, date,
         CAST(SUM(CASE WHEN indicator = 'confirmed cases' THEN daily_count END) AS BIGINT) AS confirmed_cases,
         CAST(SUM(CASE WHEN indicator = 'deaths' THEN daily_count END) AS BIGINT) AS deaths
  FROM case_reports WHERE date IS NOT NULL AND indicator IN ('confirmed cases', 'deaths')
  GROUP BY country, date),
h AS (
  SELECT country, date,
         SUM(CASE WHEN indicator = 'Daily hospital occupancy' THEN value END) AS hospital_occupancy,
         SUM(CASE WHEN indicator = 'Daily ICU occupancy' THEN value END) AS icu_occupancy
  FROM hospital_reports WHERE date IS NOT NULL AND indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy')
  GROUP BY country, date)
SELECT CASE WHEN c.date IS NOT NULL THEN c.country ELSE h.country END AS country, COALESCE(c.date, h.date) AS date,
       c.confirmed_cases, c.deaths, h.hospital_occupancy, h.icu_occupancy
FROM c FULL OUTER JOIN h ON c.country IS NOT DISTINCT FROM h.country AND c.date = h.date
"""

ACTIVE_MEASURES_DAILY_SQL = """
WITH v AS (
  SELECT DISTINCT country, Response_measure,
         greatest(date_start, DATE '2020-01-01') AS d_from,
         least(COALESCE(date_end, DATE '2022-12-31'), DATE '2022-12-31') AS d_to
  FROM response_measures
  WHERE date_start IS NOT NULL AND (date_end IS NULL OR date_end >= date_start)),
days AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT v.country, days.d AS date, CAST(COUNT(DISTINCT v.Response_measure) AS INTEGER) AS active_measures
FROM v JOIN days ON days.d BETWEEN v.d_from AND v.d_to
GROUP BY v.country, days.d
"""

MEASURE_CASE_TOTALS_SQL = """
WITH m AS (
  SELECT DISTINCT country, Response_measure, date_start, date_end FROM response_measures
  WHERE date_start IS NOT NULL AND (date_end IS NULL OR date_end >= date_start)),
c AS (SELECT country, date, daily_count FROM case_reports
      WHERE indicator = 'confirmed cases' AND daily_count IS NOT NULL AND date IS NOT NULL)
SELECT m.country, m.Response_measure, m.date_start, m.date_end,
       CAST(SUM(c.daily_count) AS BIGINT) AS confirmed_cases,
       CAST(COUNT(DISTINCT c.date) AS BIGINT) AS report_days
FROM m LEFT JOIN c ON c.country = m.country
  AND c.date BETWEEN m.date_start AND COALESCE(m.date_end, DATE '2022-12-31')
GROUP BY m.country, m.Response_measure, m.date_start, m.date_end
"""

LATE_CASE_REPORTS_SQL = """
SELECT country, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE CAST(timezone('UTC', published_at) AS DATE) - date > 7) AS BIGINT) AS late_rows,
       CAST(MAX(CAST(timezone('UTC', published_at) AS DATE) - date) AS INTEGER) AS max_delay_days
FROM case_reports GROUP BY country
"""

POPULATION_SHARES_LONG_SQL = """
WITH dim AS (SELECT DISTINCT * FROM country_lookup),
p AS (
  SELECT replace(split_part(packed_key, ',', 1), 'PC_', '') AS age_group,
         CASE WHEN len(string_split(packed_key, ',')) >= 2 THEN string_split(packed_key, ',')[2] END AS geo,
         * EXCLUDE (packed_key)
  FROM population_age),
l AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (ytext FOR yname IN
      (y2008, y2009, y2010, y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019)))
SELECT d.country, d.country_code_2_digit, d.country_code_3_digit, l.age_group,
       CAST(substr(l.yname, 2) AS INTEGER) AS year,
       TRY_CAST(regexp_replace(l.ytext, '[a-z]', '', 'g') AS DECIMAL(4,2)) AS percentage
FROM l JOIN dim d ON l.geo = d.country_code_2_digit
WHERE l.age_group IN ('Y0_14', 'Y15_24', 'Y25_49', 'Y50_64', 'Y65_79', 'Y80_MAX')
"""

CASES_DEATHS_LATEST_CORRECTIONS_SQL = """
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY country, country_code, population, indicator, date, source
                               ORDER BY published_at DESC, daily_count DESC NULLS LAST) AS rn
  FROM case_reports WHERE continent = 'Europe' AND country_code IS NOT NULL),
pivoted AS (
  SELECT country, country_code AS country_code_3_digit, population, source, date AS reported_date,
         CAST(SUM(CASE WHEN indicator = 'confirmed cases' THEN daily_count END) AS BIGINT) AS confirmed_cases,
         CAST(SUM(CASE WHEN indicator = 'deaths' THEN daily_count END) AS BIGINT) AS deaths
  FROM kept WHERE rn = 1 OR indicator IS NULL OR indicator NOT IN ('confirmed cases', 'deaths')
  GROUP BY country, country_code, population, source, date),
dim AS (SELECT DISTINCT * FROM country_lookup)
SELECT p.country, d.country_code_2_digit, p.country_code_3_digit, p.population, p.source, p.reported_date,
       p.confirmed_cases, p.deaths, CAST(current_date AS DATE) AS creat_dt
FROM pivoted p LEFT JOIN dim d ON p.country = d.country
"""

CASES_DAILY_WATERMARKED_SQL = """
SELECT country, country_code, population, source, date AS reported_date,
       CAST(SUM(CASE WHEN indicator = 'confirmed cases' THEN daily_count END) AS BIGINT) AS confirmed_cases,
       CAST(SUM(CASE WHEN indicator = 'deaths' THEN daily_count END) AS BIGINT) AS deaths
FROM case_reports
WHERE continent = 'Europe' AND country_code IS NOT NULL AND date IS NOT NULL
  AND CAST(timezone('UTC', published_at) AS DATE) - date <= 7
GROUP BY country, country_code, population, source, date
"""

CASES_RATE_14_DAY_SQL = """
WITH d AS (
  SELECT country, date, SUM(daily_count) AS cases, MAX(population) AS population,
         CAST((2 * CAST(SUM(CAST(rate_14_day AS DECIMAL(18,6))) * 1000000 AS HUGEINT) + COUNT(rate_14_day))
              // NULLIF(2 * COUNT(rate_14_day), 0) AS DOUBLE) / 1000000.0 AS feed_rate_14_day
  FROM case_reports
  WHERE indicator = 'confirmed cases' AND date IS NOT NULL AND country IS NOT NULL
  GROUP BY country, date)
SELECT country, date, CAST(SUM(cases) OVER w AS BIGINT) AS cases_14_day,
       CAST(SUM(cases) OVER w AS DOUBLE) * 100000.0 / CAST(NULLIF(population, 0) AS DOUBLE) AS rate_14_day,
       feed_rate_14_day
FROM d
WINDOW w AS (PARTITION BY country ORDER BY date RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW)
"""

WEEKLY_POSITIVITY_SQL = """
WITH t AS (
  SELECT country, """ + _WEEK_KEY_SQL + """ AS year_week, new_cases,
         CASE WHEN regexp_full_match(trim(tests_done, ' '), '[0-9]+')
              THEN TRY_CAST(trim(tests_done, ' ') AS BIGINT) END AS tests, positivity_rate
  FROM testing_reports WHERE level = 'national')
SELECT country, year_week, CAST(SUM(new_cases) AS BIGINT) AS new_cases, CAST(SUM(tests) AS BIGINT) AS tests_done,
       CASE WHEN SUM(tests) > 0 THEN CAST(SUM(new_cases) AS DOUBLE) * 100.0 / CAST(SUM(tests) AS DOUBLE) END
         AS positivity_rate,
       CAST((2 * CAST(SUM(CAST(positivity_rate AS DECIMAL(18,6))) * 1000000 AS HUGEINT) + COUNT(positivity_rate))
              // NULLIF(2 * COUNT(positivity_rate), 0) AS DOUBLE) / 1000000.0 AS feed_positivity_rate
FROM t WHERE year_week IS NOT NULL
GROUP BY country, year_week
"""

MEASURES_IN_FORCE_SPANS_SQL = """
WITH v AS (
  SELECT DISTINCT country, Response_measure, date_start AS f, COALESCE(date_end, DATE '2022-12-31') AS t
  FROM response_measures
  WHERE date_start IS NOT NULL AND (date_end IS NULL OR date_end >= date_start)
    AND COALESCE(date_end, DATE '2022-12-31') >= date_start),
o AS (
  SELECT *, MAX(t) OVER (PARTITION BY country, Response_measure ORDER BY f, t
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM v),
g AS (
  SELECT *, SUM(CASE WHEN prev_end IS NULL OR f > prev_end + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY country, Response_measure ORDER BY f, t ROWS UNBOUNDED PRECEDING) AS island
  FROM o)
SELECT country, Response_measure, MIN(f) AS span_start, MAX(t) AS span_end, CAST(COUNT(*) AS BIGINT) AS intervals
FROM g GROUP BY country, Response_measure, island
"""

CASES_WEEKLY_CHANGE_SQL = """
WITH wk AS (SELECT year_week, MIN(date) AS week_start FROM calendar_days GROUP BY year_week),
w AS (
  SELECT r.country, k.year_week,
         CAST(SUM(CASE WHEN indicator = 'confirmed cases' THEN daily_count END) AS BIGINT) AS confirmed_cases,
         CAST(SUM(CASE WHEN indicator = 'deaths' THEN daily_count END) AS BIGINT) AS deaths
  FROM case_reports r JOIN calendar_days k ON r.date = k.date
  WHERE r.country IS NOT NULL
  GROUP BY r.country, k.year_week),
x AS (SELECT w.*, wk.week_start FROM w JOIN wk USING (year_week))
SELECT c.country, c.year_week, c.week_start AS week_start_date, c.confirmed_cases, c.deaths,
       p.confirmed_cases AS previous_confirmed_cases, p.deaths AS previous_deaths,
       c.confirmed_cases - p.confirmed_cases AS confirmed_change, c.deaths - p.deaths AS deaths_change
FROM x c LEFT JOIN x p ON p.country = c.country AND p.week_start + 7 = c.week_start
"""

HOSPITAL_WEEKLY_FROM_DAILY_SQL = """
WITH d AS (
  SELECT country, date,
         SUM(CASE WHEN indicator = 'Daily hospital occupancy' THEN value END) AS h,
         SUM(CASE WHEN indicator = 'Daily ICU occupancy' THEN value END) AS i
  FROM hospital_reports
  WHERE date IS NOT NULL AND indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy')
  GROUP BY country, date)
SELECT d.country, k.year_week, MIN(d.date) AS first_reported_date,
       CAST(COUNT(h) AS BIGINT) AS hospital_days, AVG(h) AS mean_hospital_occupancy, MAX(h) AS peak_hospital_occupancy,
       CAST(COUNT(i) AS BIGINT) AS icu_days, AVG(i) AS mean_icu_occupancy, MAX(i) AS peak_icu_occupancy
FROM d JOIN calendar_days k ON d.date = k.date
GROUP BY d.country, k.year_week
"""

TESTING_SUBNATIONAL_COVERAGE_SQL = """
WITH t AS (
  SELECT country, """ + _WEEK_KEY_SQL + """ AS week_key, level, region,
         CASE WHEN regexp_full_match(trim(tests_done, ' '), '[0-9]+')
              THEN TRY_CAST(trim(tests_done, ' ') AS BIGINT) END AS tests
  FROM testing_reports WHERE level IN ('national', 'subnational')),
w AS (
  SELECT country, week_key AS year_week,
         CAST(SUM(CASE WHEN level = 'national' THEN tests END) AS BIGINT) AS national_tests,
         CAST(SUM(CASE WHEN level = 'subnational' THEN tests END) AS BIGINT) AS subnational_tests,
         CAST(COUNT(DISTINCT CASE WHEN level = 'subnational' THEN region END) AS BIGINT) AS subregions_reporting
  FROM t WHERE week_key IS NOT NULL
  GROUP BY country, week_key)
SELECT *, CASE WHEN national_tests > 0
               THEN CAST(subnational_tests AS DOUBLE) / CAST(national_tests AS DOUBLE) END AS coverage_ratio
FROM w
"""
