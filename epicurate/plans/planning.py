"""Comparisons between countries for capacity planning: how hospital load
follows cases, and how heavy the burden is beside the share of older people.

Each feed is reduced to one row per country and day, or per country, before
any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicurate import functions as X
from epicurate.plans.curated import population_shares
from epicurate.sources.feeds import Feeds

#: Correlations this close count as equal.
SAME_CORRELATION = 1e-9


def cases_hospital_lag(cases: DataFrame, hospital: DataFrame, max_lag: int = 42, min_days: int = 30) -> DataFrame:
    """Per country, the days by which hospital occupancy best follows confirmed cases.

    Every day's cases are set beside the occupancy of each of the next
    ``max_lag`` days; the lag of greatest correlation wins, the shortest among
    equals.  Lags with fewer than ``min_days`` pairs, or with a constant side,
    have no correlation; a country without any gets NULLs.
    """
    def daily(feed: DataFrame, indicator: str, value: str, name: str) -> DataFrame:
        rows = feed.where((F.col("indicator") == indicator) & F.col("country").isNotNull() & F.col("date").isNotNull())
        return rows.groupBy("country", "date").agg(F.sum(value).cast("double").alias(name)).where(F.col(name).isNotNull())

    c = daily(cases, X.CONFIRMED_CASES, "daily_count", "cases")
    h = daily(hospital, X.DAILY_INDICATORS[0], "value", "occupancy")
    lagged = c.select("country", "date", "cases", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days")).select(
        "country", F.date_add("date", F.col("lag_days")).alias("date"), "lag_days", "cases")
    # corr() itself fails on a constant side.
    correlation = F.try_divide(F.covar_pop("cases", "occupancy"), F.stddev_pop("cases") * F.stddev_pop("occupancy"))
    varies = (F.min("cases") < F.max("cases")) & (F.min("occupancy") < F.max("occupancy"))
    per_lag = lagged.join(h, ["country", "date"]).groupBy("country", "lag_days").agg(
        correlation.alias("correlation"), F.count("*").alias("day_count"), varies.alias("varies"),
    ).where(F.col("varies") & (F.col("day_count") >= min_days))
    near_best = F.col("correlation") >= F.max("correlation").over(Window.partitionBy("country")) - SAME_CORRELATION
    best = per_lag.withColumn("near_best", near_best).where("near_best").groupBy("country").agg(
        F.min(F.struct("lag_days", "correlation", "day_count")).alias("best"))
    both = c.select("country").distinct().join(h.select("country").distinct(), "country")
    return both.join(best, "country", "left").select("country", "best.lag_days", "best.correlation", "best.day_count")


def country_burden_profile(cases: DataFrame, population: DataFrame, countries: DataFrame, year: int = 2019) -> DataFrame:
    """Share of people over 65 beside all cases and deaths per 100,000, per known country.

    Rates use the lookup's population and are NULL where it is missing or not
    positive; the share is NULL unless both of its age bands have a number.
    """
    bands = [F.sum(F.when(F.col("age_group") == band, F.col("percentage"))) for band in ("Y65_79", "Y80_MAX")]
    shares = population_shares(population, year).groupBy(F.col("geo").alias("country_code_2_digit")).agg(
        (bands[0] + bands[1]).cast("decimal(14,2)").alias("share_65_plus"))
    totals = cases.where(F.col("indicator").isin(X.CONFIRMED_CASES, X.DEATHS)).groupBy("country").agg(*[
        F.sum(F.when(F.col("indicator") == indicator, F.col("daily_count"))).alias(name)
        for indicator, name in ((X.CONFIRMED_CASES, "confirmed_cases"), (X.DEATHS, "deaths"))])
    known = countries.where(F.col("country").isNotNull()).select("country", "country_code_2_digit", "population").distinct()

    def rate(name: str) -> F.Column:
        return F.when(F.col("population") > 0, (F.col(name) * 100_000).cast("double") / F.col("population"))

    return known.join(totals, "country", "left").join(shares, "country_code_2_digit", "left").select(
        "country", "country_code_2_digit", "population", "share_65_plus", "confirmed_cases", "deaths",
        rate("confirmed_cases").alias("cases_per_100k"), rate("deaths").alias("deaths_per_100k"))


def cases_hospital_lag_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return cases_hospital_lag(f.cases(), f.hospital())


def country_burden_profile_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return country_burden_profile(f.cases(), f.population(), f.countries())


# SQL statements (DuckDB dialect) of what the queries above return

CASES_HOSPITAL_LAG_SQL = """
WITH c AS (
  SELECT country, date, CAST(SUM(daily_count) AS DOUBLE) AS v FROM case_reports
  WHERE indicator = 'confirmed cases' AND country IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL HAVING SUM(daily_count) IS NOT NULL),
h AS (
  SELECT country, date, SUM(value) AS v FROM hospital_reports
  WHERE indicator = 'Daily hospital occupancy' AND country IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL HAVING SUM(value) IS NOT NULL),
lags AS (
  SELECT c.country, l.lag, corr(c.v, h.v) AS r, COUNT(*) AS n
  FROM c CROSS JOIN (SELECT CAST(unnest(range(43)) AS INTEGER) AS lag) l
  JOIN h ON h.country = c.country AND h.date = c.date + l.lag
  GROUP BY ALL HAVING COUNT(*) >= 30 AND MIN(c.v) < MAX(c.v) AND MIN(h.v) < MAX(h.v)),
best AS (
  SELECT * FROM lags QUALIFY r >= MAX(r) OVER (PARTITION BY country) - 1e-9),
first_best AS (
  SELECT * FROM best QUALIFY ROW_NUMBER() OVER (PARTITION BY country ORDER BY lag) = 1)
SELECT b.country, f.lag AS lag_days, f.r AS correlation, f.n AS day_count
FROM (SELECT country FROM c INTERSECT SELECT country FROM h) b LEFT JOIN first_best f USING (country)
"""

COUNTRY_BURDEN_PROFILE_SQL = """
WITH shares AS (
  SELECT CASE WHEN len(string_split(packed_key, ',')) >= 2 THEN string_split(packed_key, ',')[2] END AS geo,
         replace(split_part(packed_key, ',', 1), 'PC_', '') AS band,
         TRY_CAST(regexp_replace(y2019, '[a-z]', '', 'g') AS DECIMAL(4,2)) AS pct
  FROM population_age),
older AS (
  SELECT geo, CAST(SUM(pct) FILTER (band = 'Y65_79') + SUM(pct) FILTER (band = 'Y80_MAX') AS DECIMAL(14,2)) AS share
  FROM shares GROUP BY geo),
totals AS (
  SELECT country, CAST(SUM(daily_count) FILTER (indicator = 'confirmed cases') AS BIGINT) AS c,
         CAST(SUM(daily_count) FILTER (indicator = 'deaths') AS BIGINT) AS d
  FROM case_reports GROUP BY country)
SELECT k.country, k.country_code_2_digit, k.population, o.share AS share_65_plus, t.c AS confirmed_cases, t.d AS deaths,
       CASE WHEN k.population > 0 THEN CAST(t.c * 100000 AS DOUBLE) / k.population END AS cases_per_100k,
       CASE WHEN k.population > 0 THEN CAST(t.d * 100000 AS DOUBLE) / k.population END AS deaths_per_100k
FROM (SELECT DISTINCT country, country_code_2_digit, population FROM country_lookup WHERE country IS NOT NULL) k
LEFT JOIN totals t USING (country) LEFT JOIN older o ON o.geo = k.country_code_2_digit
"""
