"""One cleaned row per country and day across the feeds, as models need it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epicurate import functions as X
from epicurate.operators.intervals import in_force_per_day
from epicurate.sources.feeds import Feeds


def clean_name(country: Column | str) -> Column:
    """A country name without surrounding spaces, in upper case."""
    return F.upper(F.trim(country))


def current_cases(cases: DataFrame) -> DataFrame:
    """``country, date, source, confirmed_cases, deaths`` by cleaned country name, each as last sent.

    Rows alike in these keys and the indicator count as one: the last to
    arrive, among equals the larger count.
    """
    def last_sent(indicator: str) -> Column:
        return X.packed_count(F.max(F.when(F.col("indicator") == indicator, X.arrival_and_count("published_at", "daily_count"))))

    return cases.groupBy(clean_name("country").alias("country"), "date", "source").agg(
        last_sent(X.CONFIRMED_CASES).alias("confirmed_cases"), last_sent(X.DEATHS).alias("deaths"))


def _current_hospital(hospital: DataFrame) -> DataFrame:
    """``country, date, source, hospital_occupancy, icu_occupancy``, each as last sent."""
    def last_sent(indicator: str) -> Column:
        return F.max(F.when(F.col("indicator") == indicator, F.struct("published_at", "value")))["value"]

    return hospital.groupBy(clean_name("country").alias("country"), "date", "source").agg(
        last_sent("Daily hospital occupancy").alias("hospital_occupancy"), last_sent("Daily ICU occupancy").alias("icu_occupancy"))


def country_day_panel(cases: DataFrame, hospital: DataFrame, measures: DataFrame, countries: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per lookup country and calendar day, reported or not.

    Country names are compared without surrounding spaces and in upper case.
    A resent row replaces the one it repeats.  Sums are NULL where no source
    has a value; ``active_measures`` is 0 where none is in force.

    Each feed is reduced to country-days by itself.  The results are stacked on the
    grid and added up once, so no feed is joined to another.
    """
    first_day, last_day = calendar.agg(F.min("date"), F.max("date")).first()
    days = calendar.where("date IS NOT NULL").agg(F.collect_set("date")).scalar()
    grid = countries.where("country IS NOT NULL").select(clean_name("country").alias("country")).distinct().select(
        "country", F.explode(days).alias("date"), F.lit(True).alias("known"))
    parts = [grid]
    for feed, values in ((current_cases(cases), ["confirmed_cases", "deaths"]), (_current_hospital(hospital), ["hospital_occupancy", "icu_occupancy"])):
        parts.append(feed.groupBy("country", "date").agg(*(F.sum(value).alias(value) for value in values)))
    if first_day is not None:
        named = measures.where("country IS NOT NULL").withColumn("country", clean_name("country"))
        parts.append(in_force_per_day(named, "country", "Response_measure", "date_start", "date_end", first_day, last_day, "active_measures"))
    else:
        parts.append(grid.select("country", "date", F.lit(0).alias("active_measures")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    sums = [F.sum(value).alias(value) for value in ("confirmed_cases", "deaths", "hospital_occupancy", "icu_occupancy")]
    return stacked.groupBy("country", "date").agg(
        F.max("known").alias("known"), *sums, F.coalesce(F.sum("active_measures"), F.lit(0)).alias("active_measures"),
    ).where("known").drop("known")


def country_day_panel_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return country_day_panel(f.cases(with_arrival=True), f.hospital(with_arrival=True), f.measures(), f.countries(), f.calendar())


COUNTRY_DAY_PANEL_SQL = """
WITH grid AS (
  SELECT DISTINCT upper(trim(l.country)) AS country, c.date FROM country_lookup l, calendar_days c WHERE l.country IS NOT NULL
), cases AS (
  SELECT country, date,
         CAST(SUM(daily_count) FILTER (indicator = 'confirmed cases') AS BIGINT) AS confirmed_cases,
         CAST(SUM(daily_count) FILTER (indicator = 'deaths') AS BIGINT) AS deaths
  FROM (SELECT * REPLACE (upper(trim(country)) AS country) FROM case_reports
        QUALIFY row_number() OVER (PARTITION BY upper(trim(country)), indicator, date, source
                                   ORDER BY published_at DESC, daily_count DESC NULLS LAST) = 1)
  GROUP BY country, date
), hospital AS (
  SELECT country, date,
         SUM(value) FILTER (indicator = 'Daily hospital occupancy') AS hospital_occupancy,
         SUM(value) FILTER (indicator = 'Daily ICU occupancy') AS icu_occupancy
  FROM (SELECT * REPLACE (upper(trim(country)) AS country) FROM hospital_reports
        QUALIFY row_number() OVER (PARTITION BY upper(trim(country)), indicator, date, source
                                   ORDER BY published_at DESC, value DESC NULLS LAST) = 1)
  GROUP BY country, date
), measures AS (
  SELECT g.country, g.date, COUNT(DISTINCT m.Response_measure) AS active_measures
  FROM grid g JOIN response_measures m
    ON upper(trim(m.country)) = g.country AND m.date_start <= g.date AND (m.date_end IS NULL OR m.date_end >= g.date)
  GROUP BY g.country, g.date
)
SELECT g.country, g.date, confirmed_cases, deaths, hospital_occupancy, icu_occupancy,
       COALESCE(active_measures, 0) AS active_measures
FROM grid g LEFT JOIN cases USING (country, date) LEFT JOIN hospital USING (country, date) LEFT JOIN measures USING (country, date)
"""
