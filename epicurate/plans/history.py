"""What was known when: past states of the daily table, the figures behind
earlier decisions, and the counts still to come for the latest days.

Every result for a day uses only rows published by then, so a later run of
the same job returns the same past.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicurate import functions as X
from epicurate.config import Layout, new_work_dir
from epicurate.plans.curated import european_cases
from epicurate.plans.panel import clean_name
from epicurate.sinks import files
from epicurate.sources.feeds import Feeds

GROUP = ["country", "country_code", "population", "source", "reported_date"]


def cases_deaths_history(cases: DataFrame, continent: str = "Europe") -> DataFrame:
    """Every past state of the daily cases and deaths table, with the days it was valid.

    Sums run up over the UTC days of publication.  Days that leave a
    group's sums as they were open no new state.  The latest state has no
    ``valid_to``.
    """
    def total(indicator: str) -> Column:
        return F.sum(F.when(F.col("indicator") == indicator, F.col("daily_count")))

    rows = european_cases(cases, continent).withColumnRenamed("date", "reported_date")
    arrivals = rows.groupBy(*GROUP, X.utc_date("published_at").alias("valid_from")).agg(
        total(X.CONFIRMED_CASES).alias("confirmed_cases"), total(X.DEATHS).alias("deaths"))
    order = Window.partitionBy(*GROUP).orderBy("valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = arrivals.withColumns({name: F.sum(name).over(so_far) for name in ("confirmed_cases", "deaths")})
    state = F.struct("confirmed_cases", "deaths")
    changed = states.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(order))).where("changed")
    return changed.select(*GROUP, "confirmed_cases", "deaths", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"))


def as_known_on(history: DataFrame, day: _dt.date) -> DataFrame:
    """The daily table as it stood at the end of ``day``."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day)))
    return history.where(valid).drop("valid_from", "valid_to")


def build_cases_deaths_history(feeds: Feeds, layout: Layout) -> str:
    """Store the history as a curated table; returns its path.  A rerun replaces it by the same rows."""
    path = layout.curated_path("cases_deaths_history")
    files.write_curated(cases_deaths_history(feeds.cases(with_arrival=True)), path, layout.fmt, ["reported_date", "country"])
    return path


def cases_known_at_measure_start(cases: DataFrame, measures: DataFrame, days: int = 14) -> DataFrame:
    """Cases of the ``days`` days before each response measure, as known when it began and as known now.

    Of rows alike in country, day and source, the last to arrive counts, among
    equals the larger count.  A correction therefore replaces a figure from the
    day it was published.  Each replacement is kept as the difference it makes, and
    differences add up over all sources before measures are looked at.
    """
    day = ["country", "date"]
    rows = cases.where((F.col("indicator") == X.CONFIRMED_CASES) & F.col("country").isNotNull() & F.col("date").isNotNull())
    sent = rows.groupBy(clean_name("country").alias("country"), "date", "source", X.utc_date("published_at").alias("published")).agg(
        X.packed_count(F.max(X.arrival_and_count("published_at", "daily_count"))).alias("cases"))
    before = F.lag("cases").over(Window.partitionBy(*day, "source").orderBy("published"))
    changes = sent.select(
        *day, "published", (F.coalesce("cases", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("cases"),
        (F.col("cases").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("counts"),
    ).groupBy(*day, "published").agg(F.sum("cases").alias("cases"), F.sum("counts").alias("counts"))

    begun = measures.where("country IS NOT NULL AND Response_measure IS NOT NULL AND date_start IS NOT NULL").select(
        clean_name("country").alias("country"), "Response_measure", "date_start").distinct()
    window = begun.select("country", "date_start").distinct().select(
        "*", F.explode(F.sequence(F.date_sub("date_start", days), F.date_sub("date_start", 1))).alias("date"))
    known = F.col("published") < F.col("date_start")

    def total(rows: Column) -> Column:
        return F.when(F.sum(F.when(rows, F.col("counts"))) > 0, F.sum(F.when(rows, F.col("cases"))))

    figures = window.join(changes, day).groupBy("country", "date_start").agg(
        total(known).alias("cases_known"), total(F.lit(True)).alias("cases_final"))
    return begun.join(figures, ["country", "date_start"], "left").select(
        "country", "Response_measure", "date_start", "cases_known", "cases_final")


def _shares_to_come(source_days: DataFrame, days: int) -> DataFrame:
    """``as_of_date, age, share``: of the source-days not in after ``age`` days, the share that came later.

    ``source_days`` holds each ``country, source, date`` with the day it first ``arrived``.
    A source is expected to report on the day after one it reported.  Such a day
    is learned from at the first month end when it is over ``days`` days old
    and its reports are in, so no month end sees a later row.
    """
    order = Window.partitionBy("country", "source").orderBy("date")
    follows = F.lag("date").over(order) == F.date_sub("date", 1)
    both_in = F.greatest("arrived", F.lag("arrived").over(order))
    # Reports after longer delays are late for every age.
    delay = F.least(F.datediff("arrived", "date"), F.lit(days + 1))
    day_after = source_days.select(F.last_day(F.greatest("arrived", F.date_add("date", days + 2))).alias("as_of_date"), F.lit(None).cast("int").alias("delay"))
    reported = source_days.select(F.last_day(F.greatest(both_in, F.date_add("date", days + 1))).alias("as_of_date"), delay.alias("delay"), follows.alias("follows"))
    counts = day_after.unionByName(reported.where("follows").drop("follows")).groupBy("as_of_date", "delay").agg(F.count("*").alias("n"))
    sums = counts.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(days)))).groupBy("age", "as_of_date").agg(
        F.sum(F.expr("CASE WHEN delay IS NULL THEN n WHEN delay <= age THEN -n ELSE 0 END")).alias("missing"),
        F.sum(F.expr("IF(delay > age, n, 0)")).alias("late"))
    so_far = Window.partitionBy("age").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select("as_of_date", "age", F.coalesce(F.try_divide(F.sum("late").over(so_far), F.sum("missing").over(so_far)), F.lit(0.0)).alias("share"))


def case_counts_nowcast(cases: DataFrame, days: int = 14) -> DataFrame:
    """Confirmed cases of the ``days`` days before each month end: reported by then, and estimated once all have come.

    A source that reports most days, but has sent nothing for the day after one it reported, is expected to
    send its recent mean, if most gaps of that age were filled later.
    Means and shares come from rows known at that month end only.
    """
    rows = cases.where((F.col("indicator") == X.CONFIRMED_CASES) & F.col("country").isNotNull() & F.col("date").isNotNull() & F.col("daily_count").isNotNull())
    sent = rows.groupBy(clean_name("country").alias("country"), "source", "date", X.utc_date("published_at").alias("published")).agg(
        F.sum("daily_count").alias("cases"))
    shares = _shares_to_come(sent.groupBy("country", "source", "date").agg(F.min("published").alias("arrived")), days)

    # The month ends up to 2 * days after a day; a day can precede two of them.
    month_ends = F.array_distinct(F.array(F.last_day("date"), F.last_day(F.date_add("date", 2 * days))))
    age = F.datediff("as_of_date", "date")
    known = sent.withColumn("as_of_date", F.explode(month_ends)).where(age.between(1, 2 * days) & (F.col("published") <= F.col("as_of_date")))
    by_source = known.groupBy("country", "source", "as_of_date", age.alias("age")).agg(F.sum("cases").alias("cases")).groupBy("country", "source", "as_of_date").agg(
        F.map_from_entries(F.collect_list(F.struct("age", "cases"))).alias("reported"), F.avg("cases").alias("level"))
    by_day = by_source.select(
        "country", "as_of_date", "level", "reported", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("age"),
    ).withColumn("cases", F.try_element_at("reported", F.col("age")))
    gap = F.col("cases").isNull() & F.map_contains_key("reported", F.col("age") + 1) & (F.size("reported") > days)
    totals = by_day.groupBy("country", "as_of_date", "age").agg(
        F.sum("cases").alias("cases"), F.sum(F.when(gap, F.greatest("level", F.lit(0.0)))).alias("expected"))
    any_known = F.count("cases").over(Window.partitionBy("country", "as_of_date")) > 0
    reported = F.coalesce("cases", F.lit(0))
    to_come = F.when((F.col("share") > 0.5) & F.col("expected").isNotNull(), F.col("expected")).otherwise(0.0)
    return totals.withColumn("any_known", any_known).where("any_known").join(shares, ["as_of_date", "age"], "left").select(
        "country", "as_of_date", F.date_sub("as_of_date", F.col("age")).alias("date"), reported.alias("reported_count"), (reported + to_come).alias("estimated_count"))


def cases_deaths_history_query(spark: SparkSession, root: str) -> DataFrame:
    layout = Layout.under(new_work_dir(spark, "history"))
    return files.read_curated(spark, build_cases_deaths_history(Feeds(spark, root), layout), layout.fmt)


def cases_known_at_measure_start_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return cases_known_at_measure_start(f.cases(with_arrival=True), f.measures())


def case_counts_nowcast_query(spark: SparkSession, root: str) -> DataFrame:
    return case_counts_nowcast(Feeds(spark, root).cases(with_arrival=True))


# SQL statements (DuckDB dialect) of what the queries above return

CASES_DEATHS_HISTORY_SQL = """
WITH arrived AS (
  SELECT country, country_code, population, source, date AS reported_date, CAST(published_at AS DATE) AS day,
         SUM(daily_count) FILTER (indicator = 'confirmed cases') AS c, SUM(daily_count) FILTER (indicator = 'deaths') AS d
  FROM case_reports WHERE continent = 'Europe' AND country_code IS NOT NULL GROUP BY ALL),
states AS (
  SELECT * REPLACE (CAST(SUM(c) OVER w AS BIGINT) AS c, CAST(SUM(d) OVER w AS BIGINT) AS d), row_number() OVER w AS n FROM arrived
  WINDOW w AS (PARTITION BY country, country_code, population, source, reported_date ORDER BY day)),
changed AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY country, country_code, population, source, reported_date ORDER BY day)
  QUALIFY n = 1 OR c IS DISTINCT FROM lag(c) OVER w OR d IS DISTINCT FROM lag(d) OVER w)
SELECT country, country_code, population, source, reported_date, c AS confirmed_cases, d AS deaths, day AS valid_from,
       lead(day) OVER (PARTITION BY country, country_code, population, source, reported_date ORDER BY day) - 1 AS valid_to
FROM changed
"""

CASES_KNOWN_AT_MEASURE_START_SQL = """
WITH begun AS (
  SELECT DISTINCT upper(trim(country)) AS country, Response_measure, date_start FROM response_measures
  WHERE country IS NOT NULL AND Response_measure IS NOT NULL AND date_start IS NOT NULL),
near AS (
  SELECT b.country, b.date_start, r.date, r.source, r.published_at, r.daily_count, CAST(r.published_at AS DATE) < b.date_start AS known
  FROM (SELECT DISTINCT country, date_start FROM begun) b
  JOIN case_reports r ON upper(trim(r.country)) = b.country AND r.date BETWEEN b.date_start - 14 AND b.date_start - 1
  WHERE r.indicator = 'confirmed cases'),
final AS (
  SELECT country, date_start, CAST(SUM(daily_count) AS BIGINT) AS n
  FROM (SELECT * FROM near QUALIFY row_number() OVER (
    PARTITION BY country, date_start, date, source ORDER BY published_at DESC, daily_count DESC NULLS LAST) = 1) GROUP BY ALL),
known AS (
  SELECT country, date_start, CAST(SUM(daily_count) AS BIGINT) AS n
  FROM (SELECT * FROM near WHERE known QUALIFY row_number() OVER (
    PARTITION BY country, date_start, date, source ORDER BY published_at DESC, daily_count DESC NULLS LAST) = 1) GROUP BY ALL)
SELECT b.country, b.Response_measure, b.date_start, k.n AS cases_known, f.n AS cases_final
FROM begun b LEFT JOIN known k USING (country, date_start) LEFT JOIN final f USING (country, date_start)
"""
