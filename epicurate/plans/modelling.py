"""Models learned from the feeds: hospital load two weeks ahead, and case growth under response measures.

Both fit least squares from sums of products that Spark adds up, so their cost
is one aggregation of country-days or country-weeks, and what is solved
afterwards is as small as the number of features.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epicurate import functions as X
from epicurate.config import shared_root
from epicurate.operators.intervals import in_force_spans
from epicurate.sources.feeds import Feeds

#: An open measure stays in force.
FOREVER = _dt.date(9999, 1, 1)
#: Weight of the pull towards no trend, as a share of the squared level.
RIDGE = 1e-3


def hospital_occupancy_forecast(hospital: DataFrame, countries: DataFrame, days_ahead: int = 14, week: int = 7) -> DataFrame:
    """Occupancy of each of the next ``days_ahead`` days, forecast from every country's last reported day of each month.

    The forecast is ``a * level + b * trend``: the mean of the last ``week``
    days, and its change from the ``week`` before.  For every day ahead and every origin
    date, ``a`` and ``b`` are fitted to all countries' days that were over by then.  The sums
    behind the fit are kept per day and run up over time, so no origin sees a
    later row and none adds up the history again.

    Repeated rows of ``hospital`` count once.  Before there is anything to
    learn from, the level itself is the forecast.
    """
    known = countries.where("country IS NOT NULL").select("country").distinct()
    rows = hospital.where((F.col("indicator") == "Daily hospital occupancy") & F.col("date").isNotNull()).distinct()
    daily = rows.join(known, "country", "left_semi").groupBy("country", "date").agg(F.sum("value").alias("occupancy")).where("occupancy IS NOT NULL")
    by_day = Window.partitionBy("country").orderBy(F.unix_date("date"))
    level = F.avg("occupancy").over(by_day.rangeBetween(1 - week, 0))
    earlier = F.avg("occupancy").over(by_day.rangeBetween(1 - 2 * week, -week))
    shared_root(hospital.sparkSession)
    series = daily.select("country", "date", "occupancy", level.alias("level"), F.coalesce(level - earlier, F.lit(0.0)).alias("trend")).checkpoint()

    ahead = F.explode(F.sequence(F.lit(1), F.lit(days_ahead))).alias("ahead")
    month = Window.partitionBy("country", F.trunc("date", "month")).orderBy(F.desc("date"))
    origins = series.withColumn("newest", F.row_number().over(month)).where("newest = 1").select(
        "country", F.col("date").alias("origin_date"), "occupancy", "level", "trend", ahead)

    outcome = series.select("country", "date", F.col("occupancy").alias("y"))
    pairs = series.select("country", "date", "level", "trend", ahead).withColumn("date", F.expr("date_add(date, ahead)")).join(outcome, ["country", "date"])
    products = {"ll": "level * level", "lt": "level * trend", "tt": "trend * trend", "ly": "level * y", "ty": "trend * y"}
    sums = pairs.groupBy("ahead", "date").agg(*(F.sum(F.expr(product)).alias(name) for name, product in products.items()))
    asked = origins.select("ahead", F.col("origin_date").alias("date"), F.lit(True).alias("asked")).distinct()
    so_far = Window.partitionBy("ahead").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    fits = asked.join(sums, ["ahead", "date"], "full").select(
        "ahead", F.col("date").alias("origin_date"), "asked", *(F.coalesce(F.sum(name).over(so_far), F.lit(0.0)).alias(name) for name in products)).where("asked")
    fits = fits.withColumn("tt", F.col("tt") + RIDGE * F.col("ll")).withColumn("det", F.expr("ll * tt - lt * lt"))
    solvable = F.col("det") > 1e-9 * F.col("ll") * F.col("tt")
    fits = fits.select("ahead", "origin_date",
                       F.when(solvable, F.expr("(ly * tt - ty * lt) / det")).otherwise(1.0).alias("a"),
                       F.when(solvable, F.expr("(ty * ll - ly * lt) / det")).otherwise(0.0).alias("b"))
    return origins.join(fits, ["ahead", "origin_date"]).select(
        "country", "origin_date", F.expr("date_add(origin_date, ahead)").alias("date"), F.col("occupancy").alias("last_occupancy"),
        F.greatest(F.lit(0.0), F.expr("a * level + b * trend")).alias("predicted_occupancy"))


def weekly_growth(cases: DataFrame) -> DataFrame:
    """``country, week, growth``: the logarithm of a week's confirmed cases over those of the week before.

    Only pairs of whole weeks count: seven days with a number, and a positive
    sum.  ``week`` is the Monday.
    """
    rows = cases.where((F.col("indicator") == X.CONFIRMED_CASES) & F.col("country").isNotNull() & F.col("date").isNotNull() & F.col("daily_count").isNotNull())
    daily = rows.groupBy("country", "date").agg(F.sum("daily_count").alias("cases"))
    weeks = daily.groupBy("country", F.trunc("date", "week").alias("week")).agg(F.sum("cases").alias("cases"), F.count("*").alias("days")).where("days = 7 AND cases > 0")
    order = Window.partitionBy("country").orderBy("week")
    before = F.when(F.lag("week").over(order) == F.date_sub("week", 7), F.lag("cases").over(order))
    return weeks.select("country", "week", F.log(F.col("cases") / before).alias("growth")).where("growth IS NOT NULL")


def _term(kind: str, name: Column, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"), value.cast("double").alias("value"))


def measure_growth_effects(cases: DataFrame, measures: DataFrame) -> DataFrame:
    """How much the weekly growth of cases differs while each response measure is in force, all weighed together.

    A ridge regression of ``weekly_growth`` on one column per measure (1 if it is in force on the
    week's Monday) and a free intercept; the penalty is 1 per squared effect.
    Spark adds up the products of all pairs of columns in one aggregation.
    The driver gets one number a pair of measures and solves for the effects.
    """
    spans = in_force_spans(measures.where("country IS NOT NULL AND Response_measure IS NOT NULL"), "country", "Response_measure", "date_start", "date_end", FOREVER)
    growth = weekly_growth(cases)
    in_force = (growth["country"] == spans["country"]) & growth["week"].between(spans["span_start"], spans["span_end"])
    observed = growth.join(spans, in_force, "left").groupBy(growth["country"], "week", "growth").agg(F.collect_set("Response_measure").alias("active"))
    terms = F.concat(
        F.array(_term("one", F.lit(None), F.lit(1)), _term("growth", F.lit(None), F.col("growth"))),
        F.transform("active", lambda name: _term("measure", name, F.lit(1))))
    pairs = observed.select(terms.alias("terms")).select("terms", F.explode("terms").alias("a")).select("a", F.explode("terms").alias("b"))
    products = pairs.groupBy("a.kind", "a.name", F.col("b.kind").alias("other_kind"), F.col("b.name").alias("other_name")).agg(
        F.sum(F.col("a.value") * F.col("b.value")).alias("total")).collect()

    names = [row[0] for row in measures.where("Response_measure IS NOT NULL").select("Response_measure").distinct().collect()]
    place = {("one", None): 0} | {("measure", name): k + 1 for k, name in enumerate(names)} | {("growth", None): len(names) + 1}
    matrix = np.zeros((len(place), len(place)))
    for row in products:
        matrix[place[row.kind, row.name], place[row.other_kind, row.other_name]] = row.total
    penalty = np.diag([0.0] + [1.0] * len(names))
    effects = np.linalg.solve(matrix[:-1, :-1] + penalty, matrix[:-1, -1]) if matrix[0, 0] else np.zeros(len(names) + 1)
    return measures.sparkSession.createDataFrame(
        [(name, float(effects[k + 1]), int(matrix[k + 1, k + 1])) for k, name in enumerate(names)],
        "Response_measure string, growth_effect double, week_count long")


def hospital_occupancy_forecast_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return hospital_occupancy_forecast(f.hospital(with_arrival=True), f.countries())


def measure_growth_effects_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return measure_growth_effects(f.cases(), f.measures())
