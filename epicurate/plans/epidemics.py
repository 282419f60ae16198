"""The course of each country's epidemic: phases of steady growth or decline, and the daily reproduction number.

Spark reduces the feed to one number a country and day or week.  What Python
adds is arithmetic over one country's weeks or a batch of days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicurate.plans.panel import clean_name, current_cases
from epicurate.sources.feeds import Feeds

#: Cuts whose costs differ by less count as equal.
SAME_COST = 1e-9
#: Half-width of the integration range, as an exponent: density below e^-40 of its peak is left out.
NEGLIGIBLE = 40.0


def daily_confirmed_cases(cases: DataFrame, countries: DataFrame, calendar: DataFrame) -> DataFrame:
    """``country, date, confirmed_cases`` of the country-day panel, for the days that have a number."""
    known = countries.where("country IS NOT NULL").select(clean_name("country").alias("country")).distinct()
    daily = current_cases(cases).groupBy("country", "date").agg(F.sum("confirmed_cases").alias("confirmed_cases"))
    return daily.where("confirmed_cases IS NOT NULL").join(known, "country", "left_semi").join(calendar, "date", "left_semi")


def line_fits(x: np.ndarray, y: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared residuals and slopes of the least-squares lines through ``start``..``end``, for every ``end``."""
    u, v, n = x[start:] - x[start], y[start:] - y[start], np.arange(1, len(x) - start + 1)
    su, sv = np.cumsum(u), np.cumsum(v)
    uu, uv, vv = np.cumsum(u * u) - su * su / n, np.cumsum(u * v) - su * sv / n, np.cumsum(v * v) - sv * sv / n
    slope = np.divide(uv, uu, out=np.zeros_like(uv), where=uu > 0)
    return np.maximum(vv - slope * uv, 0.0), slope


def cheapest_phases(x: np.ndarray, y: np.ndarray, shortest: int = 4, price: float = 1.0) -> list[tuple[int, int, float]]:
    """``(first, last, slope)`` of the phases that cost least: ``price`` each, plus the squared residuals of its line.

    The cheapest rest from every point on is known before any phase that ends
    there is priced, so all possible cuts are weighed.  Among equal costs, earlier phases are longer.
    """
    n = len(x)
    if n < shortest:
        return []
    fits = [line_fits(x, y, i) for i in range(n)]
    rest = np.full(n + 1, np.inf)
    rest[n] = 0.0
    for i in range(n - shortest, -1, -1):
        rest[i] = np.min(price + fits[i][0][shortest - 1:] + rest[i + shortest:])
    phases, start, spent = [], 0, 0.0
    while start < n:
        residuals, slopes = fits[start]
        total = spent + price + residuals[shortest - 1:] + rest[start + shortest:]
        length = shortest + int(np.flatnonzero(total <= rest[0] + SAME_COST)[-1])
        phases.append((start, start + length - 1, float(slopes[length - 1])))
        spent += price + residuals[length - 1]
        start += length
    return phases


def epidemic_phases(cases: DataFrame, countries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Phases of at least four weeks in which a country's weekly cases grow or shrink at a steady rate.

    ``weekly_growth`` is the slope of the logarithm of weekly cases.  Weeks
    without positive cases are left out, but still take their time.
    """
    weekly = daily_confirmed_cases(cases, countries, calendar).groupBy("country", F.trunc("date", "week").alias("week")).agg(
        F.sum("confirmed_cases").alias("confirmed_cases")).where("confirmed_cases > 0")

    def phases(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week", ignore_index=True)
        x = weeks["number"].to_numpy("float64")
        found = cheapest_phases(x, np.log(weeks["confirmed_cases"].to_numpy("float64")))
        return pd.DataFrame(
            [(weeks["country"][a], weeks["week"][a], weeks["week"][b], slope, int(weeks["confirmed_cases"][a:b + 1].sum())) for a, b, slope in found],
            columns=["country", "first_week", "last_week", "weekly_growth", "confirmed_cases"])

    return weekly.withColumn("number", F.unix_date("week") / 7).groupBy("country").applyInPandas(
        phases, "country string, first_week date, last_week date, weekly_growth double, confirmed_cases long")


def gamma_quantile(shape: np.ndarray, probability: float, nodes: int = 96, steps: int = 60) -> np.ndarray:
    """Quantiles of gamma distributions with rate 1 and shapes of 1 or more.

    Works on the logarithm of the value over its shape, where the density is smooth:
    Gauss-Legendre sums on both sides of a guess give its probability, and
    Newton steps, kept within the bracket found so far, move it.
    """
    point, weight = np.polynomial.legendre.leggauss(nodes)
    point, weight = (point + 1) / 2, weight / 2
    a = np.asarray(shape, "float64")

    def density(v: np.ndarray, a: np.ndarray) -> np.ndarray:
        return np.exp(a * (v - np.expm1(v)))

    def mass(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        width = high - low
        return width * (density(low[:, None] + width[:, None] * point, a[:, None]) @ weight)

    reach = np.sqrt(2 * NEGLIGIBLE / a) + NEGLIGIBLE / a
    lowest, highest = -reach, np.log1p(reach)
    low, high, v = lowest.copy(), highest.copy(), np.zeros_like(a)
    for _ in range(steps):
        below, above = mass(lowest, v), mass(v, highest)
        excess = below - probability * (below + above)
        low, high = np.where(excess < 0, v, low), np.where(excess < 0, high, v)
        moved = v - excess / np.maximum(density(v, a), 1e-300)
        moved = np.where((moved >= low) & (moved <= high), moved, (low + high) / 2)
        done = np.all(np.abs(moved - v) <= 1e-11 * reach)
        v = moved
        if done:
            break
    return a * np.exp(v)


@F.pandas_udf(T.StructType([T.StructField("r_low", T.DoubleType()), T.StructField("r_high", T.DoubleType())]))
def _central_range(shape: pd.Series, rate: pd.Series) -> pd.DataFrame:
    a, b = shape.to_numpy("float64"), rate.to_numpy("float64")
    return pd.DataFrame({"r_low": gamma_quantile(a, 0.025) / b, "r_high": gamma_quantile(a, 0.975) / b})


def infection_weights(longest: int = 20, scale: float = 2.5) -> list[float]:
    """Share of a case's infections that show after 1, 2, ... ``longest`` days."""
    raw = [s * np.exp(-s / scale) for s in range(1, longest + 1)]
    return [float(w / sum(raw)) for w in raw]


def reproduction_number_daily(cases: DataFrame, countries: DataFrame, calendar: DataFrame, week: int = 7) -> DataFrame:
    """How many people each case infects, per country and day, with the range that holds it with 95 % probability.

    Compares the cases of the last ``week`` days with the pressure of the cases
    before them.  A day's estimate uses no later count.  Days without a number, or with a
    negative one, count as 0.
    """
    series = daily_confirmed_cases(cases, countries, calendar)
    weights = infection_weights()
    history = len(weights) + week - 1
    days = series.groupBy("country").agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        "country", "first", F.explode(F.sequence("first", "last")).alias("date"))
    filled = days.join(series, ["country", "date"], "left").withColumn("cases", F.greatest(F.coalesce("confirmed_cases", F.lit(0)), F.lit(0)))
    order = Window.partitionBy("country").orderBy("date")
    # The pressure on a week: each earlier day weighs in on up to seven days.
    reach = np.convolve(weights, np.ones(week))
    pressure = sum((F.lit(float(w)) * F.coalesce(F.lag("cases", gap).over(order), F.lit(0)) for gap, w in enumerate(reach, 1)), F.lit(0.0))
    sums = filled.select("country", "first", "date", (1 + F.sum("cases").over(order.rowsBetween(1 - week, 0))).cast("double").alias("shape"), (0.2 + pressure).alias("rate"))
    rated = sums.where(F.datediff("date", "first") >= history).withColumn("range", _central_range("shape", "rate"))
    return rated.select("country", "date", (F.col("shape") / F.col("rate")).alias("r_mean"), "range.r_low", "range.r_high")


def epidemic_phases_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return epidemic_phases(f.cases(with_arrival=True), f.countries(), f.calendar())


def reproduction_number_daily_query(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return reproduction_number_daily(f.cases(with_arrival=True), f.countries(), f.calendar())
