"""Forecasts and measure effects against direct computations."""

from __future__ import annotations

import datetime as dt
import math
import random

import fixtures as fx
import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from epicurate.config import read_table
from epicurate.plans import modelling

DAY = dt.timedelta(1)


def direct_forecast(series, days_ahead=14):
    """``series``: {country: {date: occupancy}}; every fit is summed up from scratch."""
    def features(own, day):
        recent = [own[day - k * DAY] for k in range(7) if day - k * DAY in own]
        earlier = [own[day - k * DAY] for k in range(7, 14) if day - k * DAY in own]
        level = sum(recent) / len(recent)
        return level, level - sum(earlier) / len(earlier) if earlier else 0.0

    known = {(c, day): features(own, day) for c, own in series.items() for day in own}
    out = {}
    for c, own in series.items():
        for origin in {max(d for d in own if (d.year, d.month) == month) for month in {(d.year, d.month) for d in own}}:
            for ahead in range(1, days_ahead + 1):
                past = [(x, series[k][day + ahead * DAY]) for (k, day), x in known.items() if day + ahead * DAY <= origin and day + ahead * DAY in series[k]]
                level, trend = known[c, origin]
                a, b = 1.0, 0.0
                if past:
                    x, y = np.array([f for f, _ in past]), np.array([v for _, v in past])
                    square = x.T @ x
                    square[1, 1] += modelling.RIDGE * square[0, 0]
                    if np.linalg.det(square) > 1e-9 * square[0, 0] * square[1, 1]:
                        a, b = np.linalg.solve(square, x.T @ y)
                out[c, origin, origin + ahead * DAY] = (own[origin], max(0.0, a * level + b * trend))
    return out


def test_forecast_equals_a_fit_from_scratch(spark):
    # Made-up waves with gaps.
    draw = random.Random(4)
    series = {c: {dt.date(2021, 1, 5) + k * DAY: float(round(100 + 80 * math.sin(k / 11 + shift) + draw.randint(-9, 9)))
                  for k in range(80) if draw.random() > 0.1} for shift, c in enumerate(["Alpha", "Beta"])}
    rows = [(c, "Daily hospital occupancy", day, "2021-W01", v, "reg", None) for c, own in series.items() for day, v in own.items()]
    rows += rows[:5] + [("Elsewhere", "Daily hospital occupancy", dt.date(2021, 1, 5), None, 5.0, "reg", None), ("Alpha", "Daily hospital occupancy", dt.date(2021, 6, 1), None, None, "reg", None)]
    feed = spark.createDataFrame(rows, "country string, indicator string, date date, year_week string, value double, source string, url string")
    got = {(r.country, r.origin_date, r.date): (r.last_occupancy, r.predicted_occupancy) for r in modelling.hospital_occupancy_forecast(feed, fx.lookup(spark)).collect()}
    wanted = direct_forecast(series)
    assert set(got) == set(wanted)
    for key, value in wanted.items():
        assert got[key] == pytest.approx(value, rel=1e-6)

    earlier = modelling.hospital_occupancy_forecast(feed.where("date < '2021-03-01'"), fx.lookup(spark))
    cut = {k: v for k, v in got.items() if k[1] < dt.date(2021, 3, 1)}
    assert {(r.country, r.origin_date, r.date): r.predicted_occupancy for r in earlier.collect()} == pytest.approx({k: v[1] for k, v in cut.items()})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_last_value(spark, scale):
    root = data_dir(scale)
    got = modelling.hospital_occupancy_forecast_query(spark, root)
    actual = read_table(spark, root, "hospital_reports").where("indicator = 'Daily hospital occupancy'").distinct().groupBy("country", "date").agg(F.sum("value").alias("y"))
    row = got.join(actual, ["country", "date"]).where("y IS NOT NULL").agg(
        F.count("*").alias("n"), F.sum(F.abs(F.col("predicted_occupancy") - F.col("y"))).alias("ours"), F.sum(F.abs(F.col("last_occupancy") - F.col("y"))).alias("last")).first()
    assert row.n > 1000 and row.ours < 0.9 * row.last


def test_growth_effects_equal_a_direct_solution(spark):
    # Made-up countries and measures; one measure repeats, one never meets a whole week, one ends before it starts.
    draw, monday = random.Random(8), dt.date(2021, 1, 4)
    measures = [("Alpha", "Masks", monday + 20 * DAY, None), ("Alpha", "Masks", monday + 20 * DAY, None), ("Beta", "Masks", monday, monday + 30 * DAY),
                ("Beta", "Schools", monday + 21 * DAY, monday + 49 * DAY), ("Alpha", "Travel", monday + 400 * DAY, None),
                ("Alpha", "Schools", monday + 30 * DAY, monday + 3 * DAY), (None, "Masks", monday, None), ("Alpha", None, monday, None)]
    counts = {(c, monday + k * DAY): draw.randint(1, 400) for c in ("Alpha", "Beta") for k in range(84)}
    del counts["Alpha", monday + 30 * DAY]
    feed = fx.cases(spark, [(c, "XXX", "Europe", 1, "confirmed cases", n, day, None, s) for (c, day), n in counts.items() for s in ("a", "b")]
                    + [("Alpha", "XXX", "Europe", 1, "confirmed cases", None, monday + 30 * DAY, None, "a"), ("Alpha", "XXX", "Europe", 1, "deaths", 5, monday, None, "a")])
    table = spark.createDataFrame(measures, "country string, Response_measure string, date_start date, date_end date")
    names, x, y = ["Masks", "Schools", "Travel"], [], []
    for c in ("Alpha", "Beta"):
        sums = [sum(counts[c, monday + (7 * w + k) * DAY] for k in range(7)) if all((c, monday + (7 * w + k) * DAY) in counts for k in range(7)) else None for w in range(12)]
        for w in range(1, 12):
            if sums[w] and sums[w - 1]:
                day = monday + 7 * w * DAY
                x.append([1.0] + [float(any(k == c and m == name and a <= day and (b is None or b >= day) for k, m, a, b in measures)) for name in names])
                y.append(math.log(sums[w] / sums[w - 1]))
    x, y = np.array(x), np.array(y)
    effects = np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1]), x.T @ y)
    got = {r.Response_measure: (r.growth_effect, r.week_count) for r in modelling.measure_growth_effects(feed, table).collect()}
    assert set(got) == set(names) and got["Travel"] == (0.0, 0)
    for k, name in enumerate(names):
        assert got[name] == pytest.approx((effects[k + 1], x[:, k + 1].sum()), abs=1e-9)
    assert {tuple(r) for r in modelling.measure_growth_effects(feed.where("false"), table).collect()} == {(name, 0.0, 0) for name in names}
