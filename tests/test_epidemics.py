"""Phases against an exhaustive search, reproduction numbers against exact sums."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import fixtures as fx
import numpy as np
import pytest

from epicurate.plans import epidemics

DAY = dt.timedelta(1)
MONDAY = dt.date(2021, 1, 4)


def all_cuts(n, shortest=4):
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                yield edges


def cost(x, y, edges):
    total = 0.0
    for a, b in zip(edges, edges[1:]):
        line = np.polyfit(x[a:b], y[a:b], 1)
        total += 1 + float(((y[a:b] - np.polyval(line, x[a:b])) ** 2).sum())
    return total


@pytest.mark.parametrize("seed", range(12))
def test_phases_equal_an_exhaustive_search(seed):
    draw = random.Random(seed)
    x = np.array(sorted(draw.sample(range(30), 4 + seed)), "float64")
    y = np.array([draw.choice([0.0, 1.0, 3.0]) if seed % 2 else draw.uniform(0, 6) for _ in x])
    costs = [(cost(x, y, edges), edges) for edges in all_cuts(len(x))]
    least = min(c for c, _ in costs)
    wanted = max([b - a for a, b in zip(edges, edges[1:])] for c, edges in costs if c <= least + 1e-9)
    assert [last - first + 1 for first, last, _ in epidemics.cheapest_phases(x, y)] == wanted


def test_phases_of_made_up_waves(spark):
    # Cases double for six weeks, then halve; one week in between has none.
    weekly = [64 * 2 ** k for k in range(6)] + [0] + [1024 >> k for k in range(6)]

    def feed(factor):
        return fx.cases_arriving(spark, [("alpha ", "XXX", "Europe", 1, "confirmed cases", n * factor, MONDAY + (7 * k + 3) * DAY, None, "a", dt.datetime(2021, 9, 1))
                                         for k, n in enumerate(weekly)] + [("Beta", "XXX", "Europe", 1, "confirmed cases", 5, MONDAY, None, "a", dt.datetime(2021, 9, 1))])

    got, tenfold = ([tuple(r) for r in epidemics.epidemic_phases(feed(k), fx.lookup(spark), fx.calendar(spark)).orderBy("first_week").collect()] for k in (1, 10))
    assert [r[:3] for r in got] == [("ALPHA", MONDAY, MONDAY + 35 * DAY), ("ALPHA", MONDAY + 49 * DAY, MONDAY + 84 * DAY)]
    assert [r[3] for r in got] == pytest.approx([math.log(2), -math.log(2)]) and [r[4] for r in got] == [sum(weekly[:6]), sum(weekly[7:])]
    assert [r[:3] for r in tenfold] == [r[:3] for r in got] and [r[4] for r in tenfold] == [10 * r[4] for r in got]


def test_gamma_quantiles():
    assert epidemics.gamma_quantile(np.array([1.0]), 0.975)[0] == pytest.approx(-math.log(0.025), rel=1e-10)
    for shape in (1, 2, 3, 10, 57, 400, 12_345, 1_000_000):
        for p in (0.025, 0.975):
            x = epidemics.gamma_quantile(np.array([float(shape)]), p)[0]
            # For whole shapes: one minus the chance of fewer than ``shape`` events.
            spread = int(12 * math.sqrt(shape) + 40)
            tail = math.fsum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(max(0, shape - 2 * spread), shape))
            assert 1 - tail == pytest.approx(p, abs=1e-8)
    assert epidemics.gamma_quantile(np.array([]), 0.5).size == 0


def test_reproduction_number_equals_its_definition(spark):
    # Made-up counts with a gap, a missing number and a negative correction.
    draw, last = random.Random(3), 45
    counts = {k: draw.randint(0, 60) for k in range(last + 1) if k not in (9, 10)} | {20: -8, 30: None}
    feed = fx.cases_arriving(spark, [("Alpha", "XXX", "Europe", 1, "confirmed cases", n, MONDAY + k * DAY, None, "a", dt.datetime(2021, 9, 1)) for k, n in counts.items()])
    got = {r.date: r for r in epidemics.reproduction_number_daily(feed, fx.lookup(spark), fx.calendar(spark)).collect()}
    raw = [s * math.exp(-s / 2.5) for s in range(1, 21)]
    infections = lambda k: max(counts.get(k) or 0, 0)
    pressure = lambda k: sum(w / sum(raw) * infections(k - s) for s, w in enumerate(raw, 1))
    assert set(got) == {MONDAY + k * DAY for k in range(26, last + 1)}
    for k in range(26, last + 1):
        row, week = got[MONDAY + k * DAY], range(k - 6, k + 1)
        shape, rate = 1 + sum(map(infections, week)), 0.2 + sum(map(pressure, week))
        assert row.r_mean == pytest.approx(shape / rate)
        assert (row.r_low, row.r_high) == pytest.approx(tuple(epidemics.gamma_quantile(np.array([float(shape)]), p)[0] / rate for p in (0.025, 0.975)))
