"""How hospital load follows cases, and the burden beside the share of older people."""

from __future__ import annotations

import datetime as dt

import fixtures as fx

from epicurate.plans import planning


def test_lag_is_found_and_needs_enough_days_and_change(spark):
    # Made-up series: occupancy repeats the cases of five days earlier.
    day = [dt.date(2021, 1, 1) + dt.timedelta(k) for k in range(60)]
    wave = [(k * k * 7) % 101 for k in range(60)]
    cases = [(c, "XXX", "Europe", 1, "confirmed cases", v, d, None, "reg")
             for c in ("Alpha", "Flat", "Alone") for d, v in zip(day, wave)]
    cases += [("Short", "XXX", "Europe", 1, "confirmed cases", v, d, None, "reg") for d, v in zip(day[:20], wave)]
    load = [("Alpha", 2.0 * wave[k - 5], day[k]) for k in range(5, 60)]
    load += [("Flat", 3.0, d) for d in day] + [("Short", float(v), d) for d, v in zip(day, wave)]
    hospital = spark.createDataFrame([(c, "Daily hospital occupancy", v, d) for c, v, d in load],
                                     "country string, indicator string, value double, date date")
    got = {r.country: r for r in planning.cases_hospital_lag(fx.cases(spark, cases), hospital).collect()}
    assert set(got) == {"Alpha", "Flat", "Short"}
    assert (got["Alpha"].lag_days, got["Alpha"].day_count) == (5, 55) and abs(got["Alpha"].correlation - 1) < 1e-9
    assert all(got[c][1:] == (None, None, None) for c in ("Flat", "Short"))


def test_burden_uses_the_lookup_population_once(spark):
    # Made-up countries; one is listed twice, one has no population.
    known = fx.lookup(spark, [("Alpha", "AL", "ALP", "Europe", 1000), ("Alpha", "AL", "ALP", "Europe", 1000), ("Beta", "BE", "BET", "Europe", None)])
    cases = fx.cases(spark, [(c, "XXX", "Europe", 7, "confirmed cases", 5, dt.date(2021, 1, d), None, "reg") for c in ("Alpha", "Beta") for d in (1, 2)])
    shares = fx.population(spark, [("PC_Y65_79,AL", "12.5 p"), ("PC_Y80_MAX,AL", "4.1"), ("PC_Y65_79,BE", "9.0"), ("PC_Y80_MAX,BE", ": ")])
    got = {r.country: (r.share_65_plus and float(r.share_65_plus), r.confirmed_cases, r.deaths, r.cases_per_100k)
           for r in planning.country_burden_profile(cases, shares, known).collect()}
    assert got == {"Alpha": (16.6, 10, None, 1000.0), "Beta": (None, 10, None, None)}
