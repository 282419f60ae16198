"""Hand-built edge cases of the cross-feed analyses."""

from __future__ import annotations

import datetime as dt

import fixtures as fx

from epicurate.plans import analytics

RUN = dt.date(2024, 3, 1)
D = dt.date


def _at(day, hour):
    return dt.datetime(2020, 3, day, hour, tzinfo=dt.timezone.utc)


def test_latest_correction_wins_ties_to_larger_count_and_repeats_count_once(spark):
    # Made-up rows: a resend, a later correction, a tie on arrival time and a NULL count.
    rows = [
        ("Alpha", "ALP", "Europe", 1, "confirmed cases", 10, D(2020, 3, 1), None, "reg", _at(2, 8)),
        ("Alpha", "ALP", "Europe", 1, "confirmed cases", 10, D(2020, 3, 1), None, "reg", _at(2, 8)),
        ("Alpha", "ALP", "Europe", 1, "confirmed cases", 12, D(2020, 3, 1), None, "reg", _at(9, 8)),
        ("Alpha", "ALP", "Europe", 1, "deaths", 1, D(2020, 3, 1), None, "reg", _at(5, 8)),
        ("Alpha", "ALP", "Europe", 1, "deaths", 3, D(2020, 3, 1), None, "reg", _at(5, 8)),
        ("Alpha", "ALP", "Europe", 1, "deaths", None, D(2020, 3, 1), None, "reg", _at(5, 8)),
        ("Beta", "BET", "Europe", 2, "deaths", None, D(2020, 3, 1), None, "reg", _at(6, 8)),
        ("Beta", "BET", "Europe", 2, "deaths", 4, D(2020, 3, 1), None, "reg", _at(3, 8)),
    ]
    out = analytics.cases_deaths_latest_corrections(fx.cases_arriving(spark, rows), fx.lookup(spark), RUN)
    got = {r["country"]: (r["confirmed_cases"], r["deaths"]) for r in out.collect()}
    assert got == {"Alpha": (12, 3), "Beta": (None, None)}


def test_rate_14_day_rolls_over_calendar_days_and_guards_zero_population(spark):
    rows = [("Alpha", "ALP", "Europe", 100000, "confirmed cases", 5, D(2020, 3, d), 1.0, "reg")
            for d in (1, 2, 14, 15, 16)]
    rows += [("Zero", "ZER", "Europe", 0, "confirmed cases", 5, D(2020, 3, 1), None, "reg")]
    out = {(r["country"], r["date"]): r for r in analytics.cases_rate_14_day(fx.cases(spark, rows)).collect()}
    assert out[("Alpha", D(2020, 3, 14))]["cases_14_day"] == 15
    assert out[("Alpha", D(2020, 3, 15))]["cases_14_day"] == 15
    assert out[("Alpha", D(2020, 3, 16))]["cases_14_day"] == 15
    assert out[("Alpha", D(2020, 3, 16))]["rate_14_day"] == 15.0
    assert out[("Zero", D(2020, 3, 1))]["rate_14_day"] is None


def test_weekly_positivity_needs_numeric_tests(spark):
    rows = [("Alpha", "AL", "2021-W07", "national", "AL", "Alpha", 5, " 100 ", 10, 1.0, 5.0, "lab"),
            ("Alpha", "AL", "2021-W07", "national", "AL", "Alpha", 5, "1,000", 10, 1.0, 5.0, "lab"),
            ("Alpha", "AL", "2021-W08", "national", "AL", "Alpha", 3, "0", 10, 1.0, None, "lab"),
            ("Alpha", "AL", "2021-W08", "subnational", "AL1", "North", 9, "9", 10, 1.0, None, "lab"),
            ("Alpha", "AL", "week ?", "national", "AL", "Alpha", 9, "9", 10, 1.0, None, "lab")]
    df = spark.createDataFrame(rows, "country string, country_code string, year_week string, level string, "
                               "region string, region_name string, new_cases int, tests_done string, "
                               "population int, testing_rate double, positivity_rate double, "
                               "testing_data_source string")
    out = {r["year_week"]: r for r in analytics.weekly_positivity(df).collect()}
    assert set(out) == {202107, 202108}
    assert (out[202107]["new_cases"], out[202107]["tests_done"], out[202107]["positivity_rate"]) == (10, 100, 10.0)
    assert out[202108]["tests_done"] == 0 and out[202108]["positivity_rate"] is None


def test_weekly_change_compares_with_the_previous_calendar_week(spark):
    rows = [("Alpha", "ALP", "Europe", 1, "confirmed cases", n, day, None, "reg")
            for n, day in [(5, D(2021, 2, 15)), (7, D(2021, 2, 22)), (1, D(2021, 3, 8))]]
    weekly = analytics.cases_weekly_change(fx.cases(spark, rows), fx.calendar(spark))
    out = {r["year_week"]: r for r in weekly.collect()}
    assert out[202108]["confirmed_change"] == 2 and out[202108]["previous_confirmed_cases"] == 5
    assert out[202110]["previous_confirmed_cases"] is None
