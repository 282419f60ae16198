"""Reports over a few made-up feed rows, with every expected row written out by hand."""

from __future__ import annotations

import datetime as dt

import fixtures as fx
import pytest

from epicurate import schemas
from epicurate.operators import quality
from epicurate.plans import analytics, checks

MON, TUE, NEXT = dt.date(2021, 2, 8), dt.date(2021, 2, 9), dt.date(2021, 2, 15)
SENT, LATER = dt.datetime(2021, 2, 10), dt.datetime(2021, 3, 1)


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


def same(table, expected):
    assert rows(table) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def cases(spark):
    def row(country, n, day, indicator="confirmed cases", source="a", sent=SENT, code="XXX"):
        return (country, code, "Europe", 1, indicator, n, day, None, source, sent)

    return fx.cases_arriving(spark, [
        row("Alpha", 10, MON), row("Alpha", 12, MON, sent=LATER), row("Alpha", 5, TUE, source="b"), row("Alpha", 1, TUE, "deaths"),
        row("Alpha", 7, NEXT, "Deaths"), row("Twinland", -3, MON), row("Twinland", None, MON, "deaths"),
        row("alpha", 99, MON), row("Beta", 4, None), row(None, 2, MON), row("Beta", 8, NEXT, code="", sent=LATER)])


@pytest.fixture(scope="module")
def hospital(spark):
    occupancy, icu = "Daily hospital occupancy", "Daily ICU occupancy"
    return fx.hospital(spark, [
        ("Alpha", occupancy, MON, "2021-W06", 30.0, "a", None), ("Alpha", occupancy, MON, "2021-W06", 10.0, "b", None),
        ("Alpha", occupancy, TUE, "2021-W06", 20.0, "a", None), ("Alpha", icu, TUE, "2021-W06", None, "a", None),
        ("Beta", icu, NEXT, "2021-W07", 3.0, "a", None), ("Beta", occupancy, None, None, 5.0, "a", None), ("Beta", "daily ICU occupancy", NEXT, None, 9.0, "a", None)])


@pytest.fixture(scope="module")
def testing(spark):
    def row(country, week, level, region, new, tests):
        return (country, None, week, level, region, None, new, tests, 1, None, None, "lab")

    return spark.createDataFrame([
        row("Alpha", "2021-W06", "national", "AL", 15, " 200 "), row("Alpha", "2021-W6", "national", "AL", None, "n/a"),
        row("Alpha", "2021-W06", "subnational", "AL1", 4, "50"), row("Alpha", "2021-W06", "subnational", "AL2", 4, "<5"),
        row("Alpha", "2021-W06", "subnational", "AL1", 4, "50"), row("Beta", "2021-W07", "subnational", "BE1", 1, "9"),
        row("Alpha", None, "national", "AL", 1, "1"), row("Nowhere", "2021-W06", "national", "NO", 1, "10")], schemas.TESTING_FEED_WIDE)


def test_country_week_overview(spark, cases, testing):
    same(analytics.country_week_overview(cases, testing, fx.lookup(spark), fx.calendar(spark)), [
        ("Alpha", 202106, 27, 1, 15, 200), ("Alpha", 202107, None, None, None, None),
        ("Beta", 202107, 8, None, None, None), ("Twinland", 202106, -3, None, None, None)])


def test_continent_daily_totals(spark, cases):
    same(analytics.continent_daily_totals(cases, fx.lookup(spark)), [("Europe", MON, 19, None), ("Europe", TUE, 5, 1), ("Europe", NEXT, 8, None)])


def test_hospital_vs_cases_daily(cases, hospital):
    same(analytics.hospital_vs_cases_daily(cases, hospital), [
        ("Alpha", MON, 22, None, 40.0, None), ("Alpha", TUE, 5, 1, 20.0, None), ("Twinland", MON, -3, None, None, None),
        ("alpha", MON, 99, None, None, None), (None, MON, 2, None, None, None), ("Beta", NEXT, 8, None, None, 3.0)])


def test_late_case_reports(cases):
    same(analytics.late_case_reports(cases), [
        ("Alpha", 5, 1, 21), ("Twinland", 2, 0, 2), ("alpha", 1, 0, 2), ("Beta", 2, 1, 14), (None, 1, 0, 2)])


def test_conflicting_counts(cases):
    same(quality.conflicting_values(cases, ["country", "date", "indicator", "source"], "daily_count", "published_at"), [
        ("Alpha", MON, "confirmed cases", "a", 2, 2, 10, 12, 12)])


def test_quarantine(cases):
    same(checks.quarantine_case_reports(cases).select("country", "daily_count", "reason"), [
        ("Alpha", 7, "unknown indicator"), ("Twinland", None, "missing daily_count"), ("Beta", 4, "missing date"),
        (None, 2, "missing country"), ("Beta", 8, "missing country_code")])


def test_unmatched_countries(spark, cases):
    same(quality.unmatched_keys(cases, "country", fx.lookup(spark), "country"), [("alpha", 1), (None, 1)])


def test_hospital_weekly_from_daily(spark, hospital):
    same(analytics.hospital_weekly_from_daily(hospital, fx.calendar(spark)), [
        ("Alpha", 202106, MON, 2, 30.0, 40.0, 0, None, None), ("Beta", 202107, NEXT, 0, None, None, 1, 3.0, 3.0)])


def test_testing_subnational_coverage(testing):
    same(analytics.testing_subnational_coverage(testing), [
        ("Alpha", 202106, 200, 100, 2, 0.5), ("Beta", 202107, None, 9, 1, None), ("Nowhere", 202106, 10, None, 0, None)])
