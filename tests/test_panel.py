"""The country-day panel and the reconciliation, by hand-written rows."""

from __future__ import annotations

import datetime as dt

import fixtures as fx

from epicurate.plans import curated, panel

D1, D2, D3 = (dt.date(2021, 5, k) for k in (1, 2, 3))
SENT, LATER = dt.datetime(2021, 5, 4), dt.datetime(2021, 5, 9)


def test_panel_cleans_names_and_resent_rows(spark):
    # Made-up reports: spelling variants, a correction, a repeat, and a country the lookup lacks.
    cases = fx.cases_arriving(spark, [
        ("Alpha", "ALP", "Europe", 1, "confirmed cases", 10, D1, None, "a", SENT),
        ("ALPHA ", "ALP", "Europe", 1, "confirmed cases", 12, D1, None, "a", LATER),
        ("alpha", "ALP", "Europe", 1, "confirmed cases", 5, D1, None, None, SENT),
        ("alpha", "ALP", "Europe", 1, "confirmed cases", 5, D1, None, None, SENT),
        ("Alpha", "ALP", "Europe", 1, "deaths", None, D1, None, "a", SENT),
        ("Alpha", "ALP", "Europe", 1, "Deaths", 9, D2, None, "a", SENT),
        ("Unknown", "UNK", "Europe", 1, "deaths", 7, D1, None, "a", SENT)])
    hospital = spark.createDataFrame([
        ("Beta", "Daily hospital occupancy", D2, 30.0, "r", SENT), ("Beta", "Daily hospital occupancy", D2, 31.0, "s", SENT),
        ("Beta", "Daily ICU occupancy", D2, 4.0, "r", SENT), ("Beta", "Daily ICU occupancy", D2, None, "r", LATER)],
        "country string, indicator string, date date, value double, source string, published_at timestamp")
    measures = spark.createDataFrame([
        ("Beta", "Masks", D1, D2), ("beta", "Masks", D2, None), ("Beta", "Schools", D2, D2), ("Beta", None, D1, None), ("Beta", "Travel", None, None)],
        "country string, Response_measure string, date_start date, date_end date")
    got = {(r.country, r.date): tuple(r)[2:] for r in panel.country_day_panel(
        cases, hospital, measures, fx.lookup(spark), fx.calendar(spark, "2021-05-01", "2021-05-03")).collect()}
    none = (None,) * 4
    assert got == {
        ("ALPHA", D1): (17, None, None, None, 0), ("ALPHA", D2): (*none, 0), ("ALPHA", D3): (*none, 0),
        ("BETA", D1): (*none, 1), ("BETA", D2): (None, None, 61.0, None, 2), ("BETA", D3): (*none, 1),
        ("TWINLAND", D1): (*none, 0), ("TWINLAND", D2): (*none, 0), ("TWINLAND", D3): (*none, 0)}


def test_a_country_with_only_other_age_bands_keeps_its_row(spark):
    population = fx.population(spark, [("PC_Y_GE65,AL", "12.0"), ("PC_Y0_14,BE", "20.5")])
    got = {r.country: tuple(r)[3:] for r in curated.population_by_age(population, fx.lookup(spark)).collect()}
    assert got["Alpha"] == (None,) * 6 and float(got["Beta"][0]) == 20.5 and len(got) == 2
