"""Hand-built edge cases of the curated builds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import fixtures as fx

from epicurate import schemas
from epicurate.plans import curated

RUN = dt.date(2024, 3, 1)
DAY = dt.date(2020, 9, 30)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_cases_sum_corrections_and_keep_missing_deaths_null(spark):
    # Made-up rows for the test.
    feed = fx.cases(spark, [
        ("Alpha", "ALP", "Europe", 1000, "confirmed cases", 10, DAY, None, "registry"),
        ("Alpha", "ALP", "Europe", 1000, "confirmed cases", -3, DAY, None, "registry"),
        ("Alpha", "ALP", "Europe", 1000, "confirmed cases", 5, DAY, None, "lab"),
    ])
    out = curated.cases_deaths(feed, fx.lookup(spark), RUN)
    assert out.columns == schemas.CASES_DEATHS_COLUMNS
    assert _rows(out, "source", "confirmed_cases", "deaths", "country_code_2_digit", "creat_dt") == [
        ("lab", 5, None, "AL", RUN), ("registry", 7, None, "AL", RUN)]


def test_cases_filter_and_spellings(spark):
    feed = fx.cases(spark, [
        ("Alpha", "ALP", "Asia", 1, "confirmed cases", 1, DAY, None, "s"),
        ("Alpha", "ALP", "europe", 1, "confirmed cases", 1, DAY, None, "s"),
        ("Alpha", None, "Europe", 1, "confirmed cases", 1, DAY, None, "s"),
        ("Beta", "BET", "Europe", 2, "Deaths", 4, DAY, None, "s"),
        ("Beta", "BET", "Europe", 2, "confirmed  cases", 4, DAY, None, "s"),
    ])
    out = curated.cases_deaths(feed, fx.lookup(spark), RUN).collect()
    assert [(r["country"], r["confirmed_cases"], r["deaths"]) for r in out] == [("Beta", None, None)]


def test_cases_empty_input_keeps_schema(spark):
    out = curated.cases_deaths(fx.cases(spark, []), fx.lookup(spark), RUN)
    assert out.count() == 0
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "string", "string", "string", "int", "string", "date", "bigint", "bigint", "date"]


def test_unknown_country_kept_and_repeated_lookup_copies_rows(spark):
    feed = fx.cases(spark, [
        ("Nowhere", "NOW", "Europe", 9, "deaths", 1, DAY, None, "s"),
        ("Twinland", "TWN", "Europe", 3, "deaths", 2, DAY, None, "s"),
    ])
    out = curated.cases_deaths(feed, fx.lookup(spark), RUN)
    assert _rows(out, "country", "country_code_2_digit", "deaths") == [
        ("Nowhere", None, 1), ("Twinland", "TW", 2), ("Twinland", "TW", 2)]


def test_hospital_routing_and_lookup_fanout(spark):
    feed = fx.hospital(spark, [
        ("Twinland", "Daily ICU occupancy", DAY, "2020-W40", 3.0, "s", None),
        ("Twinland", "Daily hospital occupancy", DAY, "2020-W40", 10.0, "s", None),
        ("Twinland", "Other", DAY, "2020-W40", 99.0, "s", None),
        ("Twinland", None, DAY, "2020-W40", 99.0, "s", None),
        ("Nowhere", "Daily ICU occupancy", DAY, "2020-W40", 1.0, "s", None),
    ])
    daily = curated.hospital_daily(feed, fx.lookup(spark))
    assert daily.columns == schemas.HOSPITAL_DAILY_COLUMNS
    assert _rows(daily, "country", "population", "Daily_ICU_occupancy", "Daily_hospital_occupancy") == [
        ("Nowhere", None, 1.0, None), ("Twinland", 3000, 6.0, 20.0)]
    weekly = curated.hospital_weekly(feed, fx.lookup(spark), fx.calendar(spark))
    assert weekly.count() == 0


def _weekly(spark, label, mode):
    feed = fx.hospital(spark, [("Alpha", "Weekly new ICU admissions per 100k", None, label, 1.5, "s", None)])
    out = curated.hospital_weekly(feed, fx.lookup(spark), fx.calendar(spark), mode).collect()
    assert len(out) == 1
    return out[0]["reported_week_start_date"], out[0]["reported_week_end_date"]


def test_week_matching_rules(spark):
    D = dt.date
    assert _weekly(spark, "2020-W05", "parsed") == (D(2020, 1, 27), D(2020, 2, 2))
    assert _weekly(spark, "2020-W05", "literal") == (None, None)
    assert _weekly(spark, "2020-W5", "literal") == (D(2020, 1, 27), D(2020, 2, 2))
    assert _weekly(spark, "2020-W53", "parsed") == (D(2020, 12, 28), D(2020, 12, 31))
    assert _weekly(spark, "2020-W53", "iso") == (D(2020, 12, 28), D(2021, 1, 3))
    assert _weekly(spark, "2022-W52", "parsed") == (D(2022, 1, 1), D(2022, 12, 31))
    assert _weekly(spark, "2022-W52", "iso") == (D(2022, 12, 26), D(2023, 1, 1))
    for junk in ["2020", "junk", "week ?", None]:
        assert _weekly(spark, junk, "parsed") == (None, None)


def test_testing_keeps_rows_and_text(spark):
    feed = fx.testing(spark, [
        ("Twinland", "TW", "2021-W07", 5, " 1,200", 10, 1.5, 2.5, "lab"),
        ("Nowhere", "NW", "2021-W07", 1, "<5", 10, None, None, "lab"),
    ])
    out = curated.testing_weekly(feed, fx.lookup(spark), fx.calendar(spark))
    assert out.columns == schemas.TESTING_COLUMNS
    rows = _rows(out, "country", "tests_done", "country_code_2_digit", "reported_week_start_date")
    assert rows == [("Nowhere", "<5", None, dt.date(2021, 2, 15)),
                    ("Twinland", " 1,200", "TW", dt.date(2021, 2, 15)),
                    ("Twinland", " 1,200", "TW", dt.date(2021, 2, 15))]


def test_population_cleaning_and_fanout(spark):
    feed = fx.population(spark, [
        ("PC_Y0_14,AL", "15.6 p"), ("PC_Y15_24,AL", "4.4 bep"), ("PC_Y25_49,AL", "1.005"),
        ("PC_Y50_64,AL", ": "), ("PC_Y65_79,AL", ""), ("PC_Y80_MAX,AL", "100.0"),
        ("PC_Y_GE65,AL", "30.0"), ("PC_Y0_14,TW", "1.5 E"), ("PC_Y15_24,TW", "2.25"),
        ("PC_Y0_14", "5.0"), ("PC_Y0_14,AL1", "7.0"),
    ])
    out = {r["country"]: r for r in curated.population_by_age(feed, fx.lookup(spark)).collect()}
    assert set(out) == {"Alpha", "Twinland"}
    a = out["Alpha"]
    assert (a["age_group_0_14"], a["age_group_15_24"], a["age_group_25_49"]) == (
        Decimal("15.60"), Decimal("4.40"), Decimal("1.01"))
    assert a["age_group_50_64"] is None and a["age_group_65_79"] is None and a["age_group_80_MAX"] is None
    t = out["Twinland"]
    assert t["age_group_0_14"] is None and t["age_group_15_24"] == Decimal("4.50")


def test_build_twice_replaces_and_registers(spark, scratch_dir):
    from epicurate.config import Layout
    from epicurate.sources.feeds import FrameFeeds

    layout = Layout.under(f"{scratch_dir}/rebuild")
    many = fx.cases(spark, [("Alpha", "ALP", "Europe", 1, "deaths", i, dt.date(2020, 1, 1 + i), None, "s")
                            for i in range(5)])
    few = fx.cases(spark, [("Beta", "BET", "Europe", 2, "deaths", 1, DAY, None, "s")])
    feeds = FrameFeeds.of(spark, case_reports=many, country_lookup=fx.lookup(spark))
    first = curated.build_cases_deaths(spark, feeds, layout, RUN)
    assert first.rows == 5 and first.stage_counts == {"final": 5, "pivoted": 5, "joined": 5, "filtered": 5}
    feeds = FrameFeeds.of(spark, case_reports=few, country_lookup=fx.lookup(spark))
    second = curated.build_cases_deaths(spark, feeds, layout, RUN)
    assert second.rows == 1
    assert spark.table("cvd_preprocessed.cases_deaths").count() == 1
    lines = spark.read.text(layout.presentation_path("ecdc/cases_deaths")).collect()
    assert [r.value for r in lines] == ["Beta,BE,BET,2,s,2020-09-30,,1,2024-03-01"]


def test_exports_are_globally_sorted_with_nulls_first(spark, scratch_dir):
    import csv
    import glob

    from epicurate.config import Layout
    from epicurate.sources.feeds import FrameFeeds

    # Made-up rows spread over days and countries, one without a lookup code.
    rows = [(c, "Daily ICU occupancy", dt.date(2020, 1, 1) + dt.timedelta(days=d), None, float(d), "s", None)
            for d in range(12) for c in ["Beta", "Alpha", "Nowhere", "Twinland"]]
    layout = Layout.under(f"{scratch_dir}/sorted")
    feeds = FrameFeeds.of(spark, hospital_reports=fx.hospital(spark, rows).repartition(7),
                          country_lookup=fx.lookup(spark), calendar_days=fx.calendar(spark))
    curated.build_hospital(spark, feeds, layout)
    lines = []
    for part in sorted(glob.glob(layout.presentation_path("ecdc/hospital_admissions_daily") + "/part-*")):
        with open(part) as fh:
            lines += list(csv.reader(fh))
    keys = [(r[4], r[1]) for r in lines]
    assert len(keys) > 20
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] != "", k[1]))
