"""Past states, figures known at a measure's start, and counts still to come."""

from __future__ import annotations

import datetime as dt

import fixtures as fx
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from epicurate import functions as X
from epicurate.config import Layout, new_work_dir, read_table
from epicurate.plans import curated, history
from epicurate.sinks import files
from epicurate.sources.feeds import Feeds

D = dt.date


def at(month: int, day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2021, month, day, hour, tzinfo=dt.timezone.utc)


def case(country, n, day, source, sent, indicator="confirmed cases"):
    return (country, "XXX", "Europe", 1, indicator, n, day, None, source, sent)


def test_states_open_and_close(spark):
    # Made-up reports of one day: an empty row, a count, a change that cancels out, a late death.
    day = D(2021, 5, 1)
    feed = fx.cases_arriving(spark, [
        case("Alpha", None, day, None, at(5, 2)), case("Alpha", 7, day, None, at(5, 4)), case("Alpha", 7, day, None, at(5, 6)),
        case("Alpha", 5, day, None, at(5, 8)), case("Alpha", -5, day, None, at(5, 8, 23)), case("Alpha", 1, day, None, at(5, 9), "deaths")])
    got = [tuple(r)[5:] for r in history.cases_deaths_history(feed).collect()]
    assert sorted(got, key=lambda r: r[2]) == [
        (None, None, D(2021, 5, 2), D(2021, 5, 3)), (7, None, D(2021, 5, 4), D(2021, 5, 5)),
        (14, None, D(2021, 5, 6), D(2021, 5, 8)), (14, 1, D(2021, 5, 9), None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_any_day_equals_a_build_from_the_rows_known_then(spark, scale):
    feeds = Feeds(spark, data_dir(scale))
    layout = Layout.under(new_work_dir(spark, "test_history"))
    stored = files.read_curated(spark, history.build_cases_deaths_history(feeds, layout))
    first = stored.count()
    for day in (D(2020, 3, 31), D(2021, 2, 14), D(2024, 1, 1)):
        known = feeds.cases(with_arrival=True).where(X.utc_date("published_at") <= F.lit(day))
        built = curated.pivot_cases(curated.european_cases(known)).withColumnRenamed("country_code_3_digit", "country_code")
        then = history.as_known_on(stored, day)
        built = built.select(*then.columns)
        assert then.count() == built.count() > 0 and then.exceptAll(built).isEmpty()
    history.build_cases_deaths_history(feeds, layout)
    assert files.read_curated(spark, f"{layout.curated}/cases_deaths_history").count() == first


def test_a_correction_counts_from_its_publication(spark):
    # Made-up reports before a measure that begins on 15 May.
    feed = fx.cases_arriving(spark, [
        case("Alpha", 10, D(2021, 5, 1), "a", at(5, 2)), case("ALPHA ", 4, D(2021, 5, 1), "a", at(5, 15)),
        case("Alpha", 20, D(2021, 5, 14), None, at(5, 14, 23)), case("Alpha", 20, D(2021, 5, 14), None, at(5, 14, 23)),
        case("Alpha", 3, D(2021, 5, 14), "b", at(5, 16)), case("Alpha", 99, D(2021, 5, 15), "a", at(5, 15)), case("Alpha", 99, D(2021, 4, 30), "a", at(5, 1)),
        case("Beta", 6, D(2021, 5, 3), "a", at(5, 20)), case("Beta", None, D(2021, 5, 4), "a", at(5, 5))])
    start = D(2021, 5, 15)
    measures = spark.createDataFrame(
        [("alpha", "Masks", start, None), ("Alpha", "Masks", start, start), ("Alpha", "Schools", start, None), ("Beta", "Masks", start, None),
         ("Nowhere", "Masks", start, None), ("Alpha", None, start, None), (None, "Masks", start, None), ("Alpha", "Masks", None, None)],
        "country string, Response_measure string, date_start date, date_end date")
    got = {tuple(r) for r in history.cases_known_at_measure_start(feed, measures).collect()}
    assert got == {("ALPHA", "Masks", start, 30, 27), ("ALPHA", "Schools", start, 30, 27), ("BETA", "Masks", start, None, 6), ("NOWHERE", "Masks", start, None, None)}


def test_missing_days_are_estimated_from_habits_known_by_then(spark):
    # A made-up source that sends 100 cases a day after one day, but Wednesdays after two.
    days = [D(2021, 1, 1) + dt.timedelta(k) for k in range(150)]
    rows = [case("Alpha", 100, d, "a", dt.datetime.combine(d, dt.time(9), dt.timezone.utc) + dt.timedelta(2 if d.weekday() == 2 else 1)) for d in days]
    feed = fx.cases_arriving(spark, rows)
    got = {(r.as_of_date, r.date): (r.reported_count, r.estimated_count) for r in history.case_counts_nowcast(feed).collect()}
    # 31 March 2021 is a Wednesday, so the day before is in; 29 April, a Thursday, is too.
    assert got[D(2021, 3, 31), D(2021, 3, 30)] == (100, 100.0)
    assert len([k for k in got if k[0] == D(2021, 3, 31)]) == 14
    late = feed.withColumn("published_at", F.when(F.col("date") == "2021-03-30", F.lit(at(4, 1))).otherwise(F.col("published_at")))
    row = history.case_counts_nowcast(late).where("date = '2021-03-30'").first()
    assert row.reported_count == 0 and row.estimated_count == pytest.approx(100, rel=0.05)


# In the odd copy many source-days never come, so less can be gained.
@pytest.mark.parametrize("scale,share", [("sf0.01", 0.8), ("odd", 0.97)])
def test_nowcast_beats_the_reported_counts_and_keeps_its_past(spark, scale, share):
    root = data_dir(scale)
    feed = Feeds(spark, root).cases(with_arrival=True)
    got = history.case_counts_nowcast(feed)
    final = read_table(spark, root, "case_reports").where("indicator = 'confirmed cases'").groupBy(
        F.upper(F.trim("country")).alias("country"), "date").agg(F.sum("daily_count").alias("n"))
    error = {name: F.sum(F.abs(F.col(name) - F.coalesce("n", F.lit(0)))) for name in ("reported_count", "estimated_count")}
    row = got.join(final, ["country", "date"], "left").agg(F.count("*").alias("rows"), *(e.alias(name) for name, e in error.items())).first()
    assert row.rows > 5000 and row.estimated_count < share * row.reported_count

    day = D(2021, 6, 30)
    known = history.case_counts_nowcast(feed.where(X.utc_date("published_at") <= F.lit(day)))
    def past(table):
        return {(r.country, r.as_of_date, r.date): (r.reported_count, r.estimated_count) for r in table.where(F.col("as_of_date") <= F.lit(day)).collect()}
    then, now = past(known), past(got)
    assert then.keys() == now.keys() and all(then[k] == pytest.approx(now[k]) for k in then)
