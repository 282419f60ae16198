"""Streams kept current across restarts, the watermarked stream, and the
day-by-day merge, each checked against the batch build over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

import fixtures as fx
from compare import normalize

from epicurate.plans import analytics, curated
from epicurate.streaming import daily, merge, watermarked

RUN = dt.date(2024, 3, 1)


def _ts(day, hour=12):
    return dt.datetime(2020, 3, day, hour, tzinfo=dt.timezone.utc)


def _feed(spark):
    # Made-up rows: a late row, an exact repeat, a correction, a NULL count and
    # a country missing from the lookup.
    D = dt.date
    rows = [
        ("Alpha", "ALP", "Europe", 1000, "confirmed cases", 10, D(2020, 3, 1), None, "reg", _ts(2)),
        ("Alpha", "ALP", "Europe", 1000, "deaths", 1, D(2020, 3, 1), None, "reg", _ts(2)),
        ("Alpha", "ALP", "Europe", 1000, "confirmed cases", 10, D(2020, 3, 1), None, "reg", _ts(2)),
        ("Twinland", "TWN", "Europe", 3000, "confirmed cases", 4, D(2020, 3, 2), None, "reg", _ts(3)),
        ("Beta", "BET", "Europe", 2000, "confirmed cases", None, D(2020, 3, 3), None, "reg", _ts(4)),
        ("Alpha", "ALP", "Europe", 1000, "confirmed cases", -2, D(2020, 3, 1), None, "reg", _ts(5)),
        ("Nowhere", "NOW", "Europe", 9, "deaths", 3, D(2020, 3, 4), None, "reg", _ts(6)),
        ("Alpha", "ALP", "Europe", 1000, "deaths", 2, D(2020, 3, 2), None, "reg", _ts(20)),
        ("Alpha", None, "Europe", 1000, "deaths", 2, D(2020, 3, 2), None, "reg", _ts(21)),
    ]
    return fx.cases_arriving(spark, rows)


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("compact_every", [50, 1, 2])
def test_cases_stream_survives_restarts(spark, scratch_dir, compact_every):
    work = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex[:8]}")
    feed = _feed(spark).orderBy("published_at").collect()
    schema = _feed(spark).schema
    for i, chunk in enumerate([feed[:3], feed[3:6], feed[6:]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{work}/source/chunk-{i}")
        daily.start_cases_stream(spark, f"{work}/source/*", f"{work}/state", files_per_batch=1,
                                 compact_every=compact_every).awaitTermination()
    got = daily.current_cases_deaths(spark, f"{work}/state", fx.lookup(spark), RUN)
    want = curated.cases_deaths(_feed(spark), fx.lookup(spark), RUN)
    assert _rows(got) == _rows(want)


def test_a_batch_is_summed_without_the_batches_before_it(spark, scratch_dir):
    work = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex[:8]}")
    feed = _feed(spark).orderBy("published_at").collect()
    schema = _feed(spark).schema
    for i, chunk in enumerate([feed[:3], feed[3:6]]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{work}/source/chunk-{i}")
        daily.start_cases_stream(spark, f"{work}/source/*", f"{work}/state").awaitTermination()
    assert not os.path.exists(f"{work}/state/checkpoint/state")
    # Alpha's first day has 20 cases in the first batch and a correction by -2 in the second.
    log = spark.read.parquet(f"{work}/state/changes").where("country = 'Alpha'")
    assert {r.batch: r.confirmed_cases for r in log.collect()} == {0: 20, 1: -2}


def test_merge_day_by_day_equals_batch_and_reload_is_noop(spark, scratch_dir):
    feed = _feed(spark)
    table = merge.DailyCasesTable(spark, os.path.join(scratch_dir, f"merge-{uuid.uuid4().hex[:8]}"))
    days = merge.publication_days(feed)
    assert days == [dt.date(2020, 3, d) for d in (2, 3, 4, 5, 6, 20, 21)]
    versions = [table.load(feed, [d]) for d in days]
    assert versions == list(range(1, len(days) + 1))
    assert table.load(feed, days[:2]) == len(days)
    got = table.current(fx.lookup(spark))
    batch = curated.cases_deaths(feed, fx.lookup(spark), RUN).drop("creat_dt")
    assert _rows(got.drop("last_published_at")) == _rows(batch)
    alpha = [r for r in got.collect() if r["country"] == "Alpha" and r["reported_date"] == dt.date(2020, 3, 1)]
    assert alpha[0]["confirmed_cases"] == 18 and alpha[0]["last_published_at"] == _ts(5).replace(tzinfo=None)


def test_timely_stream_equals_the_batch_result(spark, scratch_dir):
    work = os.path.join(scratch_dir, f"timely-{uuid.uuid4().hex[:8]}")
    D = dt.date
    # Made-up rows: on the seventh day, too late, dated after their arrival, and of the last day.
    rows = [[(1, 5, 1), (2, 3, 1), (25, 9, -20)], [(1, 7, 7), (1, 100, 8), (6, 2, 3)], [(20, 1, 1)]]
    whole = []
    for i, chunk in enumerate(rows):
        part = [("Alpha", "ALP", "Europe", 1, "confirmed cases", n, D(2020, 3, d), None, "reg",
                 dt.datetime(2020, 3, d, 6, tzinfo=dt.timezone.utc) + dt.timedelta(days=lag)) for d, n, lag in chunk]
        whole += part
        fx.cases_arriving(spark, part).write.parquet(f"{work}/source/chunk-{i}")
        watermarked.start_timely_cases(spark, f"{work}/source/*", f"{work}/state").awaitTermination()
    got = watermarked.timely_cases(spark, f"{work}/state")
    assert _rows(got) == _rows(analytics.cases_daily_watermarked(fx.cases_arriving(spark, whole)))
    assert {r.reported_date.day: r.confirmed_cases for r in got.collect()} == {1: 12, 2: 3, 6: 2, 20: 1, 25: 9}
    closed = watermarked.timely_cases(spark, f"{work}/state", final_on=D(2020, 3, 10))
    assert {r.reported_date.day for r in closed.collect()} == {1, 2}


def test_hospital_stream_counts_lookup_copies_across_restarts(spark, scratch_dir):
    from epicurate import schemas

    work = os.path.join(scratch_dir, f"hstream-{uuid.uuid4().hex[:8]}")
    D = dt.date
    # Made-up rows: a repeat, a country listed twice in the lookup, one unknown country.
    rows = [
        ("Twinland", "Daily ICU occupancy", D(2020, 3, 1), "2020-W09", 2.0, "reg", None, _ts(2)),
        ("Twinland", "Daily ICU occupancy", D(2020, 3, 1), "2020-W09", 2.0, "reg", None, _ts(3)),
        ("Alpha", "Daily hospital occupancy", D(2020, 3, 1), "2020-W09", 7.0, "reg", None, _ts(4)),
        ("Nowhere", "Daily hospital occupancy", D(2020, 3, 2), "2020-W10", 1.0, "reg", None, _ts(5)),
        ("Alpha", "Weekly new ICU admissions per 100k", D(2020, 3, 1), "2020-W09", 9.0, "reg", None, _ts(6)),
    ]
    feed = spark.createDataFrame(rows, schemas.HOSPITAL_FEED_ARRIVING)
    for i, chunk in enumerate([rows[:2], rows[2:4], rows[4:]]):
        spark.createDataFrame(chunk, feed.schema).coalesce(1).write.parquet(f"{work}/source/chunk-{i}")
        daily.start_hospital_stream(spark, f"{work}/source/*", fx.lookup(spark), f"{work}/state",
                                    files_per_batch=1, compact_every=2).awaitTermination()
    got = daily.current_hospital_daily(spark, f"{work}/state")
    want = curated.hospital_daily(feed.drop("published_at"), fx.lookup(spark))
    assert _rows(got) == _rows(want)
    assert {r["country"]: r["Daily_ICU_occupancy"] for r in got.collect()}["Twinland"] == 8.0
