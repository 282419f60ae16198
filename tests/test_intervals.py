"""Interval operators against brute-force answers on generated intervals."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epicurate import schemas
from epicurate.operators.intervals import in_force_per_day, in_force_spans, window_totals

BASE = dt.date(2020, 1, 1)
LAST = dt.date(2020, 2, 15)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))

day = st.integers(-5, 50).map(lambda d: BASE + dt.timedelta(days=d))
interval = st.tuples(
    st.sampled_from(["A", "B", None]), st.sampled_from(["m1", "m2", None]),
    st.one_of(st.none(), day), st.one_of(st.none(), day),
)
intervals = st.lists(interval, max_size=25)


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RESPONSE_FEED)


def _valid(rows, open_end):
    out = []
    for c, m, s, e in rows:
        if s is None or (e is not None and e < s):
            continue
        end = e if e is not None else open_end
        if end >= s:
            out.append((c, m, s, end))
    return out


def _days(a, b):
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


@SETTINGS
@given(rows=intervals)
def test_in_force_per_day_matches_brute_force(spark, rows):
    present, values = set(), defaultdict(set)
    for c, m, s, e in _valid(rows, LAST):
        for d in _days(max(s, BASE), min(e, LAST)):
            present.add((c, d))
            if m is not None:
                values[(c, d)].add(m)
    want = {k: len(values[k]) for k in present}
    got = in_force_per_day(_frame(spark, rows), "country", "Response_measure", "date_start", "date_end",
                           BASE, LAST, "n").collect()
    assert {(r["country"], r["date"]): r["n"] for r in got} == want
    assert len(got) == len(want)


@SETTINGS
@given(rows=intervals)
def test_spans_match_brute_force(spark, rows):
    covered = defaultdict(set)
    for c, m, s, e in set(_valid(rows, LAST)):
        covered[(c, m)].update(_days(s, e))
    want = set()
    for (c, m), days in covered.items():
        ordered = sorted(days)
        start = prev = ordered[0]
        for d in ordered[1:]:
            if d != prev + dt.timedelta(days=1):
                want.add((c, m, start, prev))
                start = d
            prev = d
        want.add((c, m, start, prev))
    got = in_force_spans(_frame(spark, rows), "country", "Response_measure", "date_start", "date_end", LAST)
    rows_out = [(r["country"], r["Response_measure"], r["span_start"], r["span_end"]) for r in got.collect()]
    assert sorted(rows_out, key=repr) == sorted(want, key=repr)


@SETTINGS
@given(rows=intervals, daily=st.dictionaries(st.tuples(st.sampled_from(["A", "B"]), day),
                                             st.one_of(st.none(), st.integers(-5, 30)), max_size=30))
def test_window_totals_match_brute_force(spark, rows, daily):
    windows = [r for r in _valid(rows, LAST) if r[0] is not None]
    wdf = spark.createDataFrame(windows, "country string, measure string, s date, e date")
    ddf = spark.createDataFrame([(k[0], k[1], v) for k, v in daily.items()], "country string, date date, v int")
    got = window_totals(wdf, "country", "s", "e", ddf, "v").collect()
    assert len(got) == len(windows)
    for r in got:
        inside = [v for (c, d), v in daily.items() if c == r["country"] and r["s"] <= d <= r["e"] and v is not None]
        assert r["days"] == len(inside)
        assert r["total"] == (sum(inside) if inside else None)
