"""Invariants over generated rows: pivots preserve sums, unique-key lookups
preserve row counts, routing branches are disjoint and cover the input, and
merging days in any grouping gives the batch table."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import fixtures as fx
from compare import normalize

from epicurate import functions as X
from epicurate.operators.lookup import lookup
from epicurate.operators.reshape import branch_label, conditional_split, pivot_sum
from epicurate.plans import curated
from epicurate.streaming import merge

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

countries = st.sampled_from(["Alpha", "Beta", "Twinland", "Nowhere", None])
indicators = st.sampled_from(["confirmed cases", "deaths", "Deaths", None])
counts = st.one_of(st.none(), st.integers(-50, 500))
days = st.integers(1, 5).map(lambda d: dt.date(2020, 3, d))
case_rows = st.lists(st.tuples(countries, indicators, counts, days, st.sampled_from(["reg", "lab"])),
                     min_size=0, max_size=30)


def _feed(spark, rows, arrival=False):
    full = [(c, "C3", "Europe", 10, i, n, d, None, s) for c, i, n, d, s in rows]
    if arrival:
        full = [r + (dt.datetime(2020, 3, 6 + k % 4, tzinfo=dt.timezone.utc),) for k, r in enumerate(full)]
        return fx.cases_arriving(spark, full)
    return fx.cases(spark, full)


@SETTINGS
@given(rows=case_rows)
def test_pivot_preserves_sums(spark, rows):
    feed = _feed(spark, rows)
    wide = pivot_sum(feed, ["country", "date", "source"], "indicator", "daily_count",
                     ["confirmed cases", "deaths"], {"confirmed cases": "c", "deaths": "d"}).collect()
    for ind, col in [("confirmed cases", "c"), ("deaths", "d")]:
        want = [n for _, i, n, _, _ in rows if i == ind and n is not None]
        got = [r[col] for r in wide if r[col] is not None]
        assert sum(got) == sum(want)
    assert len(wide) == len({(c, d, s) for c, _, _, d, s in rows})


@SETTINGS
@given(rows=case_rows)
def test_unique_key_lookup_preserves_row_count(spark, rows):
    feed = _feed(spark, rows)
    unique = fx.lookup(spark).dropDuplicates(["country"]).select("country", "country_code_2_digit")
    assert lookup(feed, unique, "country").count() == len(rows)


@SETTINGS
@given(rows=case_rows)
def test_routing_branches_are_disjoint_and_cover(spark, rows):
    feed = _feed(spark, rows)
    branches = {"cases": [X.CONFIRMED_CASES], "deaths": [X.DEATHS]}
    parts = conditional_split(feed, "indicator", branches)
    labelled = feed.select(branch_label("indicator", branches, "discarded").alias("b")).collect()
    sizes = {name: df.count() for name, df in parts.items()}
    assert sizes["cases"] == sum(1 for r in labelled if r["b"] == "cases")
    assert sizes["deaths"] == sum(1 for r in labelled if r["b"] == "deaths")
    assert sum(1 for r in labelled if r["b"] == "discarded") == len(rows) - sizes["cases"] - sizes["deaths"]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=case_rows, split=st.integers(0, 4))
def test_merge_in_any_grouping_equals_batch(spark, scratch_dir, rows, split):
    feed = _feed(spark, rows, arrival=True)
    table = merge.DailyCasesTable(spark, os.path.join(scratch_dir, f"inv-{uuid.uuid4().hex[:8]}"))
    pub = merge.publication_days(feed)
    table.load(feed, pub[:split])
    table.load(feed, pub[split:])
    table.load(feed, pub)
    got = table.current(fx.lookup(spark)).drop("last_published_at")
    want = curated.cases_deaths(feed, fx.lookup(spark)).drop("creat_dt")
    assert normalize([tuple(r) for r in got.collect()]) == normalize([tuple(r) for r in want.collect()])
