"""Approximate statistics against brute-force answers, open-choice previews,
and the shape of the physical plans (pushdown, broadcast, no Python UDFs)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from conftest import data_dir

from epicurate.operators import quality
from epicurate.plans import analytics, checks, curated
from epicurate.sources.feeds import Feeds


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_within_rank_tolerance(spark, scale):
    root = data_dir(scale)
    feed = Feeds(spark, root).cases().select("country", "indicator", "daily_count").collect()
    groups = defaultdict(list)
    for r in feed:
        if r["indicator"] in ("confirmed cases", "deaths") and r["daily_count"] is not None:
            groups[(r["country"], r["indicator"])].append(r["daily_count"])
    got = {(r["country"], r["indicator"]): r for r in analytics.daily_count_quantiles_query(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["value_count"] == n
        for q, col in [(0.5, "median_count"), (0.9, "p90_count")]:
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - rank) for r in ranks) <= 0.01 * n, (key, q, row[col])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_sources_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = defaultdict(set)
    for r in Feeds(spark, root).cases().select("continent", "source").collect():
        exact[r["continent"]]
        if r["source"] is not None:
            exact[r["continent"]].add(r["source"])
    got = {r["continent"]: r["approx_sources"] for r in analytics.distinct_sources_query(spark, root).collect()}
    assert set(got) == set(exact)
    for continent, sources in exact.items():
        n = len(sources)
        assert math.floor(0.95 * n) <= got[continent] <= math.ceil(1.05 * n)


def test_preview_takes_five_lookup_rows(spark):
    root = data_dir("odd")
    lookup = Counter(tuple(r) for r in Feeds(spark, root).countries().collect())
    shown = Counter(tuple(r) for r in checks.preview_lookup_rows_query(spark, root).collect())
    assert sum(shown.values()) == min(5, sum(lookup.values()))
    assert all(shown[k] <= lookup[k] for k in shown)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cases_plan_pushes_filters_prunes_columns_and_broadcasts(spark):
    df = curated.cases_deaths_query(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(continent), EqualTo(continent,Europe), IsNotNull(country_code)]" in plan
    assert "rate_14_day" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("query", [
    curated.hospital_weekly_query, curated.testing_weekly_query, analytics.measure_case_totals_query,
    analytics.country_week_overview_query, analytics.hospital_vs_cases_daily_query,
    analytics.cases_deaths_latest_corrections_query, analytics.active_measures_daily_query,
])
def test_plans_stay_in_the_jvm_without_pair_joins(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert banned not in plan


def test_repeated_rows_are_first_counted_by_hash(spark):
    rows = spark.createDataFrame([(1, None, 0.0), (1, None, -0.0), (1, "a", 2.0), (None, None, None), (None, None, None), (None, "a", 1.0)],
                                 "id int, name string, value double")
    found = quality.repeated_rows(rows)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, None, 0.0, 2), (None, None, None, 2)]
    first = [line for line in _plan(found).splitlines() if "HashAggregate" in line][-1]
    assert "keys=[_hash" in first and "name" not in first


def test_unusual_counts_collect_no_lists(spark):
    plan = _plan(checks.unusual_daily_counts_query(spark, data_dir("sf0.001")))
    assert "lag(" in plan and "collect_list" not in plan
