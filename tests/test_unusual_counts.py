"""Planted outliers are flagged; corrections, gaps and short series are not."""

from __future__ import annotations

import datetime as dt

import fixtures as fx

from epicurate.plans import checks

FIRST, SENT, LATER = dt.date(2021, 3, 1), dt.datetime(2021, 9, 1), dt.datetime(2021, 9, 5)


def test_planted_outliers(spark):
    # Made-up counts: a weekly pattern with one far too high day, one corrected since, a gap, and a source of five weeks.
    def row(k, count, source="a", sent=SENT, country="Alpha"):
        return (country, "ALP", "Europe", 1, "confirmed cases", count, FIRST + dt.timedelta(k), None, source, sent)

    usual = lambda k: 100 + 50 * (k % 7 == 0)
    rows = [row(k, usual(k)) for k in range(84) if k not in (30, 40, 50)]
    rows += [row(40, 900), row(50, 900), row(50, usual(50), sent=LATER, country="alpha "), row(41, None, "b")]
    rows += [row(k, usual(k) + 800 * (k == 14), "b") for k in range(35)]
    got = [tuple(r) for r in checks.unusual_daily_counts(fx.cases_arriving(spark, rows)).collect()]
    assert got == [("ALPHA", "confirmed cases", "a", FIRST + dt.timedelta(40), 900, 100.0, 80.0)]
