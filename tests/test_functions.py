"""Column functions on their own, including independence from the session time zone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from epicurate import functions as X


def test_percentage_cleaning_rules(spark):
    texts = ["15.6 p", "4.4 bep", "1.005", ": ", ":", "", "100.0", "1.5 E", " 24.2 ", None, "99.994"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(X.to_percentage("t")).collect()]
    assert got == [Decimal("15.60"), Decimal("4.40"), Decimal("1.01"), None, None, None, None, None,
                   Decimal("24.20"), None, Decimal("99.99")]


def test_prefix_removal_is_unanchored_and_split_items_may_be_missing(spark):
    df = spark.createDataFrame([("PC_Y0_14,AL",), ("PC_PC_Y15_24",), ("Y25_49,AL,extra",)], "k string")
    rows = df.select(X.strip_prefix(X.split_item("k", ",", 0)), X.split_item("k", ",", 1)).collect()
    assert [tuple(r) for r in rows] == [("Y0_14", "AL"), ("Y15_24", None), ("Y25_49", "AL")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_calendar_days_do_not_depend_on_session_zone(spark, zone):
    instant = dt.datetime(2023, 5, 13, 18, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant, dt.date(2023, 5, 6))], "ts timestamp, d date")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = df.select(
            X.utc_date("ts"), X.zoned_date_label("ts", "Asia/Kolkata"), X.delay_days("d", "ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (dt.date(2023, 5, 13), "2023-05-14", 7)


def test_week_literal_and_integer_keys(spark):
    df = spark.createDataFrame([(5, "2021"), (12, " 7"), (1, "x")], "w int, t string")
    rows = df.select(X.week_literal("w"), X.int_key("t")).collect()
    assert [tuple(r) for r in rows] == [("W5", 2021), ("W12", 7), ("W1", None)]
