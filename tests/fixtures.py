"""Small made-up feeds and dimensions for the edge-case tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicurate import schemas

D = dt.date


def lookup(spark: SparkSession, rows=None) -> DataFrame:
    # Made-up countries; "Twinland" is listed twice on purpose.
    rows = rows if rows is not None else [
        ("Alpha", "AL", "ALP", "Europe", 1000),
        ("Beta", "BE", "BET", "Europe", 2000),
        ("Twinland", "TW", "TWN", "Europe", 3000),
        ("Twinland", "TW", "TWN", "Europe", 3000),
    ]
    return spark.createDataFrame(rows, schemas.COUNTRY_LOOKUP)


def calendar(spark: SparkSession, start: str = "2019-12-23", end: str = "2023-01-15") -> DataFrame:
    """One row per day with calendar year, ISO week and ISO year_week."""
    days = spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}')) AS date")
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "date",
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("day_name"), F.dayofyear("date").alias("day_of_year"),
        (F.floor((F.dayofmonth("date") - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear("date").alias("week_of_year"), F.date_format("date", "MMMM").alias("month_name"),
        (F.year("date") * 100 + F.month("date")).alias("year_month"),
        (F.expr("extract(YEAROFWEEK FROM date)") * 100 + F.weekofyear("date")).cast("int").alias("year_week"),
    )


def cases(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.CASES_FEED)


def cases_arriving(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.CASES_FEED_ARRIVING)


def hospital(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.HOSPITAL_FEED)


def testing(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TESTING_FEED)


def population(spark: SparkSession, rows) -> DataFrame:
    """Rows of (packed_key, y2019); the other years are filled with ':'."""
    full = [(k,) + (":",) * 11 + (v,) for k, v in rows]
    return spark.createDataFrame(full, schemas.POPULATION_FEED)
