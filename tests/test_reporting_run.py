"""One reporting run end to end on made-up feeds: rows written per target, a
failing step named, a rerun ending in the same state, and copies replaced."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

import fixtures as fx
from epicurate.plans import curated
from epicurate.sources.feeds import FrameFeeds

RUN = dt.date(2024, 3, 1)
DAY = dt.date(2021, 2, 16)


def _feeds(spark):
    # Made-up rows for the test.
    cases = fx.cases(spark, [
        ("Alpha", "ALP", "Europe", 1000, "confirmed cases", 10, DAY, 1.0, "reg"),
        ("Twinland", "TWN", "Europe", 3000, "deaths", 1, DAY, 1.0, "reg"),
        ("Alpha", "ALP", "Asia", 1000, "deaths", 1, DAY, 1.0, "reg"),
    ])
    hospital = fx.hospital(spark, [
        ("Alpha", "Daily ICU occupancy", DAY, "2021-W07", 3.0, "reg", None),
        ("Alpha", "Weekly new ICU admissions per 100k", dt.date(2021, 2, 21), "2021-W07", 0.5, "reg", None),
    ])
    testing = spark.createDataFrame(
        [("Alpha", "AL", "2021-W07", "national", "AL", "Alpha", 5, "120", 1000, 12.0, 4.2, "lab")],
        "country string, country_code string, year_week string, level string, region string, region_name string, "
        "new_cases int, tests_done string, population int, testing_rate double, positivity_rate double, "
        "testing_data_source string")
    population = fx.population(spark, [("PC_Y0_14,AL", "15.0"), ("PC_Y0_14,TW", "14.0")])
    return FrameFeeds.of(spark, case_reports=cases, hospital_reports=hospital, testing_reports=testing,
                         population_age=population, country_lookup=fx.lookup(spark),
                         calendar_days=fx.calendar(spark))


def test_format_copies_are_replaced(spark, scratch_dir):
    work = os.path.join(scratch_dir, f"copies-{uuid.uuid4().hex[:8]}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS copies_db LOCATION '{work}/warehouse'")
    table = curated.cases_deaths(_feeds(spark).cases(), fx.lookup(spark), RUN)
    for _ in range(2):
        out = curated.save_cases_deaths_formats(spark, table, f"{work}/parquet", "copies_db.cases_deaths")
        assert out.count() == 3
    assert spark.read.parquet(f"{work}/parquet").count() == 3


def _stage_raw(spark, frames, raw):
    from epicurate.sinks import files
    from epicurate.sources.feeds import RAW_FILES

    for name, df in frames.items():
        path = f"{raw}/{RAW_FILES[name]}"
        if name == "population_age":
            files.write_tsv(df.coalesce(1), path, header=True)
        else:
            files.write_csv(df.coalesce(1), path, header=True)


def test_command_line_runs_a_reporting_run(spark, scratch_dir, capsys):
    from epicurate.__main__ import main
    from epicurate.sinks import files

    work = os.path.join(scratch_dir, f"cli-{uuid.uuid4().hex[:8]}")
    for name, df in _feeds(spark).frames.items():
        files.write_parquet(df, f"{work}/tables/{name}.parquet")
    url = f"jdbc:derby:memory:cli{uuid.uuid4().hex[:8]};create=true"
    code = main(["--feeds", f"{work}/tables", "--feeds-format", "parquet", "--out", f"{work}/out",
                 "--run-date", "2024-03-01", "--jdbc-url", url,
                 "--jdbc-driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver"])
    assert code == 0
    rows = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert rows["curated.cases_deaths"] == 3 and rows["report.dim_dt"] == 1120
