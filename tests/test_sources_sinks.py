"""Delimited sources, landing, snapshots, catalog tables and JDBC sinks."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

import fixtures as fx

from epicurate import functions as X
from epicurate import schemas
from epicurate.sources import delimited


def _dir(scratch_dir, label):
    path = os.path.join(scratch_dir, f"{label}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_typed_binds_by_position_and_nulls_bad_fields(spark, scratch_dir):
    d = _dir(scratch_dir, "cases")
    # Made-up feed lines: header names differ from the schema on purpose.
    path = _write(f"{d}/cases.csv", "a,b,c,d,e,f,g,h,i\n"
                  'Alpha ,ALP,Europe,12.5,deaths,x,2020-13-01,1.5,"s, ""quoted"""\n'
                  ',,,,,,,,\n'
                  '"",ALP,Europe,7,deaths,3,2020-01-02,,long\n')
    rows = delimited.read_cases_csv(spark, path).collect()
    assert rows[0]["country"] == "Alpha " and rows[0]["population"] is None
    assert rows[0]["daily_count"] is None and rows[0]["date"] is None
    assert rows[0]["source"] == 's, "quoted"'
    assert all(v is None for v in rows[1])
    assert rows[2]["country"] == "" and rows[2]["daily_count"] == 3


def test_catalog_decimal_rounds_and_header_check_rejects_other_layout(spark, scratch_dir):
    d = _dir(scratch_dir, "testing")
    wide = ",".join(f.name for f in schemas.TESTING_FEED_CATALOG.fields)
    path = _write(f"{d}/testing.csv", wide + "\nAlpha,AL,2020-W01,national,AL,Alpha,5,12,100,12.5,2.49,lab\n")
    row = delimited.read_testing_catalog_layout(spark, path).first()
    assert str(row["testing_rate"]) == "13" and str(row["positivity_rate"]) == "2"
    with pytest.raises(Exception):
        delimited.read_testing_csv(spark, path, check_header=True).collect()


def test_split_item_and_week_parsing(spark):
    labels = [("2021-W07",), ("2021-W7",), ("2021",), ("week ?",), (None,), ("2021-W00",)]
    df = spark.createDataFrame(labels, "l string")
    got = [(r[0], r[1]) for r in df.select(X.week_label_year("l"), X.week_label_week("l")).collect()]
    assert got == [(2021, 7), (2021, 7), (2021, None), (None, None), (None, None), (2021, 0)]


def test_curated_builds_survive_an_empty_selection(spark, scratch_dir, sf001):
    import datetime as dt

    from epicurate.config import Layout
    from epicurate.plans import curated
    from epicurate.sources.feeds import Feeds

    layout = Layout.under(f"{scratch_dir}/empty-{uuid.uuid4().hex[:8]}")
    built = curated.build_cases_deaths(spark, Feeds(spark, sf001), layout, dt.date(2024, 1, 1), continent="Nowhere")
    assert built.rows == 0 and set(built.stage_counts.values()) == {0}
