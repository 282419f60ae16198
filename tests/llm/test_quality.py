"""Rule statistics against a direct computation, and verdicts on labelled documents the forest has not seen."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from epicurate.llm.quality import DECIMALS, STATISTICS, IsolationForest, calibrate, judge, quality_report, ratios

WHITE = str.maketrans("\t\n\x0b\x0c\r", "     ")


def expected(text):
    text = text or ""
    words = [w for w in text.translate(WHITE).split(" ") if w]
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.translate(WHITE).strip(" "):
            repeated += line in seen
            seen.add(line)
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered), failed


ODD = [None, "", " \n\n", "a b c d e a b c d e", "x\nx\nx \n\nx", "é ü\x0bß\x1cq # | <", "a a a a a a", "one\x00two " * 30, "w " * 5000]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(ODD)], "doc_id long, text string, kept boolean").repartition(2)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: tuple(r[1:7]) for r in quality_report(docs, labels).collect()}
    assert got == {i: expected(t) for i, t in enumerate(ODD)}
    assert quality_report(docs.where("false"), labels).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    got = {r.doc_id: tuple(r[1:7]) for r in quality_report(docs, labels).collect()}
    assert got == {r.doc_id: expected(r.text) for r in docs.collect()}


def test_verdicts_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    got = judge(docs, labels.where("doc_id % 2 = 0")).where("NOT base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert got[got.quality == 1].kept.mean() > 0.98
    assert got[got.quality == 0].kept.mean() < 0.1


def test_forest_sets_outliers_apart():
    rows = np.vstack([np.random.default_rng(1).normal(size=(500, 2)), [[9, 9]]])
    scores = IsolationForest(rows).score(rows)
    assert scores.argmax() == 500


def test_every_labelled_document_sets_the_threshold(spark):
    # Made-up statistics: the bad documents have many symbols, and so have a few of the good ones.
    known = spark.range(0, 60_000, 1, 4).selectExpr(
        "id AS doc_id", *(f"{100 + k} + id % {7 + k} AS {name}" for k, name in enumerate(STATISTICS) if name != "n_symbols"),
        "IF(id % 10 = 0, 400, id % 5) + IF(id % 700 = 1, 300 + id % 200, 0) AS n_symbols", "IF(id % 10 = 0, 0, 1) AS quality").select("doc_id", *STATISTICS, "quality")
    columns, forest, limit = calibrate(known)
    rows = known.toPandas()
    scores = forest.score(ratios({name: rows[name].to_numpy() for name in STATISTICS})[:, columns]).round(DECIMALS)
    assert limit == np.quantile(scores[rows.quality == 1], 0.998, method="higher")
