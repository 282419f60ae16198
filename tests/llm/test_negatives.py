"""Hard negatives against a search of all pairs in whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epicurate.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id int, rank int"


def expected(rows, asks, scale=256, positives=5, count=3):
    usable = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(scale * x) for x in vector]) for i, (label, vector) in usable.items()}
    out = []
    for a, (label, vector) in whole.items():
        if not asks(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own) for i, (own, other) in whole.items() if i != a)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fitting = [(i, -s) for s, i, own in scored if own != label and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(a, positive, k + 1, i, -score, s) for k, (i, s) in enumerate(fitting[:count])]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 19, 150])
def test_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_COMPONENTS", block)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(160):
        vector = [float(np.float32(round(c + draw.gauss(0, 0.6), 1))) for c in centres[i % 4]]
        rows.append((i, (i + (i % 7 == 0)) % 4, vector, 0, 0))
    rows += [rows[10], rows[20], (5, 3, rows[6][2], 1, 1), (200, 1, rows[1][2][:5], 0, 0), (201, 1, [], 0, 0)]
    rows += [(210, None, rows[0][2], 0, 0), (215, 1, None, 0, 0), (None, 1, rows[1][2], 0, 0), (220, 1, [1.0, None], 0, 0),
             (225, 1, [float("nan")] * 8, 0, 0), (230, 2, [float("inf")] * 8, 0, 0)]
    got = negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 5 == 0)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.mine_hard_negatives(none, F.col("vec_id") % 5 == 0).collect() == []
    one = spark.createDataFrame([(5, 1, [1.0], 0, 0)], SCHEMA)
    assert negatives.mine_hard_negatives(one, F.col("vec_id") % 5 == 0).collect() == []


@pytest.mark.parametrize("width, size", [(3, 2**23), (64, 200), (2500, 300_000)])
def test_exact_scores(width, size):
    draw = np.random.default_rng(1)
    rows, queries = draw.integers(-size, size, (40, width)), draw.integers(-size, size, (9, width))
    longest = float(np.sqrt((queries.astype(float) ** 2).sum(1).max()))
    assert (negatives.Scorer(rows, longest)(queries) == queries @ rows.T).all()
