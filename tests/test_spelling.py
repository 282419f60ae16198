"""Similar names against the edit distance of all pairs, and suggestions by hand-written rows."""

from __future__ import annotations

import random

import fixtures as fx

from epicurate.operators.spelling import similar_names
from epicurate.plans import checks


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_all_close_pairs_are_found(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("ab\u00e9", k=draw.randint(0, 6))) for _ in range(120)]
    a, b = sorted(set(words[:60])), sorted(set(words[60:]))
    got = {tuple(r) for r in similar_names(spark.createDataFrame([(w,) for w in a], "a string"), spark.createDataFrame([(w,) for w in b], "b string")).collect()}
    assert got == {(x, y, distance(x, y)) for x in a for y in b if distance(x, y) <= 2}


def test_suggestions(spark):
    # Made-up misspellings of made-up countries.
    names = ["Alpha", "ALPHA ", "Alpa", "Alpa", "Betta", "Nowhere", None, "x" * 400]
    known = fx.lookup(spark, [("Alpha", "AL", "ALP", "Europe", 1), ("Beta", "BE", "BET", "Europe", 1), ("Bette", "BT", "BTT", "Europe", 1), ("Beta", "BE", "BET", "Europe", 1)])
    got = {tuple(r) for r in checks.country_name_suggestions(spark.createDataFrame([(n,) for n in names], "country string"), known).collect()}
    assert got == {("ALPHA ", "Alpha", 0, 1), ("Alpa", "Alpha", 1, 2), ("Betta", "Beta", 1, 1), ("Betta", "Bette", 1, 1),
                   ("Nowhere", None, None, 1), ("x" * 400, None, None, 1)}
