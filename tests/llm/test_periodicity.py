"""Runs against a search of every start and period."""

from __future__ import annotations

import hashlib
import random

import pytest

from epicurate.llm import periodicity


def every_run(words, min_length=6, min_exponent=4):
    found = {}
    n = len(words)
    for period in range(1, n // min_exponent + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_exponent * period):
                found.setdefault((start, end), period)  # periods ascend, so the first is the smallest
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def expected(text):
    words = [w for w in (text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
    runs = every_run(words)
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def test_automaton_finds_every_run():
    draw = random.Random(5)
    for _ in range(400):
        words = []
        while len(words) < draw.randint(0, 80):
            words += [draw.randint(0, 2) for _ in range(draw.randint(1, 9))] * draw.randint(1, 6)
        assert sorted(periodicity.find_runs(words, 6, 4)) == every_run(words)


def test_texts(spark):
    draw = random.Random(6)
    texts = [None, "", " \n", "a " * 5, "a " * 6, "a\tb " * 4, "é b c " * 4 + "é", "x " + "a b " * 5 + "a c " + "q q q q q q", "la " * 5000]
    for _ in range(150):
        words = []
        for _ in range(draw.randint(1, 6)):
            words += [draw.choice("abcd") for _ in range(draw.randint(1, 12))] * draw.choice([1, 1, 2, 4, 5])
        texts.append(" ".join(words))
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(3, texts[3], 2), (None, texts[5], 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed)
                 for r in periodicity.collapse_runs(docs).collect())
    assert got == sorted((-1 if k is None else k, *expected(t)) for k, t, _ in rows)


def test_report(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c d b c d b c d b c d b c d"), (2, None)], "doc_id long, text string")
    one, two = periodicity.run_report(docs).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert one[:8] == (1, 2, 6, 15, 3, 5000, digest("0,6,1\n6,15,3\n"), digest("a b c d"))
    assert two[:8] == (2, 0, None, None, None, None, digest(""), digest(""))


def test_too_few_periods(spark):
    with pytest.raises(ValueError):
        periodicity.collapse_runs(spark.createDataFrame([], "doc_id long, text string"), min_exponent=2)
