"""Suffix sorting and string removal against direct comparison."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epicurate.llm import repeats
from epicurate.llm.suffixes import remove_repeated_strings, shorten, strings_removed, suffix_order


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_order(symbols):
    got = suffix_order(np.array(symbols, np.int64)).tolist()
    assert got == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def expected(rows, length):
    texts = [(i, (text or "").encode()) for i, text in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_short_strings_match_brute_force(spark):
    random.seed(5)
    rows = [(i, "".join(random.choice("abé") for _ in range(random.randint(0, 90)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "z" * 13), (103, "xy" * 400), (104, rows[5][1]), (105, rows[5][1] + "q" + rows[6][1])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, kept int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in remove_repeated_strings(docs, length=12, seed=4).collect()}
    assert got == expected(rows, 12)


def test_crowded_seeds_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_CLASSES", 3)
    random.seed(6)
    common = "the notice that every text of this table carries"
    rows = [(i, "".join([*random.choices("abé", k=20), common[random.randint(0, 9):], *random.choices("abé", k=20)])) for i in range(40)]
    docs = spark.createDataFrame([*rows, (None, rows[3][1])], "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in remove_repeated_strings(docs, length=12, seed=4).collect()}
    assert got.pop(None)[1:3] == (0, 0)  # a row without an id stays whole
    assert got == expected(rows, 12)


def test_no_rows(spark):
    assert strings_removed(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table_matches_brute_force(spark, scale):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in strings_removed(docs).collect()}
    assert got == expected(rows, 200)


@pytest.mark.parametrize("crowd", [3, 4096])
def test_texts_that_share_an_id(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "GROUP_CLASSES", crowd)
    random.seed(8)
    texts = ["".join(random.choices("abé", k=random.randint(0, 60))) for _ in range(60)] + ["ab" * 20] * 2
    by_text = expected(list(enumerate(texts)), 12)
    docs = spark.createDataFrame([(i // 3, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeated_strings(docs, length=12, seed=4).collect()]
    assert sorted(got) == sorted((i // 3, *by_text[i]) for i in range(len(texts)))
    shortened = sorted((r.doc_id, r.text.encode()) for r in shorten(docs, length=12, seed=4).collect())
    assert [i for i, _ in shortened] == sorted(i // 3 for i in range(len(texts)))
