"""Passage removal against a direct comparison of every window."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from epicurate.llm import repeats
from epicurate.llm.substrings import passages_removed, remove_repeated_passages

WHITE = " \t\n\x0b\x0c\r"


def words_of(text):
    return "".join(" " if c in WHITE else c for c in text or "").split(" ")


def expected(rows, window):
    words = {i: [w for w in words_of(text) if w] for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_small_windows_match_brute_force(spark):
    random.seed(3)
    rows = [(i, " ".join(random.choice("ab é ccc".split()) for _ in range(random.randint(0, 60)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n "), (103, "a " * 500), (104, rows[5][1]), (105, "x y a\x0bb\tb  a")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, spans string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest())
           for r in remove_repeated_passages(docs, window=8, seed=3).collect()}
    assert got == expected(rows, 8)


def test_crowded_seeds_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_CLASSES", 3)
    random.seed(4)
    common = "q w e r t y u i o p a s d".split()
    rows = [(i, " ".join([*random.choices("abc", k=9), *common[random.randint(0, 3):], *random.choices("abc", k=9)])) for i in range(40)]
    docs = spark.createDataFrame([*rows, (None, rows[3][1])], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest())
           for r in remove_repeated_passages(docs, window=8, seed=3).collect()}
    assert got.pop(None)[1] == 0  # a row without an id stays whole
    assert got == expected(rows, 8)


def test_no_rows(spark):
    assert passages_removed(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table_matches_brute_force(spark, scale):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages_removed(docs).collect()}
    assert got == expected(rows, 50)
    assert any(removed for _, removed, _ in got.values())


@pytest.mark.parametrize("crowd", [3, 4096])
def test_texts_that_share_an_id(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "GROUP_CLASSES", crowd)
    random.seed(7)
    rows = [(i // 3, " ".join(random.choices("ab", k=random.randint(0, 40)))) for i in range(60)] + [(4, "a b " * 9)] * 2
    texts = [(i, [w for w in text.split(" ") if w]) for i, text in rows]
    first = {}
    for i, own in sorted(texts):
        for k in range(len(own) - 7):
            first.setdefault(tuple(own[k:k + 8]), i)
    wanted = []
    for i, own in texts:
        gone = {j for k in range(len(own) - 7) if first[tuple(own[k:k + 8])] < i for j in range(k, k + 8)}
        wanted.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, remove_repeated_passages(docs, window=8, seed=3).collect())) == sorted(wanted)
