"""Fingerprints and near-copy groups against a direct computation."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import xxhash

from epicurate.llm import simhash
from epicurate.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WHITE = str.maketrans("\t\n\x0b\x0c\r", "     ")


def print_of(text):
    words = [w for w in (text or "").translate(LOWER).translate(WHITE).split(" ") if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance=2):
    """Smallest id reachable, by comparing all pairs."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, i in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values[:k] ^ values[k]) <= distance):
            a, b = sorted((find(i), find(ids[j])))
            root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, scale):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
    prints = {r.doc_id: print_of(r.text) for r in docs.select("doc_id", "text").collect()}
    groups = groups_of(prints)
    got = simhash.near_copy_report(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


@pytest.mark.parametrize("pairwise", [4096, 4])
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_groups_of_random_rings(spark, distance, pairwise, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    random.seed(distance)
    values = [0, 2**64 - 1]
    for _ in range(12):
        values.append(random.getrandbits(64))
        for _ in range(25):
            values.append(random.choice(values[-20:]) ^ sum({1 << random.randrange(64) for _ in range(random.randint(0, 4))}))
    prints = dict(enumerate(values))
    df = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in prints.items()], "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.fingerprint_groups(df, distance).collect()}
    assert got == groups_of(prints, distance)


def test_empty_and_short_texts(spark):
    rows = [(5, None), (3, ""), (9, " \n"), (1, "One two"), (2, "one\ttwo"), (2, "one\ttwo")]
    got = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), (2, 1), (3, 3), (5, 3), (9, 3)]
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_long_chain_is_one_component(spark):
    order = random.Random(1).sample(range(1, 200), 199)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501)], "x long, y long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 1 for i in range(2, 200)} | {501: 500}


def test_rows_without_an_id(spark):
    rows = [(5, 0b111), (7, 0b1), (None, 0b1111), (None, 0b111), (9, 0b11111), (None, 1 << 60)]
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.fingerprint_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()}
    assert got == {(5, 0b111): 5, (7, 0b1): 5, (None, 0b1111): None, (None, 0b111): 5, (9, 0b11111): 5, (None, 1 << 60): None}
