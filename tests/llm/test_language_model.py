"""Document scores against a direct computation, and better predictions than single words."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from epicurate.llm import language_model

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WHITE = str.maketrans("\t\n\x0b\x0c\r", "     ")


def expected(rows, order, prior, held_out):
    tokens = [(i, [w for w in (t or "").translate(LOWER).translate(WHITE).split(" ") if w] + ["</s>"]) for i, t in rows]
    counts = Counter()
    for i, own in tokens:
        if not held_out(i):
            line = ["<s>", *own]
            counts["<s>",] += 1
            for k in range(1, len(line)):
                for n in range(1, order + 1):
                    if k - n + 1 >= 0:
                        counts[tuple(line[k - n + 1:k + 1])] += 1
    single = {g: c for g, c in counts.items() if len(g) == 1 and g != ("<s>",)}
    total, distinct = sum(single.values()), len(single)
    out = []
    for i, own in tokens:
        base = score = 0.0
        line = ["<s>", *own]
        for k in range(1, len(line)):
            p = (single.get((line[k],), 0) + 0.5) / (total + 0.5 * (distinct + 1))
            base += math.log10(p)
            for n in range(2, order + 1):
                if k - n + 1 >= 0:
                    gram = tuple(line[k - n + 1:k + 1])
                    p = (counts[gram] + prior * p) / (counts[gram[:-1]] + prior)
            score += math.log10(p)
        out.append((i, held_out(i), len(own), sum((w,) in single for w in own), total, base, score))
    return sorted(out)


def same(got, wanted):
    got = sorted(map(tuple, got))
    assert [r[:5] for r in got] == [r[:5] for r in wanted]
    for a, b in zip(got, wanted):
        assert a[5:] == pytest.approx(b[5:], rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, scale, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 300_000)
    monkeypatch.setattr(language_model, "RANGE_BYTES", 500_000)
    monkeypatch.setattr(language_model, "SLICE_GRAMS", 20_000)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = language_model.held_out_scores(docs).collect()
    same(got, expected(rows, 3, 20.0, lambda i: zlib.crc32(str(i).encode()) % 5 == 1))
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)  # log probabilities: higher is better


@pytest.mark.parametrize("order", [1, 2, 4])
def test_longer_grams_and_odd_texts(spark, order):
    rows = [(1, "a b a b a b"), (2, "A b\na c"), (3, None), (4, ""), (5, "b a b x"), (6, "c"), (6, "c")]
    docs = spark.createDataFrame([(i, t, i == 5, 0) for i, t in rows], "doc_id long, text string, held_out boolean, block int")
    same(language_model.score_documents(docs, order=order, prior=2.0).collect(), expected(rows, order, 2.0, lambda i: i == 5))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    row = language_model.score_documents(docs).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
    assert language_model.score_documents(docs.where("false")).collect() == []


def test_texts_read_in_parts_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 400)
    monkeypatch.setattr(language_model, "RANGE_BYTES", 700)
    monkeypatch.setattr(language_model, "SEGMENT", 9)
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choice("abcdefg") for _ in range(draw.randint(0, 60)))) for i in range(60)] + [(None, "a b c d")]
    docs = spark.createDataFrame([(i, t, i is not None and i % 4 == 1) for i, t in rows], "doc_id long, text string, held_out boolean")
    got = [(-1 if r[0] is None else r[0], *r[1:]) for r in language_model.score_documents(docs, order=4, prior=3.0).collect()]
    same(got, expected([(-1 if i is None else i, t) for i, t in rows], 4, 3.0, lambda i: i > 0 and i % 4 == 1))


def test_memory_of_a_block():
    texts = pa.table({"text": [" ".join(f"{i}word{j}" for j in range(1000)) for i in range(400)], "held_out": [False] * 400})
    tracemalloc.start()
    language_model.Block(texts, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * texts.nbytes
