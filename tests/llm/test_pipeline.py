"""The whole pipeline over small and odd tables, stage by stage."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as pipeline
from epicurate.llm import pieces
from epicurate.llm.repeats import store


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stages(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    schema, counts, before = docs.dtypes, [docs.count()], {r.doc_id: r.text for r in docs.collect()}
    for name, stage in pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, root), "stage")
        assert docs.dtypes == schema, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4]
    after = {r.doc_id: r for r in docs.collect()}
    assert all(r.n_chars == len(r.text) for i, r in after.items() if r.text != before[i])
    assert sum(r.text == before[i] for i, r in after.items()) > 0.8 * len(after)
    encoded = pipeline.run(spark, root)
    assert {r.doc_id: r.text for r in pieces.decode(encoded).collect()} == {i: r.text for i, r in after.items()}


def test_no_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").where("false")
    for name, stage in pipeline.STAGES:
        docs = store(stage(spark, docs, root), "stage")
        assert docs.count() == 0, name
