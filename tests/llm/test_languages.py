"""Profiles against their definition, and accuracy on texts that were not learned from."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from epicurate.llm import languages


def direct_profile(text):
    spaced = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "") + " "
    words = spaced.split()
    letters = [0]
    for word in words:
        letters += [*map(ord, word), 0]
    total = np.zeros(languages.DIMENSIONS)
    for triple in zip(letters, letters[1:], letters[2:]):
        bound = np.ones(languages.DIMENSIONS)
        for shift, code in enumerate(reversed(triple)):
            bound *= np.roll(languages._letter_vector(code), shift)
        total += bound
    return total


def test_profiles(monkeypatch):
    texts = ["The cat, the hat", None, "", " 12 ?", "a", "éÀ  x\n\nß", "中文字 и так", "x" * 50]
    wanted = np.array([direct_profile(text) for text in texts])
    # One letter is a word of its own; its group is gap, letter, gap.
    assert (languages.profiles(pa.array(texts)) == wanted).all()
    monkeypatch.setattr(languages, "_GROUPS", 3)
    monkeypatch.setattr(languages, "_CELLS", 7)
    assert (languages.profiles(pa.array(texts)) == wanted).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, scale):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
    got = languages.held_out_languages(docs).collect()
    wanted = {r.doc_id: r.lang for r in docs.collect() if r.lang is not None and r.text is not None}
    assert len(got) == docs.count()
    held = [r for r in got if r.held_out and r.doc_id in wanted]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got if r.doc_id is not None)
    assert all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == wanted[r.doc_id] for r in held) >= 0.97 * len(held) > 50


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 0.5), (2, "der Hund und die Katze", "de", 0.5), (3, "la", None, 0.1), (None, "the dog", "fr", 0.1),
            (4, None, "en", 0.1), (5, "12 + 3", "en", 0.1), (1, "the cat and the dog", "en", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    known = languages.learn_prototypes(docs, per_language=100)
    assert sorted(known) == ["de", "en"]
    got = {(r.doc_id, r.lang_pred) for r in languages.identify(docs, known).collect()}
    assert got >= {(1, "en"), (2, "de"), (None, "en"), (4, "und"), (5, "und")} and len(got) == 6
    assert {r.lang_pred for r in languages.identify(docs, {}).collect()} == {"und"}
    assert languages.held_out_languages(docs.where("false")).collect() == []
