"""Notices against a direct search, and licence expressions."""

from __future__ import annotations

import os
import re
import time

import pyarrow as pa
import pytest

from epicurate.llm import licences
from epicurate.llm.licences import BASE_PHRASES, evaluate, scan_licences


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = sorted((k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words))
                   if words[k:k + len(phrase.split())] == phrase.split())
    places = [k for k, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, scale):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
    got = scan_licences(docs).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in got} == {r.doc_id: expected(r.text) for r in docs.collect()}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


# Notices made up for the test.
NOTICES = {
    1: ("Under the\nMIT-license; CC BY NC, cc_by_nc!", "cc-by-nc,mit", 0.2),
    2: ("submit under the mit licenses", "", 0.0),
    3: ("we stand under the", "", 0.0),
    4: ("mit license", "", 0.0),
    5: ("// SPDX-License-Identifier: MIT OR GPL-2.0-only\nrest", "gpl,mit", 1.0),
    6: ("SPDX-License-Identifier: (MIT", "", 0.0),
    7: (None, "", 0.0),
    8: ("", "", 0.0),
    9: ("Apache License, Version 2.0. All rights reserved.", "all-rights-reserved,apache-2", 0.0),
}


def test_notices(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, (t, _, _) in NOTICES.items()], "doc_id long, text string, labels int").coalesce(1)
    got = {r.doc_id: r for r in scan_licences(docs).collect()}
    for i, (text, labels, score) in NOTICES.items():
        assert (got[i].labels, got[i].score) == (labels, score), text
        assert tuple(got[i][1:6]) == expected(text)
    assert scan_licences(docs.where("false")).collect() == []


@pytest.mark.parametrize("text, labels, freedom", [
    ("MIT", {"mit"}, 1.0), ("MIT AND GPL-2.0 OR 0BSD */", {"mit", "gpl", "bsd"}, 1.0), ("MIT AND (GPL-2.0 OR AGPL-3.0)", {"mit", "gpl", "agpl"}, 0.5),
    ("GPL-2.0+ WITH Classpath-exception-2.0", {"gpl"}, 0.6), ("Foo-1.0 and mit", {"foo-1.0", "mit"}, 0.3), ("Mitre-1", {"mitre-1"}, 0.3),
])
def test_expressions(text, labels, freedom):
    assert evaluate(text) == (labels, pytest.approx(freedom))


@pytest.mark.parametrize("text", ["", "OR MIT", "(MIT", "MIT AND", ")"])
def test_no_expressions(text):
    assert evaluate(text) is None


def test_time_grows_with_the_number_of_tags():
    def seconds(count, end):
        text = ("SPDX-License-Identifier: MIT OR Apache-2.0" + end) * count
        batch = pa.record_batch({"doc_id": pa.array([1]), "text": pa.array([text])})
        begin = time.perf_counter()
        (row,) = (b for b in licences._scan(iter([batch])))
        assert "mit" in row.column(6)[0].as_py().split(",")
        return time.perf_counter() - begin

    for end in ("\n", " "):
        assert seconds(40_000, end) < 4 * seconds(20_000, end) + 0.5
