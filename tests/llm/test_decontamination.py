"""Planted benchmark passages are found, edited ones too, and other documents are left alone."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from epicurate.llm import decontamination
from epicurate.llm.decontamination import DIFFERENT, EQUAL, MISSING, align, contaminated, most


def test_alignment_matches_the_plain_recurrence():
    random.seed(2)
    for _ in range(60):
        a = [random.randint(2, 5) for _ in range(random.randint(1, 9))]
        b = [random.randint(2, 5) for _ in range(random.randint(1, 14))]
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i][j] = max(0, table[i - 1][j - 1] + (EQUAL if x == y else DIFFERENT), table[i - 1][j] + MISSING, table[i][j - 1] + MISSING)
        pair = np.array([a + [0, 0]], np.uint64), np.array([b + [1]], np.uint64)
        best, _ = align(*pair)
        assert best[0] == max(map(max, table))
        assert most(*pair)[0] >= best[0]


@pytest.mark.parametrize("block", [4 << 20, 300])
def test_planted_passages(spark, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    random.seed(4)
    words = ["".join(random.choice("aeioumnrst") for _ in range(random.randint(2, 7))) for _ in range(800)]
    prose = lambda n: [random.choice(words) for _ in range(n)]
    items = [prose(random.randint(16, 40)) for _ in range(12)] + [prose(300)]
    rows, wanted = [], set()
    for i in range(150):
        own = prose(random.randint(0, 300))
        if i % 3 == 0:
            k = i // 3 % len(items)
            passage = items[k][60:270] if len(items[k]) == 300 else list(items[k])
            if i % 2:  # every seventh word replaced, one dropped and one added
                passage[3::7] = prose(len(passage[3::7]))
                del passage[5]
                passage.insert(9, "extra")
            own[len(own) // 2:len(own) // 2] = passage
            wanted.add((i, k))
        rows.append((i, ", ".join(own).title(), i))
    rows += [(900, None, 0), (901, "", 0), (902, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4)
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(50, None), (51, "a b"), (None, "x")], "item_id int, text string")
    got = contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == wanted
    assert all(r.score == 1 for r in got if r.doc_id % 6 == 0 and r.item_id != 12)
    assert contaminated(docs.where("false"), benchmark).collect() == []
    assert contaminated(docs, benchmark.where("false")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_verbatim_items_are_all_found(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    items = [(r.item_id, r.text) for r in benchmark.dropna().collect()]
    wanted = {(d.doc_id, i) for d in docs.dropna(subset=["text"]).collect() for i, text in items if text and text in d.text}
    got = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert wanted and wanted <= got
    assert len(got) < 1.2 * len(wanted) + 3


def test_rows_without_an_id_are_left_out(spark):
    docs = spark.createDataFrame([(None, "one two three four five"), (2**60 + 1, "so one two three four five")], "doc_id long, text string")
    found = contaminated(docs.coalesce(1), spark.createDataFrame([(1, "one two three four five")], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(2**60 + 1, 1)]


@pytest.mark.parametrize("pairs", [1 << 20, 50])
def test_many_edited_copies_beside_an_exact_one(spark, pairs, monkeypatch):
    monkeypatch.setattr(decontamination, "PAIRS", pairs)
    item = [f"word{k}" for k in range(20)]
    edited = ["other" if k in (3, 7, 11, 15) else word for k, word in enumerate(item)]
    rows = [(0, " ".join(item))] + [(k, f"text {k} {' '.join(edited)} ends") for k in range(1, 1001)]
    rows += [(k, f"text {k} {' '.join(item[:3])} and nothing else of it") for k in range(2000, 2100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.score for r in found} == {0: 1.0} | dict.fromkeys(range(1, 1001), 0.7)


@pytest.mark.parametrize("length", [65, 67, 128, 130])
def test_the_end_of_a_long_item_is_no_copy(spark, length):
    item = [f"word{k}" for k in range(length)]
    texts = [item[-3:], item[-20:], item[-40:], item]
    docs = spark.createDataFrame([(k, f"before {' '.join(words)} after") for k, words in enumerate(texts)], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.score for r in found} == {k: share for k, share in ((2, 40 / length), (3, 1.0)) if share >= 0.5}


def score_of(item, words):
    """The best local alignment of two lists of words as a share of an exact copy's."""
    row, best = [0] * (len(item) + 1), 0
    for word in words:
        new = [0]
        for k, own in enumerate(item):
            new.append(max(0, row[k] + (EQUAL if own == word else DIFFERENT), row[k + 1] + MISSING, new[k] + MISSING))
        row, best = new, max(best, *new)
    return best / (EQUAL * len(item))


def test_recall_of_edited_copies(spark):
    random.seed(9)
    common = ["of", "the", "and", "to"]
    words = ["".join(random.choice("aeioumnrst") for _ in range(random.randint(3, 7))) for _ in range(400)]
    prose = lambda n: [random.choice(common if random.random() < 0.4 else words) for _ in range(n)]
    items, docs = [prose(random.randint(5, 45)) for _ in range(12)] + [prose(150)], []
    for i in range(130):
        passage = []
        for word in items[i % 13]:
            kind = random.random() / (0.05 + i % 5 / 12)
            passage += [] if kind < 0.3 else prose(1) if kind < 0.8 else [word, *prose(1)] if kind < 1 else [word]
        docs.append(prose(40) + passage + prose(40))
    docs += [prose(30) + items[12][:60] + prose(30), prose(30) + items[12][-3:]]
    wanted = {(i, k) for i, doc in enumerate(docs) for k, item in enumerate(items) if score_of(item, doc) >= 0.5}
    tables = (spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(rows)], f"{name} long, text string") for name, rows in (("doc_id", docs), ("item_id", items)))
    got = {(r.doc_id, r.item_id) for r in contaminated(*tables).collect()}
    print(f"recall {len(got & wanted) / len(wanted):.3f} of {len(wanted)}, others {len(got - wanted)}")
    assert len(got & wanted) >= 0.95 * len(wanted) and len(wanted) > 60
    assert len(got - wanted) <= 2 and not got & {(130, 12), (131, 12)}


def test_every_third_word_replaced(spark):
    item = [f"w{k}" for k in range(20)]
    doc = [f"x{k}" if k % 3 == 2 else word for k, word in enumerate(item)]
    got = contaminated(spark.createDataFrame([(1, " ".join(doc))], "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.n_words) for r in got.collect()] == [(1, 7, 20)]
