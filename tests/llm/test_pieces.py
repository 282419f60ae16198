"""Segmentation against all segmentations of short texts, and exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc

import pytest

from epicurate.llm import pieces as P


@pytest.fixture(scope="module")
def pieces():
    return P.Pieces(P.default_model())


def every_way(unit, pieces):
    """All segmentations of a unit, best first."""
    if not unit:
        return [(0.0, ())]
    out = []
    size = next(n for n in (1, 2, 3, 4) if n == len(unit) or unit[n] & 0xC0 != 0x80)
    starts = [(unit[:k], pieces.ids[unit[:k]]) for k in range(1, len(unit) + 1) if unit[:k] in pieces.ids]
    heads = [(len(b), (i,)) for b, i in starts]
    if unit[:size] not in pieces.ids:
        heads.append((size, tuple(int(pieces.byte_ids[b]) for b in unit[:size])))
    for used, ids in heads:
        out += [(score + sum(pieces.scores[i] for i in ids), (*ids, *rest)) for score, rest in every_way(unit[used:], pieces)]
    return sorted(out, key=lambda x: (-x[0], x[1]))


@pytest.mark.parametrize("unit", [" the", " learning", "x", " ▁z", "  été", " \U0001f600a", "\nab"])
def test_n_best(pieces, unit):
    wanted = every_way(unit.encode(), pieces)[:6]
    got = P.n_best(unit.encode(), pieces, 6)
    assert [s for s, _ in got] == pytest.approx([s for s, _ in wanted])
    assert {i for s, i in got if s > got[-1][0] + 1e-9} == {i for s, i in wanted if s > wanted[-1][0] + 1e-9}


def apply(ids, edits):
    for e in sorted(edits, key=lambda e: -e["at"]):
        ids = ids[:e["at"]] + e["ids"] + ids[e["at"] + e["drop"]:]
    return ids


def test_n_best_of_whole_texts(spark, pieces):
    texts = ["a cat sat", "the un-do", "  in  it ", "ab", None, "", " ", "no▁no x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    for row in P.encode(docs, count=5).collect():
        text = texts[row.doc_id]
        assert row.restored
        if not text:
            assert (row.n_pieces, row.ids, row.alternatives) == (0, [], [])
            continue
        wanted = every_way(b" " + text.encode(), pieces)[:5]
        ways = [row.ids] + [apply(row.ids, [e.asDict() for e in a.edits]) for a in row.alternatives]
        scores = [row.score] + [a.score for a in row.alternatives]
        assert scores == pytest.approx([s for s, _ in wanted])
        assert [sum(pieces.scores[i] for i in way) for way in ways] == pytest.approx(scores)
        assert len({tuple(w) for w in ways}) == len(wanted)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_round_trip(spark, scale):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
    encoded = P.encode(docs)
    assert encoded.where("NOT restored").count() == 0
    back = {r.doc_id: r.text for r in P.decode(encoded).collect()}
    assert back == {r.doc_id: r.text or "" for r in docs.collect()}


def test_random_characters_and_no_rows(spark):
    random.seed(1)
    rows = [(i, "".join(random.choice("  ab▁é\n\x00\U0001f600中") for _ in range(random.randint(0, 50)))) for i in range(200)]
    docs = spark.createDataFrame([*rows, (999, "ab" * 20_000)], "doc_id long, text string")
    assert P.encode(docs, count=1).where("restored").count() == 201
    assert P.encode(docs.where("false")).collect() == []


@pytest.mark.parametrize("text", ["ab" * 20_000, "\u4e2dtheory" * 5_000])
def test_long_units_take_memory_in_proportion(pieces, text):
    unit = text.encode()
    tracemalloc.start()
    ways = P.n_best(unit, pieces, 3)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(ways) == 3 and all(b"".join(pieces.bytes[i] for i in ids) == unit for _, ids in ways)
    assert ways[0][0] >= ways[1][0] >= ways[2][0] and len({ids for _, ids in ways}) == 3
    assert peak < 4000 * len(unit)
