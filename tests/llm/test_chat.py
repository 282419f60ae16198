"""Turns of every layout, exact reading back of formatted conversations, and a plan of built-in functions."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from epicurate.llm import chat

digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    found = {}
    for r in rows:
        found.setdefault(r.conv_id, []).append((r.turn is not None, r.turn, r.role or "", r.text or ""))
    out = {}
    for key, own in found.items():
        own = sorted(own, key=lambda x: (x[0], x[1] or 0, x[2], x[3]))
        learned = "".join(x[3] for x in own if x[2] == "assistant")
        out[key] = (len(own), digest("".join(f"{x[2]}\n{x[3]}\n" for x in own)), len(learned), digest(learned))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conversations(spark, scale):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "conversations.parquet"))
    report = chat.formatted_digest(rows)
    assert {r.conv_id: tuple(r[1:5]) for r in report.collect()} == expected(rows.collect())
    assert "Python" not in report._jdf.queryExecution().toString()


def test_control_strings_survive(spark):
    random.seed(6)  # turns made up of control strings for the test
    parts = ["\\", "###", "#", " ", ":", ": ", "</turn>", "\n", "\\e", "\\b", "b", "user", "assistant", "é\U0001f600", " </turn>\n"]
    text = lambda: "".join(random.choice(parts) for _ in range(random.randint(0, 12)))
    rows = [(c, k, random.choice(["user", "assistant", text()]), text(), 1) for c in range(150) for k in range(random.randint(1, 6))]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted int")
    assert {r.conv_id: tuple(r[1:5]) for r in chat.formatted_digest(df).collect()} == expected(df.collect())
    assert chat.formatted_digest(df.where("false")).collect() == []


# Records made up for the test, of each layout.
RECORDS = [
    ('{"id": 4, "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": null}]}', [("user", "a"), ("assistant", "")]),
    ('{"messages": [{"role": "assistant", "tool_calls": [{"id": 1}]}, {"role": "tool", "content": "a"}, {"content": "b"}]}',
     [("assistant", ""), ("tool", "a"), ("", "b")]),
    ('{"conversations": [{"value": "a"}, {"from": "gpt", "value": "b"}]}', [("", "a"), ("assistant", "b")]),
    ('{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}], "text": 3}', [("user", "a"), ("assistant", "b")]),
    ('{"instruction": "a", "input": "c", "output": "b"}', [("user", "a\n\nc"), ("assistant", "b")]),
    ('{"instruction": "a", "input": "", "output": "b"}', [("user", "a"), ("assistant", "b")]),
    ('{"output": "b", "instruction": "a"}', [("user", "a"), ("assistant", "b")]),
    ('{"prompt": "a", "completion": "b"}', [("user", "a"), ("assistant", "b")]),
    ('{"prompt": null, "response": "b"}', [("user", ""), ("assistant", "b")]),
    ('{"other": 1}', []), ("no json", []), (None, []),
]


def test_layouts(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(RECORDS)], "id int, record string")
    got = {r.id: [tuple(x) for x in r.turns] for r in chat.canonical_turns_of_json(df, "id", "record").collect()}
    assert got == {i: turns for i, (_, turns) in enumerate(RECORDS)}
    typed = spark.createDataFrame([(1, "a", "b", 0.5)], "id int, prompt string, response string, score double")
    assert [tuple(x) for x in chat.canonical_turns(typed, "id").first().turns] == [("user", "a"), ("assistant", "b")]
    assert chat.canonical_turns(typed.select("id", "score"), "id").first().turns == []
