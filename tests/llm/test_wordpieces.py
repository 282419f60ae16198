"""Piece counts against greedy matching and a public tokenizer with the same vocabulary."""

from __future__ import annotations

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from epicurate.llm.wordpieces import Automaton, read_ranks, token_counts


def greedy(word, starts, inner):
    at = total = 0
    while at < len(word):
        pieces = inner if at else starts
        size = next((n for n in range(len(word) - at, 0, -1) if word[at:at + n] in pieces), 0)
        if not size:
            return 0
        at, total = at + size, total + 1
    return total


@settings(max_examples=400, deadline=None)
@given(st.sets(st.text("abc", min_size=1, max_size=5)), st.sets(st.text("abc", min_size=1, max_size=5)), st.text("abcd", min_size=1, max_size=12))
def test_count_is_greedy(starts, inner, word):
    assert Automaton(starts, inner).count(word) == greedy(word, starts, inner)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents(spark, scale):
    starts, inner = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    names = ["[UNK]", *dict.fromkeys(starts), *("##" + p for p in dict.fromkeys(inner))]
    model = WordPiece({p: i for i, p in enumerate(names)}, unk_token="[UNK]", max_input_chars_per_word=10**6)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))
    wanted = {}
    for row in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[!-/:-@\[-`{-~]", row.text or "")
        tokens = [model.tokenize(w) for w in words]
        wanted[row.doc_id] = (len(words), sum(map(len, tokens)), sum(t[0].id == 0 for t in tokens))
    assert {r.doc_id: tuple(r[1:]) for r in token_counts(docs).collect()} == wanted


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "a-b \x01c", 0), (3, "a-b \x01c", 0), (4, "ab" * 50_000, 0)], "doc_id long, text string, n_words int")
    got = sorted(tuple(r) for r in token_counts(docs, (["a", "-", "ab"], ["ab"])).collect())
    assert got == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 4, 4, 2), (3, 4, 4, 2), (4, 1, 50_000, 0)]
    assert token_counts(docs.where("false"), ([], [])).collect() == []
