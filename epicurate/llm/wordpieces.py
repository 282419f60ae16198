"""Token counts by greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie.  Where no piece goes on with the next character, a
failure link leads to the node that the rest of the matched characters reaches
after the pieces before it are popped, and the number of popped pieces is
stored with the link.  Every character of a word is therefore read once.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epicurate.llm import texts as T

_SPAN = 0x110000  # more than any character's number
#: 0 for white space and control characters, 2 for ASCII punctuation, 1 for the rest.
_KIND = np.ones(256, np.uint8)
_KIND[:33] = 0
_KIND[127] = 0
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2


class Automaton:
    """Counts the pieces of a word; ``starts`` may begin it and ``inner`` may go on with it."""

    def __init__(self, starts: Iterable[str], inner: Iterable[str]):
        self.step: dict[int, int] = {}
        parent, character, piece = [0, 0], [0, 0], [False, False]
        for root, words in ((0, starts), (1, inner)):
            for word in words:
                node = root
                for c in map(ord, word):
                    new = self.step.setdefault(node * _SPAN + c, len(parent))
                    if new == len(parent):
                        parent.append(node), character.append(c), piece.append(False)
                    node = new
                piece[node] = piece[node] or node > 1
        below: list[list[int]] = [[] for _ in parent]
        for node in range(2, len(parent)):
            below[parent[node]].append(node)
        self.fail, self.popped = [-1] * len(parent), [0] * len(parent)
        waiting = deque(below[0] + below[1])
        while waiting:
            node = waiting.popleft()
            waiting.extend(below[node])
            if piece[node]:
                self.fail[node], self.popped[node] = 1, 1
                continue
            at, popped = self.fail[parent[node]], self.popped[parent[node]]
            while at >= 0 and at * _SPAN + character[node] not in self.step:
                popped += self.popped[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.popped[node] = self.step[at * _SPAN + character[node]], popped

    def count(self, word: str) -> int:
        """Number of pieces, or 0 if greedy matching gets stuck."""
        step, fail, popped = self.step, self.fail, self.popped
        node = total = 0
        for c in map(ord, word):
            after = step.get(node * _SPAN + c)
            while after is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 0
                after = step.get(node * _SPAN + c)
            node = after
        while node != 1:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 0
        return total


def read_ranks(path: str) -> tuple[list[str], list[str]]:
    """Word starts and inner pieces of a file of byte-level tokens, one in base64 on each line.

    Tokens with a space before them start words; single characters may too.
    Tokens that are no whole characters are left out.
    """
    starts, inner = [], []
    with open(path, "rb") as lines:
        for line in lines:
            try:
                token = base64.b64decode(line.split()[0]).decode()
            except (UnicodeDecodeError, IndexError):
                continue
            word = token.removeprefix(" ")
            if word and not any(c.isspace() for c in word):
                if word != token or len(word) == 1:
                    starts.append(word)
                if word == token:
                    inner.append(word)
    return starts, inner


def _count(batches: Iterator[pa.RecordBatch], automaton: Automaton) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        data, at = T.bytes_of(batch.column(1), "\n")
        kind = _KIND[data]
        begins = kind == 2
        begins[1:] |= (kind[1:] == 1) & (kind[:-1] != 1)
        begins[:1] |= kind[:1] == 1
        inside = np.concatenate([[0], np.cumsum(kind > 0)])
        starts = np.flatnonzero(begins)
        first = np.searchsorted(starts, at)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(np.append(inside[starts], inside[-1])), pa.py_buffer(data[kind > 0])]).dictionary_encode()
        counts = np.array([automaton.count(w) for w in words.dictionary.to_pylist()], np.int64)
        counts = counts[words.indices.to_numpy()] if len(starts) else counts
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(first)), pa.array(T.per_text(first, np.maximum(counts, 1))), pa.array(T.per_text(first, counts == 0))],
            ["doc_id", "n_words", "n_tokens", "n_unknown"])


def token_counts(docs: DataFrame, vocabulary: tuple[Iterable[str], Iterable[str]] | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens, n_unknown`` for every row of ``docs`` (``doc_id``, ``text``).

    A word is a run of letters, digits and characters beyond ASCII, or one
    punctuation character.  ``vocabulary`` lists the pieces that may start a
    word and those that may go on with it; by default they come from the
    byte-level ranks in the folder ``TOKENIZER_DIR``.  A word that greedy
    matching cannot finish is one unknown token.

    A null or empty text has no words.  Repeated rows are counted each.
    """
    automaton = Automaton(*(vocabulary or read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _count(batches, automaton), "doc_id long, n_words long, n_tokens long, n_unknown long")
