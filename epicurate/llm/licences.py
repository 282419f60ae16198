"""Licence notices in documents, and how freely they let the text be used.

One Aho-Corasick automaton finds notice phrases and identifier tags in the
words of a text.  What follows a tag is an expression such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``,
which a shunting-yard parser evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epicurate.llm import texts as T

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices.
PHRASES = {
    "gnu general public license": "gpl", "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "bsd license": "bsd", "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved", "licensed under cc by": "cc-by", "cc by sa": "cc-by-sa",
}
#: What introduces an expression.
TAG = "spdx license identifier"
#: How freely text under each licence may be used.
FREEDOM = {
    "public-domain": 1.0, "mit": 1.0, "bsd": 1.0, "apache-2": 1.0, "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6,
    "gpl": 0.5, "agpl": 0.4, "cc-by-nc": 0.2, "all-rights-reserved": 0.0,
}
#: For licences that the table above does not know.
UNKNOWN = 0.3
#: The label of an identifier is the longest of these that begins it, or else the identifier.
PREFIXES = {
    "apache-2": "apache-2", "mit": "mit", "bsd": "bsd", "0bsd": "bsd", "agpl": "agpl", "lgpl": "lgpl", "gpl": "gpl", "mpl": "mpl",
    "cc0": "public-domain", "unlicense": "public-domain", "cc-by": "cc-by", "cc-by-sa": "cc-by-sa", "cc-by-nc": "cc-by-nc",
}

_INSIDE = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_BINDS = {"or": 1, "and": 2, "with": 3}


def label_of(identifier: str) -> str:
    known = [p for p in PREFIXES if identifier == p or identifier.startswith(p) and not identifier[len(p)].isalpha()]
    return PREFIXES[max(known, key=len)] if known else identifier.rstrip("+")


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and freedom of the licence expression that ``expression`` begins with; None if it is none.

    A choice (or) is as free as its freest side, a sum (and) as its strictest,
    and an exception (with) frees its licence by a tenth.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def reduce() -> None:
        kind, (b_labels, b), (a_labels, a) = waiting.pop(), values.pop(), values.pop()
        if kind == "with":
            values.append((a_labels, min(1.0, a + 0.1)))
        else:
            values.append((a_labels | b_labels, max(a, b) if kind == "or" else min(a, b)))

    wants_value = True
    for token in re.finditer(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*|[^\s()]", expression):
        word = token[0].lower()
        if wants_value and word == "(":
            waiting.append(word)
        elif wants_value and word not in _BINDS and word[0].isalnum() and word[0].isascii():
            label = label_of(word.rstrip("."))
            values.append(({label}, FREEDOM.get(label, UNKNOWN)))
            wants_value = False
        elif not wants_value and word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                reduce()
            waiting.append(word)
            wants_value = True
        elif not wants_value and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                reduce()
            waiting.pop()
        else:
            break  # prose or a comment sign goes on after the expression
    if wants_value or "(" in waiting:
        return None
    while waiting:
        reduce()
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *PHRASES, TAG]:
        automaton.add_word(phrase + " ", phrase)
    automaton.make_automaton()
    return automaton


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in T.slices(batches):
        raw, at = T.bytes_of(batch.column(1), "\n")
        data = T.LOWER[raw]
        starts, ends = T.word_spans(data, _INSIDE)
        first = np.searchsorted(starts, at)
        joined, low, high = T.joined_words(data, starts, ends)
        rows = batch.num_rows
        n_base = np.zeros(rows, np.int64)
        first_word, last_word = [None] * rows, [None] * rows
        base: list[set[str]] = [set() for _ in range(rows)]
        labels: list[set[str]] = [set() for _ in range(rows)]
        freedom = np.full(rows, np.inf)
        tags: list[tuple[int, int]] = []
        for end, phrase in automaton.iter(joined.tobytes().decode("latin-1")):
            start = end - len(phrase)
            word = int(np.searchsorted(low, start))
            last = word + phrase.count(" ")
            text = int(np.searchsorted(first, word, "right")) - 1
            if word == len(low) or low[word] != start or last >= first[text + 1]:
                continue  # inside a longer word, or over the end of the text
            if phrase == TAG:
                tags.append((text, int(ends[last])))
                continue
            label = BASE_PHRASES.get(phrase) or PHRASES[phrase]
            if phrase in BASE_PHRASES:
                n_base[text] += 1
                first_word[text] = word - int(first[text]) if first_word[text] is None else first_word[text]
                last_word[text] = word - int(first[text])
                base[text].add(label)
            labels[text].add(label)
            freedom[text] = min(freedom[text], FREEDOM[label])
        # An expression ends with its line, and at the latest with the next tag.
        lines = np.flatnonzero(raw == 10)
        for (text, begin), (_, next_tag) in zip(tags, [*tags[1:], (0, len(raw))]):
            line = raw[begin:min(int(lines[np.searchsorted(lines, begin)]), next_tag)].tobytes().lstrip(b" \t:")
            if found := evaluate(line.decode(errors="replace")):
                labels[text] |= found[0]
                freedom[text] = min(freedom[text], found[1])
        join = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(first)), pa.array(n_base), pa.array(first_word, pa.int64()), pa.array(last_word, pa.int64()),
             join(base), join(labels), pa.array(np.where(np.isinf(freedom), 0.0, freedom))],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of ``docs`` (``doc_id``, ``text``).

    - ``n_words``: words (letters, digits and characters beyond ASCII, A-Z lower-cased).
    - ``n_base``, ``first_word``, ``last_word``: how often a base phrase stands in the text, whatever is
      between its words, and the first and last place, counting words from 0 (null without one).
    - ``base_labels``, ``labels``: distinct labels of the base phrases, and of all notices and
      expressions, in order and joined by commas.
    - ``score``: how freely the text may be used, 0 to 1: that of its strictest notice, and 0 without any.

    A null or empty text has no words.  Repeated rows are scanned each.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
