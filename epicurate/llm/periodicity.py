"""Passages of a text that repeat themselves back to back.

A *run* is a stretch of words that repeats one period several times and that
no neighbouring word extends.  A suffix automaton of the words has one state
for each set of places where the same strings end; its links form a tree.
Reading the text again, every word gives its place to all states on the path
to the root.  That path is in stretches that were last reached from the same
earlier place, and a link-cut tree keeps each of them as one unit:

- the distance back to the earlier place is a candidate for the period;
- if a string at least that long ends at both places, the last two periods are
  equal, and the run around them is read off the words.

Every run shows up this way, always with its smallest period.  Most texts
hardly repeat, so the automaton is built only for stretches in which every
three words in a row occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurate.llm import repeats
from epicurate.llm import texts as T

#: Consecutive words that must occur twice in a stretch worth searching.
_GRAM = 3


def _link_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's link and longest string, and the state of every prefix."""
    arcs: list[dict[int, int]] = [{}]
    link, longest, prefixes = [-1], [0], []
    last = 0
    for word in words:
        new = len(link)
        arcs.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state, last = last, new
        prefixes.append(new)
        while state >= 0 and word not in arcs[state]:
            arcs[state][word] = new
            state = link[state]
        if state < 0:
            continue
        target = arcs[state][word]
        if longest[target] == longest[state] + 1:
            link[new] = target
            continue
        # The target also stands for longer strings that do not end here, so the shorter ones get their own state.
        split = len(link)
        arcs.append(arcs[target].copy())
        longest.append(longest[state] + 1)
        link.append(link[target])
        link[target] = link[new] = split
        while state >= 0 and arcs[state].get(word) == target:
            arcs[state][word] = split
            state = link[state]
    return link, longest, prefixes


class LastPlaces:
    """Where the strings of every state ended last, for a tree of states given by ``parent``.

    A stretch of the tree with one last place is a splay tree ordered by depth;
    its root holds the place.  ``parent`` of such a root is the state above the stretch.
    """

    def __init__(self, parent: list[int]):
        self.parent = parent[:]
        self.above, self.below = [-1] * len(parent), [-1] * len(parent)
        self.place = [-1] * len(parent)

    def _lift(self, x: int) -> None:
        """Makes ``x`` the root of its splay tree."""
        parent, above, below = self.parent, self.above, self.below
        turns = []
        top = x
        while (up := parent[top]) >= 0 and (above[up] == top or below[up] == top):
            turns.append(up)
            top = up
        if top == x:
            return
        self.place[x] = self.place[top]
        while (p := parent[x]) >= 0 and (above[p] == x or below[p] == x):
            g = parent[p]
            if g >= 0 and (above[g] == p or below[g] == p):
                if (above[g] == p) == (above[p] == x):
                    self._turn(p)
                else:
                    self._turn(x)
            self._turn(x)

    def _turn(self, x: int) -> None:
        parent, above, below = self.parent, self.above, self.below
        p = parent[x]
        g = parent[p]
        if above[p] == x:
            inner = above[p] = below[x]
            below[x] = p
        else:
            inner = below[p] = above[x]
            above[x] = p
        if inner >= 0:
            parent[inner] = p
        parent[p], parent[x] = x, g
        if g >= 0:
            if above[g] == p:
                above[g] = x
            elif below[g] == p:
                below[g] = x

    def reach(self, state: int, place: int) -> list[tuple[int, int]]:
        """Gives ``place`` to ``state`` and all states above it; returns each stretch's lowest state there and old place."""
        found, rest, x = [], -1, state
        while x >= 0:
            self._lift(x)
            found.append((x, self.place[x]))
            cut = self.below[x]
            if cut >= 0:
                self.place[cut] = self.place[x]
            self.below[x] = rest
            rest, x = x, self.parent[x]
        self._lift(state)
        self.place[state] = place
        return found


def find_runs(words: list[int], min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of ``min_length`` words and ``min_exponent`` periods or more."""
    link, longest, prefixes = _link_tree(words)
    last, known, runs, n = LastPlaces(link), {}, [], len(words)
    for end, state in enumerate(prefixes):
        for lowest, place in last.reach(state, end):
            period = end - place
            if place < 0 or period > longest[lowest] or known.get(period, -1) >= end:
                continue
            low, high = end - 2 * period + 1, end + 1
            while low and words[low - 1] == words[low - 1 + period]:
                low -= 1
            while high < n and words[high] == words[high - period]:
                high += 1
            known[period] = high - 1
            if high - low >= max(min_length, min_exponent * period):
                runs.append((low, high - low, period))
    return runs


def repetitive_stretches(words: np.ndarray, first: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches outside of which no text has a run of three periods or more.

    In such a run, any three words in a row occur twice.  Stretches where that
    holds are searched again on their own while that shortens them much.
    """
    low, high = first[:-1], first[1:]
    while True:
        enough = high - low >= min_length
        low, high = low[enough], high[enough]
        count = high - low - _GRAM + 1
        part = np.repeat(np.arange(len(low)), count)
        at = np.arange(len(part)) + np.repeat(low - np.cumsum(count) + count, count)
        grams = part.astype(np.uint64)
        for k in range(_GRAM):
            grams = T.mix(grams * np.uint64(0x9E3779B97F4A7C15) + words[at + k].astype(np.uint64))
        order = np.argsort(grams)
        same = np.diff(grams[order]) == 0
        twice = np.zeros(len(part) + 2, bool)
        twice[1 + order[1:][same]] = True
        twice[1 + order[:-1][same]] = True
        other = np.diff(part, prepend=-1, append=-1) != 0
        begins = np.flatnonzero(twice[1:-1] & (~twice[:-2] | other[:-1]))
        ends = np.flatnonzero(twice[1:-1] & (~twice[2:] | other[1:]))
        before = (high - low).sum()
        low, high = at[begins], at[ends] + _GRAM
        if 10 * (high - low).sum() >= 9 * before:
            enough = high - low >= min_length
            return low[enough], high[enough]


def _search(batches: Iterator[pa.RecordBatch], min_length: int, min_exponent: int) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        data, starts, ends, first = repeats.words_of(batch.column(1))
        words = T.pack(data, starts, ends).dictionary_encode().indices.to_numpy()
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
        kept = np.ones(len(words), bool)
        for low, high in zip(*repetitive_stretches(words, first, min_length)):
            text = int(np.searchsorted(first, low, "right")) - 1
            for start, length, period in find_runs(words[low:high].tolist(), min_length, min_exponent):
                start += int(low)
                kept[start + period:start + length] = False
                runs[text].append((start - int(first[text]), length, period))
        data, starts, ends = T.joined_words(data, starts[kept], ends[kept])
        at = np.append(starts, len(data))[np.concatenate([[0], np.cumsum(kept)])[first]]
        collapsed = [data[a:max(a, b - 1)].tobytes() for a, b in zip(at[:-1], at[1:])]
        rows = [sorted(own, key=lambda run: (run[0], run[2])) for own in runs]
        flat = np.array([run for own in rows for run in own], np.int64).reshape(-1, 3)
        listed = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(column) for column in flat.T], ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(first)), listed, pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are runs without ASCII white space.  ``runs`` lists ``start``,
    ``length`` and ``period``, in words, of every maximal stretch in which words one
    period apart are equal, if it has ``min_length`` words and ``min_exponent`` periods;
    the period is the smallest that fits.  ``collapsed`` has
    the text's words, joined by one space, without those that any run
    repeats: of each run, only the first period stays.

    A null or blank text has no words and no runs.  Repeated rows and rows
    without an id are treated like any other.  Other columns of ``docs`` are
    ignored.  A task holds one repetitive stretch at a time, at about one
    kilobyte a word.
    """
    if min_exponent < 3 or min_length < 4:
        raise ValueError("runs need at least three periods and four words")
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _search(batches, min_length, min_exponent),
        "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, the longest of them, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
