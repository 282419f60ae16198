"""Training documents that hold passages of a benchmark, edited or not.

Short runs of words from the benchmark items are seeds.  Where a seed occurs in
a document, however common it is, the passage around it is aligned with the item
by the Smith-Waterman method, which tolerates changed, missing and added words.
Everyday phrases occur in many passages that hold little else of the item.  An
upper bound of the score, from the item's words that the passage holds in any
order, rules these out before the alignment and never a passage that would count.

With two words a seed, every copy whose words were only replaced or left out is
found: an alignment that reaches half of the best possible score keeps two
neighbouring words somewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurate.llm import texts as T

#: Bytes of benchmark text sent to every task at once; a larger benchmark is searched for in several blocks.
BLOCK_BYTES = 4 << 20
#: Longer items are aligned in equal pieces of at most this many words, whose scores are added up.
PIECE_WORDS = 64
#: Pairs of a seed's place and a piece that are looked at together.
PAIRS = 1 << 20
#: What a pair of words adds to an alignment: equal, different, or one of them missing.
EQUAL, DIFFERENT, MISSING = 2, -1, -1

_WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and the number of the first word of each text; A-Z are lower-cased and punctuation is skipped."""
    data, at = T.bytes_of(column, "\n")
    data = T.LOWER[data]
    starts, ends = T.word_spans(data, _WORD)
    return T.word_hashes(data, starts, ends), np.searchsorted(starts, at)


class Items:
    """Benchmark items cut into pieces, with their seeds."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, seed: int):
        words, first = _words(texts)
        self.ids, self.words, self.seed = ids, words, seed
        self.sizes = np.diff(first)
        parts = -(-self.sizes // PIECE_WORDS)
        self.item = np.repeat(np.arange(len(parts)), parts)
        part = np.arange(len(self.item)) - np.repeat(np.cumsum(parts) - parts, parts)
        self.start, self.end = (first[self.item] + self.sizes[self.item] * (part + k) // parts[self.item] for k in (0, 1))
        seeds = T.Hashes(words).of_length(seed)
        counts = np.maximum(self.end - self.start - seed + 1, 0)
        self.piece = np.repeat(np.arange(len(counts)), counts)
        self.offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = seeds[self.start[self.piece] + self.offset] if len(self.piece) else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.piece, self.offset = hashes[order], self.piece[order], self.offset[order]
        self.maybe = np.zeros(1 << 20, bool)  # most words of a corpus are ruled out by this alone
        self.maybe[self.hashes & np.uint64((1 << 20) - 1)] = True

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Places in ``words`` where a seed starts within one text."""
        seeds = T.Hashes(words).of_length(self.seed)
        at = np.flatnonzero(self.maybe[seeds & np.uint64((1 << 20) - 1)])
        place = np.minimum(np.searchsorted(self.hashes, seeds[at]), max(0, len(self.hashes) - 1))
        at = at[self.hashes[place] == seeds[at]] if len(self.hashes) else at[:0]
        return at[first[np.searchsorted(first, at, "right")] - at >= self.seed]


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row pair, and the place in the passage where it ends.

    Rows are padded with zeros in ``items`` and ones in ``passages``, which equal nothing.
    """
    width = items.shape[1]
    slope = -MISSING * np.arange(width + 1, dtype=np.int32)
    row = np.zeros((len(items), width + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for k in range(passages.shape[1]):
        pair = np.where(items == passages[:, k:k + 1], EQUAL, DIFFERENT)
        new = np.maximum(row + MISSING, 0)
        np.maximum(new[:, 1:], row[:, :-1] + pair, out=new[:, 1:])
        # A run of skipped item words costs the same each, so a running maximum covers runs of any length.
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        top = row.max(1)
        end[top > best] = k
        best = np.maximum(best, top)
    return best, end


def most(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """An upper bound of each row pair's alignment score: the best stretch of the item if words may match in any order."""
    row, low = np.arange(len(items))[:, None], np.uint64(4095)  # words that share their low bits only raise the bound
    held = np.zeros((len(items), 4096), bool)
    held[row, (passages & low).astype(np.int64)] = True
    total = np.zeros((len(items), items.shape[1] + 1), np.int32)
    equal = held[row, (items & low).astype(np.int64)] & (items != 0)
    np.cumsum(np.where(equal, EQUAL, max(DIFFERENT, MISSING)), axis=1, out=total[:, 1:])
    return (total - np.minimum.accumulate(total, axis=1)).max(1)


def _places(items: Items, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts, pieces that share a seed with them, and where the piece would begin, in steps of its length."""
    length = items.end - items.start
    places = items.occurrences(words, first)
    seeds = T.Hashes(words).of_length(items.seed)[places]
    lows = np.searchsorted(items.hashes, seeds)
    counts = np.searchsorted(items.hashes, seeds, "right") - lows
    part = np.cumsum(counts) // PAIRS
    for some in np.split(np.arange(len(places)), np.flatnonzero(np.diff(part)) + 1):
        if not len(some):
            continue
        at, low, many = places[some], lows[some], counts[some]
        entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at, piece = np.repeat(at, many), items.piece[entry]
        text = np.searchsorted(first, at, "right") - 1
        step = (at - items.offset[entry] - first[text]) // length[piece]
        yield tuple(np.unique(np.column_stack([text, piece, step]), axis=0).T)


def _join_pieces(items: Items, text: np.ndarray, piece: np.ndarray, best: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, item and score of each pair, adding up its pieces' best alignments, and where the best of them ends."""
    order = np.lexsort((best, piece, text))
    order = order[np.append(np.diff(piece[order]) | np.diff(text[order]), 1) != 0]
    text, item, best, end = text[order], items.item[piece[order]], best[order], end[order]
    begin = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(item, prepend=-1))
    total = np.add.reduceat(best, begin)
    order = np.lexsort((best, item, text))
    last = order[np.append(begin[1:], len(order)) - 1]
    return text[last], item[last], total / (EQUAL * items.sizes[item[last]]), end[last]


def _search(batches: Iterator[pa.RecordBatch], items: Items, least: float) -> Iterator[pa.RecordBatch]:
    length = items.end - items.start
    # Part of a long item may score less than the whole.
    enough = np.where(length < items.sizes[items.item], least / 4, least)
    for batch in T.slices(batches):
        words, first = _words(batch.column(1))
        ids = batch.column(0).to_numpy()
        found = []
        for text, piece, step in _places(items, words, first):
            # One passage covers all seeds of a step.
            slack = length[piece] // 4 + 2
            begin = np.maximum(first[text] + step * length[piece] - slack, first[text])
            stop = np.minimum(first[text] + (step + 2) * length[piece] + slack, first[text + 1])
            for some in np.array_split(np.argsort(length[piece], kind="stable"), len(piece) // 1000 + 1):
                own, width = piece[some], np.arange(length[piece[some]].max())
                place = items.start[own][:, None] + width
                rows = np.where(place < items.end[own][:, None], items.words[np.minimum(place, len(items.words) - 1)], np.uint64(0))
                place = begin[some][:, None] + np.arange((stop - begin)[some].max())
                passages = np.where(place < stop[some][:, None], words[np.minimum(place, len(words) - 1)], np.uint64(1))
                may = most(rows, passages) >= enough[own] * EQUAL * length[own]
                some, own = some[may], own[may]
                best, end = align(rows[may], passages[may])
                near = best >= enough[own] * EQUAL * length[own]
                found.append((text[some][near], own[near], best[near], (begin[some] - first[text[some]] + end)[near]))
        if any(len(part[0]) for part in found):
            text, item, score, end = _join_pieces(items, *map(np.concatenate, zip(*found)))
            near = score >= least
            text, item = text[near], item[near]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[text]), pa.array(items.ids[item]), pa.array(score[near]), pa.array(end[near]), pa.array(items.sizes[item])],
                ["doc_id", "item_id", "score", "last_word", "n_words"])


def contaminated(docs: DataFrame, benchmark: DataFrame, seed: int = 2, least: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, last_word, n_words`` of every document that holds a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` an integer ``item_id``
    and ``text``.  ``score`` is the best alignment of the item, 1 for an exact
    copy; ``last_word`` is where that passage ends in the document, counting
    words from 0, and ``n_words`` the item's length.  Pairs below ``least`` are left out.  Words are letters and
    digits, whatever their case and the punctuation between them.  An item of
    more than ``PIECE_WORDS`` words is aligned in pieces; those that hold at
    least a quarter of ``least`` add up to its score.

    Null and empty texts hold nothing, and items of fewer than ``seed`` words
    are too short to tell.  Rows without an id are left out.  Repeated rows
    give one result.
    """
    docs, benchmark = docs.select("doc_id", "text").where("doc_id IS NOT NULL"), benchmark.select("item_id", "text").where("item_id IS NOT NULL")
    blocks = (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().toArrow()
        items = Items(rows.column("item_id").to_numpy().astype(np.int64), rows.column("text").combine_chunks().cast(pa.string()), seed)
        found.append(docs.mapInArrow(lambda batches, items=items: _search(batches, items, least),
                                     "doc_id long, item_id long, score double, last_word long, n_words long"))
    best = F.max_by(F.struct("last_word", "n_words"), "score")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), best.alias("best")).select(
        "doc_id", "item_id", "score", "best.last_word", "best.n_words")
