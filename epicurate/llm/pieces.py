"""Encoding of texts into the pieces of a SentencePiece model, and back.

A text is cut before every run of spaces; no piece of the models handled here
reaches over such a cut, so each unit has a lattice of its own.  Distinct
units are segmented together: one forward Viterbi pass gives the best score of
every prefix, one backward pass how much the next best segmentation loses.
Where alternatives are asked for, only the units that lose least can change.
Their N-best segmentations come from an A* search from the end of the lattice,
for which the forward scores are an exact estimate of what is left.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from epicurate.llm import texts as T

#: Bytes of distinct units segmented at once.
_LATTICE_BYTES = 1 << 18


class Pieces:
    """Vocabulary and scores of a model file, as arrays that travel to the tasks.

    Models trained by merging store the rank of each merge instead of a log
    probability.  Zipf's law turns the place in the vocabulary into one.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(size)])
        self.bytes = [b""] * size  # control pieces stand for nothing
        self.byte_ids = np.zeros(256, np.int32)
        self.normal = []
        for i in range(size):
            if model.is_byte(i):
                self.bytes[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
                self.byte_ids[self.bytes[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes[i] = model.id_to_piece(i).replace("▁", " ").encode()
                self.normal.append(i)
        if (scores == np.round(scores)).all():
            rank = np.arange(1, len(self.normal) + 1)
            scores[self.normal] = -np.log(rank) - np.log((1 / rank).sum())
        worst = scores[self.normal].min()
        scores[self.byte_ids] = worst - 10
        self.listed = scores.tolist()
        self.scores = np.append(scores, -np.inf)  # the last stands for no piece
        self.ids = {self.bytes[i]: i for i in self.normal}
        reach = [b for b in self.ids if b" " in b.lstrip(b" ")]
        if reach:
            raise ValueError(f"pieces reach over a space, such as {reach[0]!r}")
        self._tables()

    def _tables(self) -> None:
        sizes = np.array([len(self.bytes[i]) for i in self.normal])
        data = np.frombuffer(b"".join(self.bytes[i] for i in self.normal), np.uint8)
        ends = np.cumsum(sizes)
        hashes = T.word_hashes(data, ends - sizes, ends)
        self.lengths, self.by_length = sorted(set(sizes.tolist()) | {1}), {}
        for size in self.lengths:
            own = np.flatnonzero(sizes == size)
            own = own[np.argsort(hashes[own])]
            maybe = np.zeros(1 << 18, bool)
            maybe[hashes[own] & np.uint64((1 << 18) - 1)] = True
            self.by_length[size] = hashes[own], np.array(self.normal, np.int32)[own], maybe

    def matches(self, data: np.ndarray) -> dict[int, np.ndarray]:
        """For each piece length, the piece that starts at each byte; bytes of characters without a piece stand for themselves."""
        hashes, none, out = T.Hashes(T.byte_symbols(data)), len(self.scores) - 1, {}
        for size, (known, ids, maybe) in self.by_length.items():
            found = np.full(len(data), none, np.int32)
            own = hashes.of_length(size)
            at = np.flatnonzero(maybe[own & np.uint64((1 << 18) - 1)]) if len(known) else np.zeros(0, np.int64)
            place = np.minimum(np.searchsorted(known, own[at]), len(known) - 1)
            hit = known[place] == own[at] if len(known) else np.zeros(0, bool)
            found[at[hit]] = ids[place[hit]]
            out[size] = found
        lead = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
        whole = np.zeros(len(data) + 4, bool)
        for size in (1, 2, 3, 4):
            if size in out:
                start = np.flatnonzero((lead == size) & (out[size] != none))
                for k in range(size):
                    whole[start + k] = True
        out[1] = np.where(whole[:len(data)], out[1], self.byte_ids[data])
        return out


def n_best(unit: bytes, pieces: Pieces, count: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``count`` best segmentations of a unit with their scores, best first. Every place in it is passed at most ``count`` times."""
    size = len(unit)
    edges: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by end: start and piece
    start = 0
    while start < size:
        after = start + 1
        while after < size and unit[after] & 0xC0 == 0x80:
            after += 1
        for end in range(start + 1, min(size, start + pieces.lengths[-1]) + 1):
            if (found := pieces.ids.get(unit[start:end])) is not None:
                edges[end].append((start, found))
        if unit[start:after] not in pieces.ids:
            for k in range(start, after):
                edges[k + 1].append((k, int(pieces.byte_ids[unit[k]])))
        start = after
    forward = [0.0] + [-np.inf] * size
    for end in range(1, size + 1):
        forward[end] = max((forward[start] + pieces.listed[i] for start, i in edges[end]), default=-np.inf)
    # A waiting entry names its last step; steps point back to the one before, so no entry holds a whole path.
    steps: list[tuple[int, int]] = [(-1, -1)]
    waiting, out, passed = [(-forward[size], 0, size, 0.0)], [], [0] * (size + 1)
    while waiting and len(out) < count:
        total, step, end, behind = heapq.heappop(waiting)
        if end == 0:
            path = []
            while step:
                piece, step = steps[step]
                path.append(piece)
            out.append((-float(total), tuple(path)))
            continue
        if passed[end] == count:
            continue  # better ways from here to the end of the unit already fill the result
        passed[end] += 1
        for start, i in edges[end]:
            score = behind + pieces.listed[i]
            steps.append((i, step))
            heapq.heappush(waiting, (-(forward[start] + score), len(steps) - 1, start, score))
    return out


def _segment(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pieces: Pieces, second: bool) -> tuple[np.ndarray, ...]:
    """Best segmentation of each unit of ``data`` (one spare byte after each): ids in a row, how many, scores, and the loss of the second best."""
    order = np.argsort(-sizes, kind="stable")
    start, size = starts[order], sizes[order]
    longest = int(size[0])
    alive = np.searchsorted(-size, -np.arange(longest + 1), "right")  # units of at least so many bytes
    matches, scores = pieces.matches(data), pieces.scores
    forward, back = np.zeros(len(data)), np.zeros(len(data), np.int32)
    for p in range(1, longest + 1):
        node = start[:alive[p]] + p
        best, step = np.full(len(node), -np.inf), np.zeros(len(node), np.int32)
        for length in pieces.lengths:
            if length > p:
                break
            score = forward[node - length] + scores[matches[length][node - length]]
            better = score > best
            best[better], step[better] = score[better], length
        forward[node], back[node] = best, step
    chosen = np.zeros(len(data), np.int32)  # length of the piece that starts here
    node, floor = start + size, start
    while len(node):
        step = back[node]
        node = node - step
        chosen[node] = step
        more = node > floor
        node, floor = node[more], floor[more]
    at = np.flatnonzero(chosen)
    ids = np.zeros(len(at), np.int32)
    for length in pieces.lengths:
        own = chosen[at] == length
        ids[own] = matches[length][at[own]]
    counts = np.diff(np.searchsorted(at, np.append(starts, len(data))))
    total, loss = forward[starts + sizes], np.full(len(starts), np.inf)
    if second:
        ahead, next_best = np.zeros(len(data)), np.full(len(order), -np.inf)
        for p in range(longest - 1, -1, -1):
            many = alive[p + 1]
            node, best = start[:many] + p, np.full(many, -np.inf)
            for length in pieces.lengths:
                fits = alive[p + length] if p + length <= longest else 0
                if not fits:
                    break
                score = scores[matches[length][node[:fits]]] + ahead[node[:fits] + length]
                best[:fits] = np.maximum(best[:fits], score)
                through = np.where(chosen[node[:fits]] == length, -np.inf, score + forward[node[:fits]])
                next_best[:fits] = np.maximum(next_best[:fits], through)
            ahead[node] = best
        loss[order] = np.maximum(forward[start + size] - next_best, 0)
    return ids, counts, total, loss


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, each with a space before it, where units begin (and the end), and the first unit of each text."""
    filled = pc.fill_null(column, "")
    data, at = T.bytes_of(pc.if_else(pc.equal(filled, ""), "", pc.binary_join_element_wise("", filled, " ")))
    if not len(data):
        return data, np.zeros(1, np.int64), np.zeros(len(at), np.int64)
    space = data == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[at[:-1][np.diff(at) > 0]] = True
    starts = np.flatnonzero(cut)
    return data, np.append(starts, len(data)), np.searchsorted(starts, at)


def _stretches(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``first``, in a row."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - counts), counts)]


def _alternatives(units: list[tuple[int, int, bytes]], best: float, pieces: Pieces, count: int, search) -> list[dict]:
    """The next best segmentations of a text from its units that lose least: (first piece, pieces, unit)."""
    found = [(0.0, ())]
    for at, size, unit in units:
        options = search(unit)
        found = sorted((lost + options[0][0] - score, edits + (((at, size, ids),) if k else ()))
                       for lost, edits in found for k, (score, ids) in enumerate(options))[:count]
    return [{"score": best - lost, "edits": [{"at": at, "drop": size, "ids": list(ids)} for at, size, ids in edits]} for lost, edits in found[1:]]


def _encode(batches: Iterator[pa.RecordBatch], pieces: Pieces, count: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    search = lru_cache(50_000)(lambda unit: n_best(unit, pieces, count))
    for batch in T.slices(batches):
        data, cuts, first = _units(batch.column(1))
        coded = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        code = coded.indices.to_numpy()
        plain, at = T.bytes_of(coded.dictionary)
        sizes = np.diff(at)
        ids, counts, scores, losses = [], [], [], []
        block = np.cumsum(sizes) // _LATTICE_BYTES
        for low, high in zip(*(lambda e: (e[:-1], e[1:]))(np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(sizes)))):
            own = sizes[low:high]
            starts = at[low:high] - at[low] + np.arange(high - low)
            spaced = np.zeros(own.sum() + len(own), np.uint8)
            spaced[np.arange(own.sum()) + np.repeat(np.arange(len(own)), own)] = plain[at[low]:at[high]]
            for out, values in zip((ids, counts, scores, losses), _segment(spaced, starts, own, pieces, count > 1)):
                out.append(values)
        ids, counts, scores, losses = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in (ids, counts, scores, losses))
        place = np.cumsum(counts) - counts
        per_unit = counts[code].astype(np.int64)
        encoded = _stretches(ids, place[code].astype(np.int64), per_unit)
        ends = np.concatenate([[0], np.cumsum(per_unit)])
        total = T.per_text(first, scores[code].astype(float))
        lists = pa.ListArray.from_arrays(pa.array(ends[first].astype(np.int32)), pa.array(encoded.astype(np.int32)))
        lost = losses[code]
        nearest = []
        for text in range(batch.num_rows if count > 1 else 0):
            a, b = first[text], first[text + 1]
            some = np.argpartition(lost[a:b], count - 2)[:count - 1] + a if b - a >= count else np.arange(a, b)
            some = sorted(some[np.isfinite(lost[some])].tolist())
            units = [(int(ends[u] - ends[a]), int(per_unit[u]), data[cuts[u]:cuts[u + 1]].tobytes()) for u in some]
            nearest.append(_alternatives(units, total[text], pieces, count, search))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(ends[first])), lists, pa.array(total),
             pa.array(nearest if count > 1 else [[]] * batch.num_rows, schema.field("alternatives").type),
             pc.equal(decoded(lists, pieces), pc.fill_null(batch.column(1), ""))],
            schema=schema)


def decoded(ids: pa.Array, pieces: Pieces) -> pa.Array:
    """The text of each list of piece ids; bytes that are no UTF-8 become replacement characters."""
    flat, counts = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.diff(ids.offsets.to_numpy())
    sizes = np.array([len(b) for b in pieces.bytes])
    table = np.frombuffer(b"".join(pieces.bytes), np.uint8)
    data = _stretches(table, (np.cumsum(sizes) - sizes)[flat], sizes[flat])
    at = np.concatenate([[0], np.cumsum(sizes[flat])])[np.concatenate([[0], np.cumsum(counts)])]
    # The space put before each text goes again.
    texts = [data[a + (a < b and data[a] == 32):b].tobytes() for a, b in zip(at[:-1], at[1:])]
    return pa.array([t.decode(errors="replace") for t in texts], pa.string())


_ENCODED = pa.schema([
    ("doc_id", pa.int64()), ("n_pieces", pa.int64()), ("ids", pa.list_(pa.int32())), ("score", pa.float64()),
    ("alternatives", pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))),
    ("restored", pa.bool_())])


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, count: int = 3, model: str | None = None) -> DataFrame:
    """``doc_id, n_pieces, ids, score, alternatives, restored`` for every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` is the best segmentation under the piece scores of ``model`` (a
    SentencePiece file that the driver reads).  ``alternatives`` are the next
    ``count - 1``, best first, as changes to it: at piece ``at``, ``drop``
    pieces give way to ``ids``.  ``restored`` says that decoding gives the
    text back, which holds for every text: characters without a piece are
    spelled in bytes.

    A model trained by merging has no piece scores of its own, so they follow
    from the places in its vocabulary; its usual encoder, which replays the
    merges, can choose other pieces for the same text.

    A null or empty text has no pieces.  Repeated rows are encoded each.
    """
    pieces = Pieces(model or default_model())
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, pieces, count, _ENCODED),
        "doc_id long, n_pieces long, ids array<int>, score double, "
        "alternatives array<struct<score:double,edits:array<struct<at:int,drop:int,ids:array<int>>>>>, restored boolean")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; a null list is an empty text."""
    pieces = Pieces(model or default_model())

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), decoded(batch.column(1), pieces)], ["doc_id", "text"])

    return encoded.selectExpr("doc_id", "coalesce(ids, array()) AS ids").mapInArrow(texts, "doc_id long, text string")
