"""Log probabilities of whole documents under an n-gram model of the corpus.

The model is a weighted backoff automaton.  Its states are the n-grams of the
training texts that can precede a token.  A token that was seen after the
current state follows that arc; otherwise a failure arc leads to the state
without its first token and adds its weight:

    p(w | state) = (count(state w) + m * p(w | shorter state)) / (count(state) + m)

which is the smoothing of a Dirichlet prior of weight ``m``.  A text is read
once from left to right; each token moves the state on and adds the logarithms
of the arcs it takes.

The automaton of a large corpus fits on no machine, and no machine needs all
of it.  Texts are dealt into blocks of bounded size, and a block needs only the
n-grams that its own texts hold:

1. every block asks for the counts of its words and pairs of words, with one
   message for each range of hashes that they fall into;
2. each range adds up what the blocks counted, slice by slice, and answers;
3. a longer n-gram is asked for only if both shorter ones inside it also occur
   in another block, because otherwise no other block can hold it;
4. every block builds its part of the automaton and reads its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurate.llm import texts as T

#: Bytes of text in a block, and bytes of text whose n-grams one range of hashes counts.
BLOCK_BYTES, RANGE_BYTES = 8 << 20, 24 << 20
#: N-grams that a range adds up at once, and tokens that a text is read on for before its next part is read beside it.
SLICE_GRAMS, SEGMENT = 1 << 20, 256
#: Bytes of text whose words are hashed at once; this takes about a hundred times as much memory.
HASHED_BYTES = 1 << 19
_START, _END = np.uint64(0xA5A5A5A5A5A5A5A1), np.uint64(0x5A5A5A5A5A5A5A53)
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "block long, part int, size int, small binary, large binary"


def _follow(state: np.ndarray, token: np.ndarray) -> np.ndarray:
    """The hash of an n-gram from that of all but its last token, and the last token."""
    return T.mix(state * _NEXT + token) | np.uint64(1)


def _tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = T.bytes_of(column, "\n")
    data = T.LOWER[data]
    starts, ends = T.word_spans(data, T.NOT_SPACE)
    words = np.searchsorted(starts, at)
    first = words + np.arange(len(words))
    tokens = np.empty(first[-1], np.uint64)
    is_end = np.zeros(len(tokens), bool)
    is_end[first[1:] - 1] = True
    tokens[is_end] = _END
    tokens[~is_end] = T.word_hashes(data, starts, ends) | np.uint64(1)
    return tokens, first


def _tokens(texts: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, and where each text's begin. The end of a text is its last token."""
    parts = [_tokens_of(batch.column(0)) for batch in T.slices(texts, size=HASHED_BYTES)]
    shift = np.cumsum([0, *(len(tokens) for tokens, _ in parts)])
    first = np.concatenate([*(first[:-1] + own for (_, first), own in zip(parts, shift)), shift[-1:]])
    return np.concatenate([tokens for tokens, _ in parts]), first


@dataclass
class Level:
    """The n-grams of one length in a block."""

    grams: np.ndarray  #: the hashes of the distinct ones in order
    counts: np.ndarray  #: how often training texts hold them; first those of the block, then those of all
    where: np.ndarray  #: a token at which each one ends
    number: np.ndarray  #: the place among the distinct ones of the n-gram that ends at each token
    asked: np.ndarray  #: whether another block may hold it
    shared: np.ndarray  #: whether another block does


def _level(at: np.ndarray, train: np.ndarray, asked: np.ndarray | None) -> Level:
    order = np.argsort(at)
    order = order[len(at) - np.count_nonzero(at):]
    grams = at[order]
    is_new = np.diff(grams, prepend=np.uint64(0)) != 0
    new = np.flatnonzero(is_new)
    number = np.zeros(len(at), np.int32)
    number[order] = np.cumsum(is_new, dtype=np.int32) - 1
    counts = np.bincount(number[train & (at > 0)], minlength=len(new))
    where = order[new]
    return Level(grams[new], counts, where, number, np.ones(len(where), bool) if asked is None else asked[where], np.zeros(len(where), bool))


class Block:
    """The texts of a block, and what is known of their n-grams so far."""

    def __init__(self, texts: pa.Table, order: int, answers: pa.Table | None = None):
        """Counts n-grams of up to ``order`` tokens; ``answers`` adds what other blocks hold, for the lengths asked about so far."""
        self.texts = texts
        tokens, self.first = _tokens(texts.select(["text"]).to_batches())
        train = np.repeat(~texts.column("held_out").to_numpy(), np.diff(self.first))
        at = tokens  # the hash of the n-gram that ends at each token; zero where a text has none yet
        self.levels = [_level(at, train, None)]
        self._learn(answers, 1)
        for size in range(2, order + 1):
            asked = None
            if size > 2:
                own = self.levels[-1].shared[self.levels[-1].number] & (at > 0)
                asked = own & np.roll(own, 1)
            before = np.roll(at, 1)
            before[self.first[:-1]] = _START if size == 2 else 0
            at = np.where(before > 0, _follow(before, tokens), np.uint64(0))
            self.levels.append(_level(at, train, asked))
            self._learn(answers, size)

    def _learn(self, answers: pa.Table | None, size: int) -> None:
        own = answers and answers.filter(pc.equal(answers.column("size"), size)).sort_by("part")
        if own:
            level = self.levels[size - 1]
            totals = np.concatenate([_spread(a.as_py(), b.as_py()) for a, b in zip(own.column("small"), own.column("large"))])
            level.shared[level.asked] = totals > 0
            level.counts[level.shared] = totals[totals > 0] - 1


def _press(raw: bytes) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _release(pressed: bytes) -> bytes:
    return pa.decompress(pressed[8:], int.from_bytes(pressed[:8], "little"), "zstd", asbytes=True)


def _squeeze(counts: np.ndarray) -> tuple[bytes, bytes]:
    """Counts as one byte each, with the large ones in full beside them."""
    return _press(np.minimum(counts, 255).astype(np.uint8).tobytes()), counts[counts >= 255].astype(np.int64).tobytes()


def _spread(small: bytes, large: bytes) -> np.ndarray:
    counts = np.frombuffer(_release(small), np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, np.int64)
    return counts


def _pack(grams: np.ndarray) -> bytes:
    """Hashes in order as the gaps between them, all lowest bytes first; the highest are mostly zero, so they compress well."""
    return _press(np.diff(grams, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(_release(packed), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel(), dtype=np.uint64)


def _messages(block: int, level: Level, size: int, ranges: int) -> pa.Table:
    """What a block asks of every range that holds any of its n-grams of one length."""
    grams, counts = level.grams[level.asked], level.counts[level.asked]
    cuts = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    cut = np.concatenate([[0], np.searchsorted(grams, cuts), [len(grams)]])
    parts = np.flatnonzero(np.diff(cut))
    spans = [slice(cut[part], cut[part + 1]) for part in parts]
    pressed = [_squeeze(counts[span]) for span in spans]
    return pa.table({
        "block": pa.array(np.full(len(parts), block)), "part": pa.array(parts.astype(np.int32)), "size": pa.array(np.full(len(parts), size, np.int32)),
        "small": pa.array([small for small, _ in pressed], pa.binary()), "large": pa.array([large for _, large in pressed], pa.binary()),
        "grams": pa.array([_pack(grams[span]) for span in spans], pa.binary())})


def _add_up(table: pa.Table) -> pa.Table:
    """For each message to one range, one more than the total of every n-gram, or zero where no other block holds it."""
    grams = [_unpack(x.as_py()) for x in table.column("grams")]
    counts = [_spread(a.as_py(), b.as_py()) for a, b in zip(table.column("small"), table.column("large"))]
    low, high = min(int(own[0]) for own in grams), max(int(own[-1]) for own in grams)
    steps = sum(map(len, grams)) // SLICE_GRAMS + 1
    cuts = np.array([low + (high - low) * k // steps for k in range(1, steps)], np.uint64)
    edges = [np.concatenate([[0], np.searchsorted(own, cuts), [len(own)]]) for own in grams]
    for step in range(steps):
        spans = [slice(edge[step], edge[step + 1]) for edge in edges]
        distinct, number = np.unique(np.concatenate([own[span] for own, span in zip(grams, spans)]), return_inverse=True)
        totals = np.bincount(number, np.concatenate([own[span] for own, span in zip(counts, spans)]), len(distinct)).astype(np.int64)
        answers = np.where(np.bincount(number, minlength=len(distinct)) > 1, totals + 1, 0)[number]
        for own, span in zip(counts, spans):
            size = span.stop - span.start
            own[span], answers = answers[:size], answers[size:]
    small, large = zip(*map(_squeeze, counts))
    return table.select(["block", "part", "size"]).append_column("small", pa.array(small, pa.binary())).append_column("large", pa.array(large, pa.binary()))


class Automaton:
    """States and arcs by n-gram length: ``levels[k]`` has the n-grams of ``k + 1`` tokens, which are arcs from states of ``k`` tokens."""

    def __init__(self, block: Block, prior: float, tokens: int, distinct: int):
        self.block = block
        # The start of a text is a state too; it was passed once for each training text.
        ends = int(block.levels[0].counts[block.levels[0].number[-1]])
        self.start = len(block.levels[0].grams)
        before_first = np.zeros(block.first[-1], bool)
        before_first[block.first[:-1]] = True
        self.levels = []
        for k, level in enumerate(block.levels):
            if k:
                suffix = block.levels[k - 1].number[level.where]
                context = block.levels[k - 1].number[level.where - 1]
                if k == 1:
                    context = np.where(before_first[level.where], self.start, context)
                p = (level.counts + prior * 10.0 ** self.levels[-1]["arc"][suffix]) / (self.levels[-1]["count"][context] + prior)
                own = {"count": level.counts, "arc": np.log10(p), "shorter": suffix}
            else:
                p = (level.counts + 0.5) / (tokens + 0.5 * (distinct + 1))
                own = {"count": np.append(level.counts, ends), "arc": np.append(np.log10(p), 0), "shorter": np.zeros(self.start + 1, np.int32)}
            own["failure"] = np.log10(prior / (own["count"] + prior))
            self.levels.append(own)

    def read(self) -> np.ndarray:
        """The log probability of every token. Long texts are read in parts side by side, each from a few tokens earlier to reach its state."""
        first, order = self.block.first, len(self.levels)
        parts = -(-np.diff(first) // SEGMENT)
        text = np.repeat(np.arange(len(parts)), parts)
        begin = first[text] + SEGMENT * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
        end = np.minimum(begin + SEGMENT, first[text + 1])
        from_start = begin == first[text]
        begin = np.where(from_start, begin, begin - order + 1)
        lanes = np.argsort(begin - end, kind="stable")  # the longest first, so those still reading come first
        begin, end, length = begin[lanes], end[lanes], (from_start & (order > 1))[lanes].astype(np.int64)
        state = np.where(length, self.start, 0)
        out = np.zeros(first[-1])
        remaining = end - begin
        for step in range(int(remaining.max(initial=0))):
            active = int(np.searchsorted(-remaining, -step))
            at = begin[:active] + step
            score = np.zeros(active)
            waiting = length[:active].copy()
            for k in range(order - 1, -1, -1):
                own = np.flatnonzero(waiting == k)
                if not len(own):
                    continue
                arcs = self.levels[k]
                # A state is made of the last tokens read, so its arc is the n-gram that ends at the next one.
                arc = self.block.levels[k].number[at[own]]
                if k:
                    states = self.levels[k - 1]
                    found = arcs["count"][arc] > 0
                    lost, own, arc = own[~found], own[found], arc[found]
                    score[lost] += states["failure"][state[lost]]
                    state[lost] = states["shorter"][state[lost]]
                    waiting[lost] = k - 1
                score[own] += arcs["arc"][arc]
                waiting[own] = -1
                if k + 1 < order:
                    state[own], length[own] = arc, np.where(arcs["count"][arc] > 0, k + 1, 0)
                else:
                    state[own], length[own] = arcs["shorter"][arc], k
            out[at] = score  # a part's own score replaces what the next part got for the tokens before it
        return out


def _score(block: Block, prior: float, tokens: int, distinct: int) -> pa.Table:
    automaton, level = Automaton(block, prior, tokens, distinct), block.levels[0]
    return pa.table({
        "doc_id": block.texts.column("doc_id"), "held_out": block.texts.column("held_out"), "n_tokens": np.diff(block.first),
        "n_known": T.per_text(block.first, level.counts[level.number] > 0), "train_tokens": np.full(len(block.first) - 1, tokens),
        "base_score": np.add.reduceat(automaton.levels[0]["arc"][level.number], block.first[:-1]),
        "score": np.add.reduceat(automaton.read(), block.first[:-1])})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        level = _level(tokens := _tokens([batch])[0], np.ones(len(tokens), bool), None)
        yield pa.RecordBatch.from_arrays([pa.array(level.grams.view(np.int64)), pa.array(level.counts)], ["word", "times"])


def score_documents(docs: DataFrame, order: int = 3, prior: float = 20.0) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out`` (the model learns only
    from texts where it is false).  Tokens are the words between ASCII white
    space with A-Z lower-cased, then one end of text.  ``score`` is the log10
    probability of the text under the model of n-grams up to ``order`` tokens,
    ``base_score`` the same with single tokens and 0.5 added to each count;
    ``n_known`` counts tokens that the training texts hold.

    A null or blank text is only its end.  Repeated rows count each time, and
    rows without an id like any other.
    With no training text, every token is unknown and equally likely.  Other
    columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, ranges = size // BLOCK_BYTES + 1, size // RANGE_BYTES + 1
    words = docs.where("NOT held_out").select("text").mapInArrow(_count_words, "word long, times long")
    tokens, distinct = words.groupBy("word").agg(F.sum("times").alias("times")).agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()

    def ask(texts: pa.Table) -> pa.Table:
        block = Block(texts, min(order, 2))
        return pa.concat_tables(_messages(texts.column("block")[0].as_py(), level, k + 1, ranges) for k, level in enumerate(block.levels))

    def ask_longer(size: int):
        return lambda texts, answers: _messages(
            texts.column("block")[0].as_py(), Block(texts, size, answers).levels[-1], size, ranges)

    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).groupBy("block")
    answers = dealt.applyInArrow(ask, _COUNTS + ", grams binary").groupBy("part", "size").applyInArrow(_add_up, _COUNTS)
    for length in range(3, order + 1):
        asked = dealt.cogroup(answers.groupBy("block")).applyInArrow(ask_longer(length), _COUNTS + ", grams binary")
        answers = answers.unionByName(asked.groupBy("part", "size").applyInArrow(_add_up, _COUNTS))
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(
        lambda texts, answers: _score(Block(texts, order, answers), prior, tokens, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents under a model of those whose id's CRC-32 leaves another remainder than 1 by 5."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(docs.select("doc_id", "text", held_out.alias("held_out")))
