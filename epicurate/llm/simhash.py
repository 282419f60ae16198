"""Near-copies by SimHash: one fingerprint of 64 bits a document, linked where few bits differ.

Candidate pairs come from pigeonring filtering.  The bits form a ring of
2d + 1 segments, d being the largest distance.  If two fingerprints differ in
at most d bits, then from some segment on every chain of k segments differs in
at most k * d / (2d + 1) bits, rounded down.  For two segments that is none:
fingerprints meet in a bucket for each two neighbouring segments they share,
and longer chains prune them there before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurate.llm import repeats
from epicurate.llm import texts as T
from epicurate.llm.components import components

#: Buckets above this many fingerprints look up each near value instead of comparing all pairs.
PAIRWISE = 4096


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int, seed: int) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh64_intdigest
    for batch in T.slices(batches):
        data, at = T.bytes_of(batch.column(1), "\n")
        data = T.LOWER[data]
        starts, ends = T.word_spans(data, T.NOT_SPACE)
        first = np.searchsorted(starts, at)
        data, starts, ends = T.joined_words(data, starts, ends)
        raw, words = data.tobytes(), np.diff(first)
        counts = np.where(words == 0, 0, np.maximum(words - shingle + 1, 1))
        text = np.repeat(np.arange(len(words)), counts)
        begin = np.concatenate([[0], np.cumsum(counts)])
        word = first[text] + np.arange(begin[-1]) - begin[text]
        low, high = starts[word], ends[np.minimum(word + shingle, first[text + 1]) - 1]
        hashes = np.fromiter((digest(raw[a:b], seed) for a, b in zip(low.tolist(), high.tolist())), np.uint64, len(low))
        prints = np.zeros(len(words), np.uint64)
        some = np.flatnonzero(counts)
        if len(some):
            for bit in range(64):
                set_bits = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), begin[some])
                prints[some] |= (2 * set_bits > counts[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) of every row of ``docs`` (``doc_id``, ``text``).

    A-Z are lower-cased.  A bit is set if more than half of the text's
    shingles of ``shingle`` words, repeats included, have it set in their
    XXH64.  A shorter text is one shingle; a text without words, or null, has
    fingerprint zero.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _fingerprints(batches, shingle, seed), "doc_id long, fingerprint long")


def _segments(distance: int) -> list[int]:
    """Where each segment of the ring begins, and 64."""
    count = 2 * distance + 1
    return [64 * k // count for k in range(count + 1)]


def _chains(distance: int, start: int) -> list[tuple[int, int]]:
    """Bits of each longer chain from segment ``start``, counted from its first bit, and how many of them may differ."""
    at, count = _segments(distance), 2 * distance + 1
    out, bits = [], 0
    for k in range(count):
        segment = (start + k) % count
        bits += at[segment + 1] - at[segment]
        if k >= 2:
            out.append(((1 << bits) - 1, (k + 1) * distance // count))
    return out


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair; ``root`` names the smallest member of every element's set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _link_bucket(rings: np.ndarray, shared: int, chains: list[tuple[int, int]], distance: int, root: np.ndarray) -> None:
    """Unite the fingerprints of one large bucket: try every change of up to ``distance`` bits outside the shared ones."""
    order = np.argsort(rings)
    ordered = rings[order]
    free = [np.uint64(1 << k) for k in range(shared, 64)]
    changes = {np.uint64(0)}
    for _ in range(distance):
        changes |= {c | bit for c in changes for bit in free}
    for change in changes - {np.uint64(0)}:
        if any(int(change & np.uint64(mask)).bit_count() > most for mask, most in chains):
            continue
        wanted = ordered ^ change
        place = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
        hit = ordered[place] == wanted
        unite(root, order[hit], order[place[hit]])


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    at, count = _segments(distance), 2 * distance + 1
    for table in T.whole_groups(batches, "bucket"):
        bucket = table.column("bucket").to_numpy()
        node = table.column("node").to_numpy()
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        segment = (bucket & 255).astype(np.int64)
        turn = np.array(at[:-1], np.uint64)[segment]
        rings = (prints >> turn) | (prints << ((np.uint64(64) - turn) & np.uint64(63)))
        root = np.arange(len(bucket))
        edge = np.flatnonzero(np.diff(bucket, prepend=~bucket[0]))
        size = np.diff(edge, append=len(bucket))
        group_size = np.repeat(size, size)
        for start, many in zip(edge[size > PAIRWISE], size[size > PAIRWISE]):
            own = np.arange(many)
            s = int(segment[start])
            shared = sum(at[(s + k) % count + 1] - at[(s + k) % count] for k in range(2))
            _link_bucket(rings[start:start + many], shared, _chains(distance, s), distance, own)
            root[start:start + many] = own + start
        masks = np.array([[mask for mask, _ in _chains(distance, s)] for s in range(count)], np.uint64)
        most = [limit for _, limit in _chains(distance, 0)]
        small = np.flatnonzero((group_size <= PAIRWISE) & (group_size > 1))
        gap = 1
        while len(small):
            small = small[small + gap < len(bucket)]
            small = small[bucket[small] == bucket[small + gap]]
            pairs = small
            apart = rings[pairs] ^ rings[pairs + gap]
            for k, limit in enumerate(most):
                near = np.bitwise_count(apart & masks[segment[pairs], k]) <= limit
                pairs, apart = pairs[near], apart[near]
            unite(root, pairs, pairs + gap)
            gap += 1
        tied = root != np.arange(len(root))
        yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])


def fingerprint_groups(prints: DataFrame, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` from ``doc_id, fingerprint``.

    Fingerprints that differ in at most ``distance`` bits are linked; a
    document's component is the smallest id it reaches, itself included.
    Equal fingerprints are one node however many documents share them, and a
    bucket returns a tree of its links, not all pairs.  A row without an id
    links nothing; it gets the component of the documents that share its
    fingerprint, or NULL.
    """
    nodes = repeats.store(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    if distance:
        at, count = _segments(distance), 2 * distance + 1
        buckets = []
        for s in range(count):
            bits = sum(at[(s + k) % count + 1] - at[(s + k) % count] for k in range(2))
            ring = F.shiftrightunsigned("fingerprint", at[s]).bitwiseOR(F.shiftleft("fingerprint", 64 - at[s]) if at[s] else F.lit(0))
            buckets.append(F.shiftleft(ring.bitwiseAND(F.lit((1 << bits) - 1)), 8) + F.lit(s))
        dealt = nodes.select(F.explode(F.array(*buckets)).alias("bucket"), "node", "fingerprint")
        links = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            lambda batches: _links(batches, distance), "a long, b long")
        nodes = nodes.join(components(links), "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id"))
    else:
        nodes = nodes.withColumnRenamed("node", "component_id")
    return prints.join(nodes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``; see the two steps above.

    Repeated rows give repeated results; no rows give none.
    """
    return fingerprint_groups(repeats.store(fingerprints(docs, shingle), "document-fingerprints"), distance)


def near_copy_report(docs: DataFrame) -> DataFrame:
    """Near-copies by 3-word shingles at 2 bits or fewer, with fingerprints as 16 hexadecimal digits."""
    return near_copies(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
