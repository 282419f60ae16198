"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row
are bound into one vector: the letters' vectors, shifted by their place, are
multiplied component by component.  The sum of these vectors over a text is its
profile, and the sum of the normalised profiles of a language's texts is the
language's prototype.  A text gets the language whose prototype has the
greatest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicurate.llm import texts as T

#: Components of every vector.
DIMENSIONS = 1024
#: About so many texts of each language are learned from.
TEXTS_PER_LANGUAGE = 5000
#: Name for texts without a letter.
UNDETERMINED = "und"
#: Bytes of text handled at once, and entries of the table of counts by text and letter group.
_SLICE_BYTES, _CELLS = 1 << 20, 1 << 22
_GROUPS = 4096


@lru_cache(1 << 16)
def _letter_vector(code: int) -> np.ndarray:
    """The vector of a letter, or of the gap between words (0), the same in every process."""
    return np.random.default_rng((31, code)).integers(0, 2, DIMENSIONS, dtype=np.int8) * np.int8(2) - np.int8(1)


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters with one 0 for each gap: their numbers, text by text, and the code of each number."""
    data, at = T.bytes_of(column, "\n")
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(column)), T.per_text(at, (data & 0xC0) != 0x80))
    seen = np.zeros(0x110000, bool)
    seen[codes] = True
    table = np.zeros(0x110000, np.uint32)
    for code in np.flatnonzero(seen).tolist():
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    codes = table[codes]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    codes, text = codes[keep], text[keep]
    alphabet = np.unique(np.append(table[seen], 0))
    table[alphabet] = np.arange(len(alphabet))
    return table[codes].astype(np.int64), text, alphabet


def _numbered(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and for each value its place among them; all are below ``limit``."""
    if limit > _CELLS:
        return np.unique(values, return_inverse=True)
    place = np.zeros(limit, np.int64)
    place[values] = 1
    distinct = np.flatnonzero(place)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[values]


def profiles(column: pa.Array) -> np.ndarray:
    """One row a text: the sum of the vectors of its groups of three letters; zero for a text without letters."""
    letters, text, alphabet = _letters(column)
    out = np.zeros((len(column), DIMENSIONS), np.float32)
    # A text's first letter follows a gap, as the first letters of all its other words do.
    new = np.diff(text, prepend=-1) != 0
    before = np.where(new, 0, np.roll(letters, 1))
    groups = (before * len(alphabet) + letters) * len(alphabet) + np.roll(letters, -1)
    inside = np.append(text[1:] == text[:-1], False)[:len(text)]
    groups, number = _numbered(groups[inside], len(alphabet) ** 3)
    text = text[inside]
    for low in range(0, len(groups), _GROUPS):
        own = groups[low:low + _GROUPS]
        vectors = np.ones((len(own), DIMENSIONS), np.float32)
        for shift in range(3):
            letter = own // len(alphabet) ** shift % len(alphabet)
            vectors *= np.array([np.roll(_letter_vector(int(code)), shift) for code in alphabet])[letter]
        chosen = (number >= low) & (number < low + _GROUPS) if len(groups) > _GROUPS else slice(None)
        texts, columns = text[chosen], number[chosen] - low
        step = _CELLS // len(own)
        for first in range(0, len(column), step):
            a, b = np.searchsorted(texts, [first, first + step])
            size = min(step, len(column) - first)
            counts = np.bincount((texts[a:b] - first) * len(own) + columns[a:b], minlength=size * len(own))
            out[first:first + size] += counts.reshape(size, len(own)).astype(np.float32) @ vectors
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.sqrt((vectors.astype(np.float64) ** 2).sum(1, keepdims=True))
    return vectors / np.where(length > 0, length, 1)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of normalised profiles by language."""
    sums: dict[str, np.ndarray] = {}
    for batch in T.slices(batches, size=_SLICE_BYTES):
        lang = np.array(batch.column(1).to_pylist(), object)
        units = _unit(profiles(batch.column(0)))
        for name in set(lang):
            sums[name] = sums.get(name, 0) + units[lang == name].sum(0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([list(v) for v in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])


def learn_prototypes(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """The prototype of every language in ``docs`` (``doc_id``, ``text``, ``lang``).

    Of a language with more than ``per_language`` texts, about that many are drawn by the hash of their ids.
    Rows without an id, text or language are left out.
    """
    docs = docs.select("doc_id", "text", "lang").where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    counts = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not counts:
        return {}
    one_in = F.create_map(*(F.lit(x) for name, count in counts.items() for x in (name, count // per_language + 1)))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), one_in[F.col("lang")]) == 0)
    bundled = drawn.select("text", "lang").mapInArrow(_bundle, "lang string, vector array<double>")
    sums = bundled.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    out = {name: np.zeros(DIMENSIONS) for name in sorted(counts)}
    for row in sums.toLocalIterator():
        out[row.lang][row.pos] = row.x
    return {name: vector for name, vector in out.items() if vector.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the cosine with the chosen language's prototype, zero if it is negative; ties
    go to the first name.  A null text and one without a letter are
    ``UNDETERMINED`` with score zero, and so is every text if there are no
    prototypes.  Rows are judged one by one, repeated ones and those without
    an id too.  Other columns of ``docs`` are ignored.
    """
    names = np.array([*sorted(prototypes), UNDETERMINED], object)
    known = _unit(np.array([prototypes[name] for name in names[:-1]]).reshape(-1, DIMENSIONS)).astype(np.float32)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, size=_SLICE_BYTES):
            own = profiles(batch.column(1))
            cosines = np.column_stack([_unit(own) @ known.T, np.full(len(own), -2.0)])
            best = np.where(own.any(1), cosines.argmax(1), len(known))
            score = np.where(best < len(known), cosines[np.arange(len(own)), best], 0.0).clip(0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, lang_pred string, score double")


def held_out_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from those whose id's CRC-32 leaves another remainder than 2 by 4."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify(docs, learn_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
