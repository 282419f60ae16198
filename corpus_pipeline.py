"""From raw documents to piece ids for training, one stage after the other.

Every stage reads what the one before it wrote.  All but the last return the
columns of ``documents``; the last returns the encoded texts.  Documents that
no stage finds fault with come through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epicurate.llm import decontamination, pieces, quality, simhash, suffixes
from epicurate.llm.queries import table
from epicurate.llm.repeats import store


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the fixed rules or are anomalous by the measure of the labelled ones."""
    return _without(docs, quality.judge(docs, table(spark, sf_dir, "labels")).where("NOT kept"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-copies."""
    return _without(docs, simhash.near_copies(docs).where("doc_id <> component_id"))


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes strings of 200 bytes that occur more than once from the texts."""
    return suffixes.shorten(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, copied or edited."""
    return _without(docs, decontamination.contaminated(docs, table(spark, sf_dir, "benchmark")))


def sentencepiece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the remaining texts as piece ids, with their next best segmentations."""
    return pieces.encode(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", simhash_near_dedup),
    ("suffix-array dedup", suffix_array_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("SentencePiece encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents of ``sf_dir`` after all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
