"""Queries over a folder of corpus tables, each ``(spark, tables_root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epicurate.llm import (
    decontamination, language_model, languages, licences, pieces, quality, simhash, substrings, suffixes, wordpieces,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words that an earlier document already holds, removed from every document."""
    return substrings.passages_removed(table(spark, root, "documents"))


def suffix_array_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Strings of 200 bytes that occur more than once, removed from every document."""
    return suffixes.strings_removed(table(spark, root, "documents"))


def simhash_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash.near_copy_report(table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under an n-gram model of four fifths of them."""
    return language_model.held_out_scores(table(spark, root, "documents"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and quality verdict of every document, calibrated by the labelled ones."""
    return quality.quality_report(table(spark, root, "documents"), table(spark, root, "labels"))


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited, with the alignment score."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def sentencepiece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids, with its next best segmentations."""
    return pieces.encode(table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word-piece tokens of every document."""
    return wordpieces.token_counts(table(spark, root, "documents"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and expressions in every document."""
    return licences.scan_licences(table(spark, root, "documents"))


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return languages.held_out_languages(table(spark, root, "documents"))
