"""Each operator as a ready-to-run job over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm import (embedding_dedup, language_id, license_scan, line_dedup, mixing, ngram_join,
                         packing, quality, ranked_search, suffix_dedup, toxicity)
from adpulse.llm.storage import read_table


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix to target weights takes of each document."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that stand in passages of earlier documents."""
    return suffix_dedup.repeat_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal sets of word 4-grams."""
    return ngram_join.near_groups(read_table(spark, folder, "documents"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that documents lose because others share them."""
    return line_dedup.line_report(read_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors that are nearly the same."""
    return embedding_dedup.near_vectors(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"),
                                   read_table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of each document."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document."""
    return language_id.identify_languages(read_table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, folder, "documents"),
                                read_table(spark, folder, "benchmark"))
