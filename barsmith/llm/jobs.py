"""Ready jobs ``job(spark, tables_dir)`` over the ``documents`` table, with
the parameters used in production. Vectors and web pages have their own tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import (
    centroids, chunks, decontaminate, language, lines, neardup, packing, phrases, quality, substrings, training_order, urls)
from barsmith.session import run_folder
from barsmith.sources.tables import read_table

# Which parts of the web are taken and which are not; all other pages are judged by their address.
URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand in an earlier one."""
    return lines.dedup_lines(read_table(spark, tables_dir, "documents"))


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in strings of 200 bytes found more than once, and a digest of the rest."""
    found = substrings.dedup_substrings(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return chunks.dedup_chunks(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return neardup.near_duplicates(read_table(spark, tables_dir, "documents"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written in training order: where each sequence lies."""
    return training_order.write_training_order(read_table(spark, tables_dir, "documents"), run_folder(spark, "shards"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark, in windows of ten words."""
    return decontaminate.contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out fold."""
    return language.language_report(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table in 40 clusters."""
    return centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the ``pages`` are accepted by their URL."""
    return urls.filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def fixed_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
