"""Entry points of the text jobs: functions of (spark, root) over the tables under ``root``."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.llm import (bpe, centroids, class_model, decontamination, language_id, near_duplicates, pii,
                               quality_model, quality_rules, repeated_lines, repeated_passages, warc)
from kitchenledger.session import checkpoint_root


PACKAGE_HOME = str(Path(__file__).resolve().parents[2])


def ready(spark: SparkSession) -> str:
    """Ready a session for the text jobs and return its checkpoint folder.

    Lineage cuts get a folder if the session names none, and Python workers
    find this package where the calling process has it.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_HOME)
    return checkpoint_root(spark)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table under ``root``."""
    ready(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def encode_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(read_table(spark, root, "documents"), bpe.read_vocabulary(tokenizer))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality_rules.quality_verdicts(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    return language_id.held_out_languages(read_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it is found in web archives written from the pages."""
    return warc.archive_round_trip(read_table(spark, root, "pages"), ready(spark))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data_report(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return decontamination.leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document under a class-based language model."""
    return class_model.held_out_scores(read_table(spark, root, "documents"))


def trusted_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return quality_model.classify(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeated_passages.passage_report(read_table(spark, root, "documents"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding vector, and how tight the clusters are."""
    return centroids.cluster_vectors(read_table(spark, root, "embeddings"))


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that repeat across documents."""
    return repeated_lines.line_report(read_table(spark, root, "documents"))
