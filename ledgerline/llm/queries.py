"""Corpus jobs: each takes a Spark session and the folder of the tables and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import (
    decontamination,
    jaccard_join,
    lexical_search,
    license_scan,
    personal_data,
    quality_ranking,
    quality_rules,
    repeated_passages,
    secret_scan,
    source_mix,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secrets_report(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard_join.link_similar(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they hold."""
    return decontamination.find_benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the source mix takes."""
    return source_mix.mix_report(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.apply_quality_rules(_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier in the corpus."""
    return repeated_passages.repeated_passages_report(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled ones."""
    return quality_ranking.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
