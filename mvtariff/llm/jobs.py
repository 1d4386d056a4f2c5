"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mvtariff.llm import (
    decontamination,
    language,
    licences,
    likelihood,
    line_templates,
    main_text,
    mixing,
    near_duplicates,
    quality,
    secrets,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, of which one is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark passages found in it."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def recurring_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.without_recurring_lines(documents, "n_dropped_lines")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the language its text is written in."""
    return language.language_report(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents: each source repeated to its target weight."""
    return mixing.mixed(_table(spark, folder, "documents")).select("doc_id", "source", "mix_pass", "mix_position")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality measures and the verdict on it and its host."""
    return quality.quality_report(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of passwords, keys and other secrets in it."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence phrases and texts found in it."""
    return licences.licence_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page with its main text."""
    return main_text.extracted(_table(spark, folder, "pages"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probability under models of the corpus."""
    return likelihood.likelihood_report(_table(spark, folder, "documents"))


def component_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four components with the most variance, whitened."""
    found = whitening.whitened(_table(spark, folder, "embeddings"), 4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
