"""From raw documents to a training mixture, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet before the next one reads it.  All but the last return the
columns of ``documents``; the last adds the order of training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mvtariff.llm import decontamination, language, line_templates, mixing, near_duplicates
from mvtariff.llm.staging import staged

#: A text goes if its closest language votes are less sure than this on the whole.
MIN_LANGUAGE_SCORE = 0.25
#: A text goes if it is so many standard deviations less like its language than the labelled texts.
MOST_STRAYING = 6.0


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in one of the languages of the labelled documents."""
    model = language.fit(docs)
    found = docs.select(F.struct("*").alias("row"), language.identified(model, docs).alias("found"))
    sure = (F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SCORE) & (F.col("found.straying") <= MOST_STRAYING)
    return found.where(sure).select("row.*")


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that recur across documents, and documents that had no others."""
    stripped = line_templates.without_recurring_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return stripped.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows are numbered anew if a ``doc_id`` is missing or repeated, so that each
    is compared and kept on its own.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("key"))
    if not rows.groupBy("key").count().where("count > 1 or key is null").isEmpty():
        rows = staged(rows.withColumn("key", F.monotonically_increasing_id()), "numbered")
    kept = near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).where("kept")
    return rows.join(kept.select(F.col("doc_id").alias("key")), "key", "left_semi").select("row.*")


def unseen_in_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = decontamination.with_occurrences(rows, benchmark, "found")
    return found.where(F.size("found.hit") == 0).select("row.*")


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return mixing.mixed(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", own_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", unseen_in_tests),
    ("source mixing", weighted_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
