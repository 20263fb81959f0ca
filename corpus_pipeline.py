"""A training corpus from raw documents, in stages that each write and reread a table.

Documents without a recognisable language go, then all but one of each group of similar
documents, then those that hold a benchmark text. Secrets are blanked out of the rest, and
their texts are encoded as SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, language_id, ngram_join, queries, secret_scan, sentencepieces
from shelfwise.sources import storage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones have: null texts, texts
    without a letter and those that fit none of the languages go."""
    return docs.where(language_id.recognised(language_id.fit(docs))(F.col("text")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return ngram_join.first_of_groups(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontaminate.clean(docs, queries.read(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets blanked out."""
    return secret_scan.redacted(docs, secret_scan.fit(docs))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the SentencePiece ids of their texts in `token_ids`."""
    return sentencepieces.encoded(docs, queries.vocabulary())


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("without_secrets", without_secrets),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in the folder; tables between stages go to the shared
    checkpoint folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        folder = storage.new_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, sf_dir)
