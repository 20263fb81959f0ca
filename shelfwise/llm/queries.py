"""One function of (spark, data_dir) for each corpus job, over the tables in that folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, html_text, language_id, licenses, nearest, ngram_join, resampling, secret_scan, sentencepieces, sharding, suffix_tree, url_filter
from shelfwise.sources import storage

SHARDS = 40
PIECE_MODEL = "piece_bpe_32k.model"
#: Verdicts for URLs of a host and its subdomains whose path starts like this.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(folder: str | None = None) -> sentencepieces.Vocabulary:
    """The SentencePiece vocabulary in the folder, by default the one TOKENIZER_DIR names."""
    return sentencepieces.read_vocabulary(Path(folder or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL)


def _held_out(fold: int) -> F.Column:
    """Whether a document is kept from learning: one in `fold`, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % fold == 0, F.lit(False))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, their number, and the text decoded from them."""
    pieces = vocabulary()
    rows = sentencepieces.encoded(read(spark, data_dir, "documents").select("doc_id", "text"), pieces)
    rows = sentencepieces.decoded(rows, pieces)
    return rows.select("doc_id", "token_ids", F.array_size("token_ids").alias("n_tokens"), "decoded_text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, a row for each text held."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.contaminated(docs, read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_hits"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; four in five documents may teach it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(5))
    identify = language_id.identifier(language_id.fit(docs.where(~F.col("held_out"))))
    found = docs.select("doc_id", "held_out", identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, copies of a text side by side."""
    storage.shared_dir(spark)
    raw = F.col("text").cast("binary")
    sizes = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(F.coalesce(raw, F.lit(b""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    placed = sharding.balanced_shards(sizes, ["text_hash", "doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: how many the fixed patterns find, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_scan.scanner(secret_scan.fit(docs))(F.col("text")).alias("spans"))
    of_kind = lambda kind: F.array_size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(line(F.filter("spans", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        line(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents, a row for each notice."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.with_notices(docs).select("doc_id", F.inline("notices"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding, among all others."""
    storage.shared_dir(spark)
    return nearest.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group that links of similar five-word shingles put it in."""
    return ngram_join.similar_groups(read(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document, by word shares and by a suffix tree; nine in
    ten documents teach them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (~_held_out(10)).alias("learns"))
    found = suffix_tree.scores(docs, "learns")
    return found.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read(spark, data_dir, "pages")
    found = pages.select("page_id", "url", html_text.extractor(html_text.fit(pages))(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each web page by its URL: by fixed rules, else by its path template."""
    return url_filter.judged(read(spark, data_dir, "pages"), URL_RULES)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the quarter drawn by it."""
    return resampling.resampled(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
