"""Bounded samples of texts for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_texts(docs: DataFrame, column: str, rows: int, most_chars: int) -> list[str]:
    """`rows` distinct texts at most, of up to `most_chars`: those with the lowest hashes.

    Hashes are chosen first, so that tasks send numbers, not texts; copies count once.
    """
    texts = docs.where(F.length(column) <= most_chars).select(F.col(column).alias("text"), F.xxhash64(column).alias("hash"))
    chosen = [r.hash for r in texts.select("hash").distinct().orderBy("hash").limit(rows).collect()]
    found = texts.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("text").alias("text"))
    return [r.text for r in found.orderBy("hash").collect()]
