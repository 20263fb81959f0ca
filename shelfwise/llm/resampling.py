"""Importance resampling: draw the documents that look most like a target's texts.

Words and pairs of neighbouring words are hashed into buckets. A bucket's gain is the log of
how much more often the target's texts fall into it than all documents do. One array of gains
scores each document by its mean, and noise that depends on the id alone turns the highest
scores into a weighted draw without replacement.

The cutoff isn't found by sorting all scores. A quantile sketch gives a bracket around it,
exact counts outside the bracket confirm or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources import storage

BUCKETS = 10_000
#: Texts are read in pieces of about so many bytes, which bounds the memory.
PIECE_BYTES = 1 << 20
#: How far, as a share of all rows, the first bracket reaches to either side of the cutoff.
MARGIN = 0.001

# Digits, letters and everything beyond ASCII, in UTF-8; bytes.lower() changes A-Z alone.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")


def _buckets(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text: its words, and the buckets of its words and word pairs."""
    data, start, last = (text or b"").lower(), 0, []
    while start < len(data):
        gap = _GAP.search(data, start + PIECE_BYTES)
        end = gap.start() if gap else len(data)
        if words := _WORD.findall(data, start, end):
            own = list(map(crc32, words))
            # A pair's hash goes on from that of its first word; `last` is the piece before's.
            pairs = map(crc32, words if last else words[1:], map(crc32, repeat(b" "), chain(last, own[:-1])))
            yield len(words), np.fromiter(chain(own, pairs), dtype=np.int64) % BUCKETS
            last = own[-1:]
        start = end


def _raw(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes | None]:
    return (value.as_py() for value in texts.cast(pa.large_string()).cast(pa.large_binary()))


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks send a number a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for raw in _raw(batch.column(0)):
                for _, found in _buckets(raw):
                    total += np.bincount(found, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, dtype=np.int64)
    for r in rows.collect():  # BUCKETS rows at most
        out[r.bucket] = r.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of target to source, smoothed, in whole thousandths."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weigher(gain: np.ndarray):
    """A column function: text to its words, features and mean gain, rounded down."""

    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        for raw in _raw(texts):
            words = features = total = 0
            for n, found in _buckets(raw):
                words, features, total = words + n, features + len(found), total + int(gain[found].sum())
            out.append((words, features, total // features if features else 0))
        table = np.array(out, dtype=np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(table[:, k])) for k in range(3)], ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, "struct<n_words: bigint, n_features: bigint, weight: bigint>")


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in whole thousandths, the same for an id wherever it is read."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """rows with their place in the order, from 1, in column `name`: range partitions, the
    counts of those before, and the place within."""
    ranged = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row a partition, so the window's single task and the broadcast are that small.
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranged.groupBy("_part").count().select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return ranged.join(F.broadcast(starts), "_part").select(*rows.columns, place.cast("long").alias(name))


def _cutoff(pool: DataFrame, rows: int, draw: int) -> tuple[int, int]:
    """Score and id of the last of `draw` rows, highest scores first, then smaller ids."""
    margin = MARGIN
    while True:
        at = 1 - draw / rows
        ends = F.percentile_approx("score", [max(0.0, at - margin), min(1.0, at + margin)], 10_000)
        low, high = pool.agg(ends if margin < 1 else F.array(F.min("score"), F.max("score"))).first()[0]
        above, within = pool.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < draw <= above + within:
            bracket = numbered(pool.where(F.col("score").between(low, high)).select("score", "doc_id"), "place", F.desc("score"), F.asc("doc_id"))
            return tuple(bracket.where(F.col("place") == draw - above).select("score", "doc_id").first())
        margin *= 8


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Every document with its n_features, weight, score and, if drawn, its rank from 1.

    Drawn are `percent` of the documents with `least_words` words or more, rounded down. Ties
    go to the smaller id. Null and empty texts have no features and weigh 0. A row with a null
    id has no score and isn't drawn. An empty target weighs all buckets by their rarity; an
    empty table gives no rows. Only ids and numbers are staged, in the checkpoint folder.
    """
    weigh = weigher(gains(bucket_counts(docs, text), bucket_counts(target, target_text)))
    found = docs.select(F.col(doc_id).alias("doc_id"), weigh(F.col(text)).alias("found")).select("doc_id", "found.*")
    scored = storage.staged(found.withColumn("score", F.col("weight") + noise("doc_id", seed)), "resampling-scores")
    out = ["doc_id", "n_features", "weight", "score"]
    in_pool = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    pool = scored.where(in_pool)
    rows = pool.count()
    draw = rows * percent // 100
    if not draw:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"))
    score, last = _cutoff(pool, rows, draw)
    drawn = in_pool & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last)))
    ranked = numbered(scored.where(drawn).select(*out), "rank", F.desc("score"), F.asc("doc_id"))
    # Where ids repeat, rows like the last one may be more than there are places.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    return ranked.unionByName(scored.where(~F.coalesce(drawn, F.lit(False))).select(*out, F.lit(None).cast("long").alias("rank")))
