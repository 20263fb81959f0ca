"""Exact Jaccard self-join of documents on word shingles, by prefixes under several orders.

Two similar sets must share tokens near their start under any order that holds for all
documents. Candidates have to do so under two orders, and pass two more bounds, before
their sets are compared:

1. By hash: each set's lowest hashes. Similar sets share a known least number of these.
2. By rarity among those: of the tokens of step 1 the rarest few must still hold a common
   one. Tokens that no other set has fill these places first, so that most documents leave
   here, and tokens that very many share come last.
3. Set sizes, and 256-bit parity sketches, whose distance is never above that of the sets.

Sets are first linked to one pivot of each shared token. Only then are pairs tried that
these links leave in different components, so that a group of thousands of near copies
doesn't turn into all its pairs. Texts that are half alike share a hundred tokens; their
pair is made at the first of these, as each row knows the four tokens before its own in the
order of step 2 and leaves out a pair that already shares one of them. No step drops a pair
that reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import words
from shelfwise.llm.components import components
from shelfwise.sources import storage

#: Words of a shingle. Two sets are similar at 3/4: 100 * shared >= 75 * united.
WIDTH = 5
#: Ids up to this number are sent to all tasks; more are joined by a shuffle.
SENT_IDS = 2_000_000
_HALF = 0xFFFFFFFF
_SKETCH = ("s0", "s1", "s2", "s3")


def _digest(width: int) -> Callable[[pa.Array], pa.Array]:
    """Text to its set's size, signature, lowest hashes and parity sketch."""

    def digest(texts: pa.Array) -> pa.Array:
        sizes, signatures, lowest, sketches = [], [], [], []
        for own in words.shingle_sets(texts, width):
            n = len(own)
            sizes.append(n)
            signatures.append(int(words.mixed(own ^ np.uint64(n)).sum().view(np.int64)) if n else None)
            lowest.append(own[: n // 4 + 1 + n // 10].view(np.int64))
            bits = np.bincount((own & np.uint64(255)).astype(np.int64), minlength=256) & 1
            sketches.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
        ends = np.cumsum([0, *map(len, lowest)]).astype(np.int32)
        sketch = np.stack(sketches) if sketches else np.zeros((0, len(_SKETCH)), dtype=np.int64)
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, type=pa.int64()),
                pa.array(signatures, type=pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lowest) if lowest else np.zeros(0, dtype=np.int64))),
                *(pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(len(_SKETCH))),
            ],
            ["n", "signature", "lowest", *_SKETCH],
        )

    return digest


def _full_sets(width: int) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array([s.view(np.int64) for s in words.shingle_sets(texts, width)], type=pa.list_(pa.int64()))


def _prefixes(nodes: DataFrame) -> DataFrame:
    """For each set (node) the tokens by which it can still have a partner.

    A set of n misses n/4 tokens of a partner at most. Of its n/4 + 1 + n/10 lowest hashes
    it then shares `least` with it, as the partner has 3n/4 tokens or more. Of these hashes
    all but `least` - 1, the rarest first, must hold a common token. `before` and `beyond`
    hold 32 bits of each of the four tokens in front of it there, 0 where none is.
    """
    n = F.col("n")
    count = F.floor(n / 4) + 1 + F.floor(n / 10)
    least = 1 + F.floor(F.ceil(n * 3 / 4) / 10)
    tokens = nodes.select("node", F.explode("lowest").alias("token"))
    counted = lambda rows: rows.withColumn("df", F.count("*").over(Window.partitionBy("token"))).where("df > 1")
    half = lambda i, back: F.coalesce(F.get("tokens", i - back), F.lit(0)).bitwiseAND(F.lit(_HALF))
    both = lambda i, back: F.shiftleft(half(i, back), 32).bitwiseOR(half(i, back + 1))
    rows = F.transform("tokens", lambda t, i: F.struct(t.alias("token"), both(i, 1).alias("before"), both(i, 3).alias("beyond")))
    with storage.brief_folder(nodes.sparkSession, "shared-shingles") as folder:
        shared = storage.written_in_parts(tokens, "token", counted, folder)
        ranked = shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("ranked"))
        places = (count - least + 1 - (count - F.size("ranked"))).cast("int")
        kept = nodes.drop("lowest").join(ranked, "node").where(places > 0)
        kept = kept.withColumn("tokens", F.slice(F.col("ranked.token"), 1, places))
        return kept.select("node", "n", *_SKETCH, F.inline(rows)).checkpoint()


def _first_shared() -> Column:
    """Whether rows x and y share none of the four tokens before their common one."""
    four = lambda side: [part for c in ("before", "beyond") for part in (F.shiftrightunsigned(f"{side}.{c}", 32), F.col(f"{side}.{c}").bitwiseAND(F.lit(_HALF)))]
    own, other = four("x"), four("y")
    return ~reduce(or_, ((a != 0) & (a == b) for a in own for b in other))


def _near(a: str, b: str) -> Column:
    """Whether sizes and sketches allow the similarity: the sets differ in a seventh of
    their sizes' sum at most, and sketches in no more bits than that."""
    apart = " + ".join(f"bit_count({a}.{s} ^ {b}.{s})" for s in _SKETCH)
    return F.expr(f"4 * least({a}.n, {b}.n) >= 3 * greatest({a}.n, {b}.n) and 7 * ({apart}) <= {a}.n + {b}.n")


def _pairs(left: DataFrame, right: DataFrame, on: Column) -> DataFrame:
    """Distinct pairs of nodes that share a token and pass the bounds."""
    joined = left.alias("x").join(right.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.node") != F.col("y.node")) & on & _near("x", "y"))
    return joined.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _links(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The pairs whose whole sets are similar. Only texts of these pairs are read again."""
    pairs = pairs.checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint()
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    sets = docs.join(ids, "node", "left_semi").select("node", F.arrow_udf(_full_sets(width), "array<bigint>")("text").alias("own")).checkpoint()
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("own").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("own").alias("y")), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
    return shared.where("100 * shared >= 75 * (sizes - shared)").select("a", "b").distinct().checkpoint()


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """For each row of docs: doc_id, n_shingles and component_id, the smallest id that links
    of similar shingle sets reach, its own included.

    A text with fewer words than a shingle is one shingle; one without words, null or
    empty, has none and links with nothing. Equal sets are compared once. Rows that share
    an id count as one document when links are followed; a null id has no component. An
    empty table gives no rows. Intermediate tables go to the shared checkpoint folder, and
    each one's shuffle files are removed once it is there.
    """
    with storage.shuffles_removed(docs.sparkSession):
        digests, own = _digests_and_components(docs, doc_id, text, width)
    rows = digests.select("id", "n", "signature").join(own, "signature", "left")
    return rows.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _digests_and_components(docs: DataFrame, doc_id: str, text: str, width: int) -> tuple[DataFrame, DataFrame]:
    """Each row's digest, and the component of each signature."""
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))
    kind = "struct<n: bigint, signature: bigint, lowest: array<bigint>, s0: bigint, s1: bigint, s2: bigint, s3: bigint>"
    sets = source.select(F.col("node").alias("id"), F.arrow_udf(_digest(width), kind)("text").alias("set")).select("id", "set.*")
    one_each = lambda rows: rows.groupBy("signature").agg(F.min("id").alias("node"), *(F.first(c).alias(c) for c in ("n", "lowest", *_SKETCH)))
    # The lowest hashes take the most room: no copy of them stays longer than its next step.
    with storage.brief_folder(spark, "shingle-nodes") as folder:
        with storage.briefly_staged(sets, "shingle-sets") as whole:
            digests = storage.staged(whole.select("id", "n", "signature"), "shingle-digests")
            nodes = storage.written_in_parts(whole.where("n > 0 and id is not null"), "signature", one_each, folder)
        prefixes = _prefixes(nodes.drop("signature"))

    pivots = prefixes.groupBy("token").agg(F.min(F.struct("node", "n", *_SKETCH)).alias("pivot")).select("token", "pivot.*")
    links = _links(_pairs(prefixes, pivots, F.lit(True)), source, width)
    found = components(links)

    grouped = prefixes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = found.groupBy("component").agg(F.count("*").alias("members"))
    grouped = grouped.join(sizes, "component", "left").fillna(1, ["members"]).checkpoint()
    # Each pair has a side outside the token's largest component, so only such rows start pairs.
    largest = grouped.groupBy("token").agg(F.max(F.struct("members", "component")).alias("largest"), F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = largest.where("least <> most").select("token", F.col("largest.component").alias("largest"))
    others = grouped.join(mixed, "token")
    apart = F.expr("x.component <> y.component and (y.component = y.largest or x.node < y.node)")
    rest = _pairs(others.where("component <> largest"), others, apart & _first_shared())
    found = components(links.union(_links(rest, source, width)))

    own = digests.where("n > 0 and id is not null").groupBy("signature").agg(F.min("id").alias("node")).join(found, "node", "left")
    return digests, own.select("signature", F.coalesce("component", "node").alias("component"))


def _without(rows: DataFrame, ids: DataFrame, doc_id: str) -> DataFrame:
    """rows whose id isn't in ids, without moving them if ids are few."""
    ids = ids.select(F.col("doc_id").alias(doc_id))
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, doc_id, "left_anti")


def first_of_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """One row of docs for each group of similar texts: that with the smallest id.

    Rows without words stay, as do rows with a null id. Where ids repeat, each row counts as
    a document of its own, so that no text goes that isn't like one that stays.
    """
    if not docs.where(F.col(doc_id).isNotNull()).groupBy(doc_id).count().where("count > 1").isEmpty():
        row = "_row" + "_" * max((len(c) for c in docs.columns if c.startswith("_row")), default=0)
        order = docs.orderBy(doc_id, F.xxhash64(text))
        own = F.when(F.col(doc_id).isNotNull(), F.monotonically_increasing_id())
        rows = storage.staged(order.withColumn(row, own), "numbered-texts")
        return first_of_groups(rows, row, text, width).drop(row)
    with storage.shuffles_removed(docs.sparkSession):
        groups = similar_groups(docs, doc_id, text, width).where("doc_id <> component_id").select("doc_id").checkpoint()
    return _without(docs, groups, doc_id)
