"""Approximate nearest neighbours by cosine, with a robust-pruned directed graph per shard.

Equal vectors are one node. Nodes are dealt over shards, and each shard builds a graph:
nodes are inserted in growing batches, a greedy search through the graph so far proposes
neighbours, and pruning keeps a near neighbour unless one kept before is closer to it by
a factor (`spread`), so that edges stay diverse. Queries meet every shard in blocks; a
beam search walks each graph, and the best of all shards are ranked by exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Nodes of a shard and queries of a block, about: the memory of a task.
SHARD_NODES, BLOCK_QUERIES = 16_000, 16_000
DEGREE, BEAM, SPREAD = 28, 72, 1.15
_AT_ONCE = 4


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nodes with the largest products that a greedy walk finds, best
    first (number and product; -1 where fewer). edges: neighbours of each node, -1 for none."""
    n = len(queries)
    ids = np.full((n, beam), -1, dtype=np.int32)
    near = np.full((n, beam), -np.inf, dtype=np.float32)
    done = np.ones((n, beam), dtype=bool)
    ids[:, 0], near[:, 0], done[:, 0] = start, queries @ vectors[start], False
    active = np.arange(n)
    while len(active):
        own, far = ids[active], done[active]
        rank = np.argsort(far, axis=1, kind="stable")[:, :_AT_ONCE]
        picked = np.where(np.take_along_axis(far, rank, 1), -1, np.take_along_axis(own, rank, 1))
        np.put_along_axis(far, rank, True, 1)
        new = np.where(picked[:, :, None] >= 0, edges[picked], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[(new[:, :, None] == own[:, None, :]).any(axis=2)] = -1
        value = np.einsum("nkd,nd->nk", vectors[new], queries[active])
        value[new < 0] = -np.inf
        ids_all, near_all = np.concatenate([own, new], 1), np.concatenate([near[active], value], 1)
        best = np.argsort(-near_all, axis=1, kind="stable")[:, :beam]
        ids[active], near[active] = np.take_along_axis(ids_all, best, 1), np.take_along_axis(near_all, best, 1)
        done[active] = np.take_along_axis(np.concatenate([far, new < 0], 1), best, 1)
        active = active[~done[active].all(axis=1)]
    return ids, near


def pruned(vectors: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int, spread: float) -> np.ndarray:
    """Diverse near neighbours of each node out of those proposed (-1: none), nearest first."""
    away = lambda products: np.sqrt(np.maximum(0, 2 - 2 * products))
    proposed = np.where(proposed == nodes[:, None], -1, np.sort(proposed, axis=1))
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    at = vectors[proposed]
    own = away(np.einsum("nkd,nd->nk", at, vectors[nodes]))
    own[proposed < 0] = np.inf
    between = away(at @ at.transpose(0, 2, 1))
    out, rows = np.full((len(nodes), degree), -1, dtype=np.int32), np.arange(len(nodes))
    for k in range(degree):
        best = own.argmin(axis=1)
        found = np.isfinite(own[rows, best])
        if not found.any():
            break
        out[found, k] = proposed[rows, best][found]
        own[(spread * between[rows, best] <= own) & found[:, None]] = np.inf
        own[rows, best] = np.inf
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, spread: float = SPREAD, batch: int = 512) -> np.ndarray:
    """The neighbours of each of the unit vectors (-1 for none); searches start at node 0."""
    n = len(vectors)
    edges = np.full((n + 1, degree), -1, dtype=np.int32)  # the last row is what -1 reads
    at = 1
    while at < n:
        new = np.arange(at, min(n, at + min(batch, max(1, at))))
        found, _ = beam_search(vectors, edges, 0, vectors[new], beam)
        edges[new] = pruned(vectors, new, found, degree, spread)
        pairs = np.stack([edges[new].ravel(), np.repeat(new, degree)], 1)
        pairs = pairs[pairs[:, 0] >= 0]
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        back, first, count = np.unique(pairs[:, 0], return_index=True, return_counts=True)
        # Backward edges: a node with more than its degree is pruned anew, all new ones seen.
        for part in np.array_split(np.argsort(count, kind="stable"), max(1, len(back) // batch)):
            most = count[part].max()
            links = np.full((len(part), most), -1, dtype=np.int32)
            slots = np.arange(most) < count[part][:, None]
            links[slots] = pairs[(first[part][:, None] + np.arange(most))[slots], 1]
            edges[back[part]] = pruned(vectors, back[part], np.concatenate([edges[back[part]], links], 1), degree, spread)
        at = new[-1] + 1
    return edges[:n]


def _unit(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in single precision, scaled first so that no length over- or underflows."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("node", ignore_index=True)
    edges = build_graph(_unit(rows["vector"]))
    return rows.assign(place=np.arange(len(rows), dtype=np.int32), edges=list(edges))


def _search(keep: int):
    def search(key: tuple, index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(queries):
            return pd.DataFrame({"query": [], "node": []}).astype("int64")
        index = index.sort_values("place", ignore_index=True)
        vectors, edges = _unit(index["vector"]), np.concatenate([np.stack(index["edges"].to_numpy()), np.full((1, DEGREE), -1)]).astype(np.int32)
        out = []
        for at in range(0, len(queries), 512):
            part = queries.iloc[at : at + 512]
            found, _ = beam_search(vectors, edges, 0, _unit(part["vector"]), max(BEAM, keep))
            found = found[:, :keep]
            rows, cols = np.nonzero(found >= 0)
            out.append(pd.DataFrame({"query": part["node"].to_numpy()[rows], "node": index["node"].to_numpy()[found[rows, cols]]}))
        return pd.concat(out)

    return search


def cosine(a: str, b: str) -> Column:
    """The cosine of two array<double> columns, in double precision."""
    dot = lambda x, y: f"aggregate(zip_with({x}, {y}, (p, q) -> p * q), 0D, (s, v) -> s + v)"
    return F.expr(f"{dot(a, b)} / (sqrt({dot(a, a)}) * sqrt({dot(b, b)}))")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest other rows of each query row: query_id, rank (from 1), vec_id, score.

    Nearness is the largest cosine on the original vectors, ties going to the smaller id.
    Rows with a null id or vector, and vectors that are zero, of another length than most,
    or hold null or non-finite components take no part; nor do others with a query's own
    id. Fewer candidates than k give fewer rows, an empty table none. spark.checkpoint.dir
    must be set: the index is kept there.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    usable = "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x <> 0)"
    rows = rows.where(F.col("id").isNotNull()).where(F.coalesce(F.expr(usable), F.lit(False)))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.where(F.size("vector") == (sizes[0].n if sizes else 0)).withColumn("node", F.xxhash64("vector"))
    # Of equal vectors only the k + 1 smallest ids can be among the nearest.
    first = Window.partitionBy("node").orderBy("id")
    few = rows.select("node", "id", "vector").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    nodes = few.groupBy("node").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    asking = rows.where("asks").select("node", F.col("id").alias("query_id")).distinct()
    asked = nodes.join(asking.select("node").distinct(), "node", "left_semi").select("node", "vector")
    shards, blocks = nodes.count() // SHARD_NODES + 1, asked.count() // BLOCK_QUERIES + 1
    index = (
        nodes.select("node", "vector", F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInPandas(_index, "node long, vector array<double>, shard long, place int, edges array<int>")
        .checkpoint()
    )
    ways = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = index.withColumn("block", ways(blocks)).groupBy("shard", "block")
    right = asked.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(blocks))).withColumn("shard", ways(shards))
    found = left.cogroup(right.groupBy("shard", "block")).applyInPandas(_search(2 * k + 2), "query long, node long")
    scored = (
        found.join(asked.select(F.col("node").alias("query"), F.col("vector").alias("a")), "query")
        .join(nodes.select("node", F.col("vector").alias("b"), "ids"), "node")
        .select("query", F.explode("ids").alias("vec_id"), cosine("a", "b").alias("score"))
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = scored.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    best = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("best"))
    own = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = asking.join(best, asking["node"] == best["query"]).select("query_id", F.posexplode(own).alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
