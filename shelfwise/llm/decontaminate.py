"""Benchmark decontamination by greedy string tiling.

Words that a document and a benchmark text share in the same order are covered by tiles:
of all matches the longest that overlaps no earlier tile is marked, again and again, until
only matches shorter than the least length are left. The part of the benchmark text that
tiles cover tells whether the document holds it, also when its passages are reordered.

Matches are found by Karp-Rabin hashes of word runs. Documents are read once for each
block of benchmark texts, where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import words

#: Least words of a tile; a benchmark text with fewer must be held whole.
LEAST_TILE = 5
#: The part of a benchmark text's words that tiles must cover.
COVERED = 0.75
#: Bytes of benchmark text that are sent to every task at once; more goes in further blocks.
BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22


def tiles(doc: np.ndarray, item: np.ndarray, starts: np.ndarray, places: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (document word, item word, words) of two word sequences.

    starts and places are the pairs of positions from which `width` words agree. Equally
    long matches are taken by document, then item position.
    """
    found = []
    free_doc, free_item = np.ones(len(doc) + 1, dtype=bool), np.ones(len(item) + 1, dtype=bool)
    order = np.lexsort((starts, places - starts))
    starts, places = starts[order], places[order]
    while len(starts):
        # Agreeing windows that follow each other on a diagonal are one longer match.
        joined = (np.diff(starts) == 1) & (np.diff(places) == 1)
        first = np.flatnonzero(np.concatenate([[True], ~joined]))
        length = np.diff(np.append(first, len(starts))) + width - 1
        best = np.lexsort((places[first], starts[first], -length))[0]
        a, b, n = int(starts[first[best]]), int(places[first[best]]), int(length[best])
        found.append((a, b, n))
        free_doc[a : a + n] = free_item[b : b + n] = False
        # A window stays if all its words are free; marked runs only shorten from there.
        taken_doc, taken_item = np.cumsum(np.append(0, ~free_doc)), np.cumsum(np.append(0, ~free_item))
        stays = (taken_doc[starts + width] == taken_doc[starts]) & (taken_item[places + width] == taken_item[places])
        starts, places = starts[stays], places[stays]
    return found


@dataclass
class Block:
    """Benchmark texts as word hashes, with the hashes of all their runs of `width` words.

    Runs are sorted by hash; run k starts at word place[k] of text number text[k]. seen has
    a bit for the low bits of each hash, so that most words of a document need no search.
    """

    keys: list[int]
    items: list[np.ndarray]
    width: int
    runs: np.ndarray
    text: np.ndarray
    place: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, keys: list[int], items: list[np.ndarray], width: int) -> Block:
        runs = [words.run_hashes(x, width) for x in items]
        text = np.repeat(np.arange(len(items)), [len(r) for r in runs])
        place = np.concatenate([np.arange(len(r)) for r in runs])
        runs = np.concatenate(runs)
        order = np.argsort(runs, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        seen[runs & np.uint64(len(seen) - 1)] = True
        return cls(keys, items, width, runs[order], text[order], place[order], seen)

    def covered(self, doc: np.ndarray, at: np.ndarray) -> list[tuple[int, float, int]]:
        """(key, covered part, tiles) of each text that shares a run with the document; at:
        its word positions whose runs pass the filter."""
        runs = words.run_hashes(doc, self.width)[at]
        low, high = np.searchsorted(self.runs, runs, "left"), np.searchsorted(self.runs, runs, "right")
        n = high - low
        starts = np.repeat(at, n)
        hits = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        text, place, out = self.text[hits], self.place[hits], []
        for k in np.unique(text).tolist():
            own, item = text == k, self.items[k]
            marked = tiles(doc, item, starts[own], place[own], self.width)
            out.append((self.keys[k], sum(t[2] for t in marked) / len(item), len(marked)))
        return out


def _matcher(blocks: list[Block], covered: float) -> Callable[[Column], Column]:
    @F.arrow_udf("array<struct<item_id: bigint, coverage: double, tiles: int>>")
    def match(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, offsets in words.pieces(texts):
            hashes, first = words.word_hashes(data, offsets)
            found = [[] for _ in offsets[1:]]
            for block in blocks:
                runs = words.run_hashes(hashes, block.width)
                maybe = np.flatnonzero(block.seen[runs & np.uint64(len(block.seen) - 1)])
                rows = np.searchsorted(first, maybe, side="right") - 1
                inside = maybe + block.width <= first[rows + 1]
                maybe, rows = maybe[inside], rows[inside]
                for row in np.unique(rows).tolist():
                    own = maybe[rows == row] - first[row]
                    hits = block.covered(hashes[first[row] : first[row + 1]], own)
                    found[row] += [{"item_id": k, "coverage": c, "tiles": n} for k, c, n in hits if c >= covered]
            out += found
        return pa.array(out, type=pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())])))

    return match


def _blocks(benchmark: DataFrame, item_id: str, text: str, width: int) -> list[list[Block]]:
    """The benchmark in blocks of about BLOCK_BYTES; equal texts are one, under their smallest id."""
    items = benchmark.where(F.col(text).isNotNull()).groupBy(F.col(text).alias("text")).agg(F.min(item_id).alias("key"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count, out = total // BLOCK_BYTES + 1, []
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).orderBy("key").toArrow()
        by_width: dict[int, tuple[list, list]] = {}
        row = 0
        for _, _, data, offsets in words.pieces(rows["text"]):
            hashes, first = words.word_hashes(data, offsets)
            for a, b in zip(first[:-1], first[1:]):
                if b > a:
                    keys, texts = by_width.setdefault(min(width, int(b - a)), ([], []))
                    keys.append(rows["key"][row].as_py())
                    texts.append(hashes[a:b])
                row += 1
        out.append([Block.of(keys, texts, w) for w, (keys, texts) in sorted(by_width.items())])
    return out


def contaminated(
    docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text", least: int = LEAST_TILE, covered: float = COVERED, hits: str = "benchmark_hits"
) -> DataFrame:
    """The rows of docs that hold a benchmark text, with all their columns and `hits`: an
    array of (item_id, coverage, tiles), one for each text held.

    Texts without words, null or empty, hold nothing and are held by nothing. Repeated
    benchmark texts count once, under their smallest id; repeated documents each count. A
    benchmark over BLOCK_BYTES takes one pass over docs for each block, and a document then
    has one row for each block it hits.
    """
    found = [
        docs.withColumn(hits, _matcher(blocks, covered)(F.col(text))).where(F.size(hits) > 0)
        for blocks in _blocks(benchmark, item_id, text, least)
    ]
    return reduce(DataFrame.unionByName, found)


def clean(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text", least: int = LEAST_TILE, covered: float = COVERED) -> DataFrame:
    """The rows of docs that hold no benchmark text, with the columns of docs."""
    for blocks in _blocks(benchmark, item_id, text, least):
        docs = docs.where(F.size(_matcher(blocks, covered)(F.col(text))) == 0)
    return docs
