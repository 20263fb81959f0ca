"""Language-model scores from a probabilistic suffix tree over words.

A tree state is a context of one or two tokens. It is kept where the tokens after it are
distributed unlike those after the next shorter context, and its distribution is smoothed
with that one. A token is scored in the longest state that is a suffix of what stands
before it; the root, the empty context, knows every word of the corpus.

The tree is a table that grows with the corpus. Contexts and the tokens told apart after
them need only a fixed number of occurrences, at any size of the corpus. Each row adds a
value wherever its run of tokens stands in a text: a token's share at the root, what a
state leaves to shorter ones, or how far a token after a state departs from that. A text's
score is then the sum over its runs. Runs that make up a share of HOT_SHARE of all tokens
are few at any size; they are sent to every task and added where a text is read, so that
no frequent run meets the join that adds all others.

Words and runs are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfwise.llm import words
from shelfwise.sources import storage

DEPTH = 2
#: Occurrences that a context needs to become a state, and a token to be told apart after it.
LEAST_CONTEXT, LEAST_RUN = 20, 3
#: Gain in nats, for each token told apart after it, that makes a context worth a state.
DIVERGENCE = 3.0
#: Runs with at least this share of all tokens are added in place: 1.5 million at most.
HOT_SHARE = 2e-6
_SMOOTHING = 5.0
#: What stands before and after each text.
_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Tokens whose runs are counted at once before they are passed on.
_GATHERED = 1 << 20
_FILTER_BITS = 27
_VALUES = ["known", "base", "own"]


def _run_keys(shorter: np.ndarray, next_shorter: np.ndarray) -> np.ndarray:
    """The key of a run of tokens from those of the run without its last and without its first."""
    return words.mixed(shorter * np.uint64(0x9E3779B97F4A7C15) + next_shorter)


@F.arrow_udf(LongType())
def _run_key(context: pa.Array, suffix: pa.Array) -> pa.Array:
    a, b = (x.to_numpy(zero_copy_only=False).view(np.uint64) for x in (context, suffix))
    return pa.array(_run_keys(a, b).view(np.int64))


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, with a start and an end around each text, and each one's text."""
    hashes, first = words.word_hashes(data, offsets)
    size = np.diff(first) + 2
    last = np.cumsum(size) - 1
    keys = np.empty(int(size.sum()), dtype=np.uint64)
    inner = np.ones(len(keys), dtype=bool)
    inner[last] = inner[last - size + 1] = False
    keys[inner], keys[last], keys[last - size + 1] = hashes, _END, _START
    return keys, np.repeat(np.arange(len(size)), size)


class _Filter:
    """Two bits for each key of a table, in a field of fixed size; a key that lacks one is not there."""

    def __init__(self, table: DataFrame) -> None:
        places = F.explode(F.array(*(F.shiftright("key", shift).bitwiseAND((1 << _FILTER_BITS) - 1) for shift in (0, 32))))
        # In words of 64 bits: two million at most, whatever the table's size.
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        with storage.shuffles_removed(table.sparkSession):
            bits = table.select(places.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(1 << _FILTER_BITS - 6, dtype=np.int64)
        self.bits[bits["at"].to_numpy()] = bits["bits"].to_numpy()
        self.bits = self.bits.view(np.uint64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where the keys are that the table may hold."""
        left = np.arange(len(keys))
        for shift in (0, 32):
            place = keys[left] >> np.uint64(shift) & np.uint64((1 << _FILTER_BITS) - 1)
            left = left[(self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)]
        return left


def _count_runs(depth: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function of batches of texts to (context, suffix, count) of their runs of depth + 1
    tokens whose context and suffix pass the filters `frequent`. Single tokens are their own suffix."""

    def counted(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        context, suffix = (np.concatenate(part) for part in zip(*gathered))
        gathered.clear()
        keys = _run_keys(context, suffix)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        count = np.diff(first, append=len(keys))
        first = order[first]
        del keys, order
        order = np.argsort(context[first])  # equal contexts side by side take less room
        first, count = first[order], count[order]
        return pa.RecordBatch.from_arrays([pa.array(context[first].view(np.int64)), pa.array(suffix[first].view(np.int64)), pa.array(count)], ["context", "suffix", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for _, _, data, offsets in words.pieces(batch.column(0)):
                keys, text = _tokens(data, offsets)
                if depth:
                    for _ in range(depth - 1):
                        keys = _run_keys(keys[:-1], keys[1:])
                    contexts, suffixes = frequent.value
                    use = np.flatnonzero(text[depth:] == text[:-depth])
                    use = use[contexts.places(keys[use])]
                    use = use[suffixes.places(keys[use + 1])]
                    gathered.append((keys[use], keys[use + 1]))
                else:
                    gathered.append((np.zeros_like(keys), keys))
                size += len(gathered[-1][0])
                if size >= _GATHERED:
                    yield counted(gathered)
                    gathered, size = [], 0
        if size:
            yield counted(gathered)

    return count


def _grown(texts: DataFrame, shorter: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """The states with contexts of `depth` tokens.

    shorter: (key, count, p) of the runs one token shorter, p being the probability of the
    last token. Returns the same for the runs after these contexts, and the tree's rows
    (key, count, own).
    """
    spark = texts.sparkSession
    frequent = shorter.where(F.col("count") >= LEAST_CONTEXT)
    # A run is no more frequent than its context and its suffix.
    filters = spark.sparkContext.broadcast((_Filter(frequent), _Filter(shorter.where(F.col("count") >= LEAST_RUN))))
    counted = texts.mapInArrow(_count_runs(depth, filters), "context long, suffix long, count long")
    counted = counted.groupBy("context", "suffix").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST_RUN)
    runs = counted.join(frequent.select(F.col("key").alias("context"), F.col("count").alias("total")), "context")
    runs = runs.join(shorter.select(F.col("key").alias("suffix"), F.col("p").alias("below")), "suffix")
    runs = storage.staged(runs, "runs")
    filters.destroy()
    # How unlike the shorter context's the distribution is, over the tokens told apart and the rest.
    unlike = F.sum(F.col("count") * F.log(F.col("count") / F.col("total") / F.col("below")))
    states = runs.groupBy("context").agg(F.max("total").alias("all"), F.sum("count").alias("known"), F.sum("below").alias("expected"), F.count("*").alias("size"), unlike.alias("gain"))
    rest = F.col("all") - F.col("known")
    gain = F.col("gain") + F.when(rest > 0, rest * F.log(rest / F.col("all") / F.greatest(1 - F.col("expected"), F.lit(1e-9)))).otherwise(0)
    states = states.where(gain > DIVERGENCE * F.col("size")).select("context", F.col("all"), (rest + _SMOOTHING).alias("free"))
    states = storage.staged(states, "states")
    p = (F.col("count") + F.col("free") * F.col("below")) / (F.col("total") + _SMOOTHING)
    left = F.log10(F.col("free") / (F.col("total") + _SMOOTHING))
    runs = runs.join(states.drop("all"), "context", "left").select(
        _run_key("context", "suffix").alias("key"), "count", F.coalesce(p, "below").alias("p"), (F.log10(p / F.col("below")) - left).alias("own")
    )
    runs = storage.staged(runs, "runs")
    weights = states.select(F.col("context").alias("key"), F.col("all").alias("count"), F.log10(F.col("free") / (F.col("all") + _SMOOTHING)).alias("own"))
    return runs.select("key", "count", "p"), weights.unionByName(runs.where(F.col("own").isNotNull()).select("key", "count", "own"))


def _sum_up(hot, others, columns: list[str]):
    """A function of batches of (text, *columns) to a row with the sums of each text's hot
    runs, and one with the key of each other run that the tree may hold."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, values = hot.value
        for batch in batches:
            for at, to, data, offsets in words.pieces(batch.column(0)):
                keys, text = _tokens(data, offsets)
                n = to - at
                sums, rare = np.zeros((len(_VALUES), n)), []
                size = np.bincount(text, minlength=n) - 1
                for depth in range(DEPTH + 1):
                    if depth:
                        keys = _run_keys(keys[:-1], keys[1:])
                    # A run that reaches into the next text is none.
                    own = np.flatnonzero(text[depth:] == text[: len(text) - depth])
                    own = own[others.value.places(keys[own])]
                    place = np.minimum(np.searchsorted(table, keys[own]), len(table) - 1)
                    found = table[place] == keys[own]
                    for k in range(len(_VALUES)):
                        sums[k] += np.bincount(text[own[found]], values[k][place[found]], n)
                    rare.append((text[own[~found]], keys[own[~found]]))
                row, key = (np.concatenate(part) for part in zip(*rare))
                ids = batch.column(1).slice(at, n)
                none = len(row)
                arrays = [pa.concat_arrays([ids, pa.array(key.view(np.int64))]), pa.concat_arrays([ids, ids.take(pa.array(row))])]
                padded = [pa.array(size), *map(pa.array, sums), *(batch.column(k + 2).slice(at, n) for k in range(len(columns)))]
                arrays += [pa.concat_arrays([x, pa.nulls(none, x.type)]) for x in padded]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "row", "n_tokens", *(f"hot_{v}" for v in _VALUES), *columns])

    return sum_up


def scores(docs: DataFrame, learns: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of docs: doc_id, learns, n_tokens, n_known, train_tokens, base_score, score.

    Rows whose column `learns` is true teach both models. Tokens are words, with A-Z as
    a-z, and one end; a null or empty text has only the end. base_score sums smoothed log10
    shares of the tokens; score is the tree's log10 probability of the text, in which all
    words that the corpus lacks are one token. Repeated rows are scored each. Without texts
    to learn from, every token counts as unknown; without rows there are no scores. The
    tree's tables are kept in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.coalesce(F.col(learns), F.lit(False)).alias("learns"))
    lessons = docs.where(F.col(learns)).select(F.col(text).alias("text"))

    counted = lessons.mapInArrow(_count_runs(0, None), "context long, suffix long, count long")
    tokens = storage.staged(counted.groupBy(F.col("suffix").alias("key")).agg(F.sum("count").alias("count")), "token-counts")
    is_token = F.col("key") != int(_START)
    of_count = lambda c: F.count_if(F.col("count") == c)
    n, v, once, twice = tokens.where(is_token).agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), of_count(1), of_count(2)).first()
    # What seen words give up for unseen ones, each the same.
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    unseen = discount * v / n if n else 1.0
    shorter = tokens.withColumn("p", (F.col("count") - discount) / max(1, n))

    # Sums start from every token being unseen; the rows add what seen ones have more.
    seen = shorter.where(is_token).select("key", "count", F.lit(1.0).alias("known"), F.log10((F.col("count") + 0.1) / 0.1).alias("base"), F.log10(F.col("p") / unseen).alias("own"))
    parts = [seen]
    for depth in range(1, DEPTH + 1):
        shorter, grown = _grown(lessons, shorter, depth)
        parts.append(grown.select("key", "count", F.lit(0.0).alias("known"), F.lit(0.0).alias("base"), "own"))
    tree = storage.staged(reduce(DataFrame.unionByName, parts), "suffix-tree")

    is_hot = F.col("count") >= max(1.0, HOT_SHARE * n)
    usual = tree.where(is_hot).groupBy("key").agg(*(F.sum(c).alias(c) for c in _VALUES)).toArrow()
    table = np.append(usual["key"].to_numpy().view(np.uint64), np.uint64(0))
    order = np.argsort(table)
    hot = spark.sparkContext.broadcast((table[order], [np.append(usual[c].to_numpy(), 0.0)[order] for c in _VALUES]))
    others = spark.sparkContext.broadcast(_Filter(tree))

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join(["key long, row long, n_tokens long", *(f"hot_{c} double" for c in _VALUES), f"doc_id {types['doc_id']}, learns boolean"])
    parts = rows.mapInArrow(_sum_up(hot, others, ["doc_id", "learns"]), schema)
    # A text's own row has its number as key, which spreads them; what it meets there is no run of it.
    is_run = F.col("n_tokens").isNull()
    summed = parts.join(tree.where(~is_hot).select("key", *_VALUES), "key", "left").groupBy("row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"),
        F.first("learns", ignorenulls=True).alias("learns"),
        F.max("n_tokens").alias("n_tokens"),
        *((F.max(f"hot_{c}") + F.coalesce(F.sum(F.when(is_run, F.col(c))), F.lit(0.0))).alias(c) for c in _VALUES),
    )
    return summed.select(
        "doc_id",
        "learns",
        "n_tokens",
        F.round("known").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("n_tokens") * float(np.log10(0.1 / (n + 0.1 * (v + 1))))).alias("base_score"),
        (F.col("own") + F.col("n_tokens") * float(np.log10(unseen))).alias("score"),
    )
