"""Operators over whole tables, against brute force. Texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import nearest, ngram_join, sharding, suffix_tree
from shelfwise.sources import storage

DOCS = "doc_id long, text string"


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "two words", "Two  WORDS"]
    for _ in range(12):
        own = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(8, 90))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(own)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("node", F.lit("a clashing name"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert got == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}
    assert {r.doc_id for r in ngram_join.first_of_groups(docs).collect()} == set(group)


def test_texts_under_a_repeated_id_stay_unless_a_like_one_does(spark):
    x, y, z = (" ".join(f"{c}{k}" for k in range(20)) for c in "xyz")
    docs = spark.createDataFrame([(7, x), (7, y), (5, x), (7, z), (8, z), (8, z), (None, x), (9, None)], DOCS)
    kept = ngram_join.first_of_groups(docs.withColumn("_row", F.lit("a clashing name")))
    assert kept.columns == ["doc_id", "text", "_row"] and {r._row for r in kept.collect()} == {"a clashing name"}
    got = [tuple(r) for r in kept.drop("_row").collect()]
    assert sorted(got, key=str) == sorted([(5, x), (7, y), (7, z), (None, x), (9, None)], key=str)


def test_shards_are_contiguous_and_even(spark):
    sizes = [(k % 90, 16 + (k * 37) % 101) for k in range(100)]
    rows = sharding.balanced_shards(spark.createDataFrame(sizes, "doc_id long, size long"), ["doc_id"], 7).collect()
    total = Counter()
    for r in rows:
        total[r.shard] += r.size
    assert len(rows) == 100 and set(total) == set(range(7))
    assert max(abs(t - sum(s for _, s in sizes) / 7) for t in total.values()) <= 120
    for shard in range(7):
        own = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [slot for slot, _ in own] == list(range(len(own))) and own == sorted(own, key=lambda x: (x[1], x[0]))


def test_base_scores_and_a_better_model(spark):
    common = "the river runs past the old mill"
    rows = [(k, f"{common} number{k} {common}", k < 40) for k in range(50)] + [(50, None, True), (51, "", False), (52, "THE the\x00", False)]
    found = suffix_tree.scores(spark.createDataFrame(rows, "doc_id long, text string, learns boolean"), "learns").collect()
    tokens = {k: [*(text or "").lower().split(), None] for k, text, _ in rows}
    counts = Counter(t for k, _, learns in rows if learns for t in tokens[k])
    n, v = sum(counts.values()), len(counts)
    for r in found:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score <= 0
    assert len(found) == 53 and all(r.score > r.base_score for r in found if 40 <= r.doc_id < 50)


def test_neighbours_reach_the_recall_and_odd_vectors_stay_out(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1200, 16))
    x[100:140] = x[100]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.nearest(table, F.col("vec_id") % 50 == 0).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1200, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -9
        want = np.lexsort((np.arange(1200), -score))[:5]
        hits += len({got[q, k][0] for k in range(1, 6)} & set(want.tolist()))
    assert len(got) == 24 * 5 and hits >= 0.9 * len(got)
    assert [got[100, k][0] for k in range(1, 6)] == [101, 102, 103, 104, 105]


def test_texts_half_alike_make_one_pair_each(spark, monkeypatch):
    """Variants of one text, each changed in other places: few are similar, all share tokens."""
    rng = random.Random(6)
    base = [f"w{k}" for k in range(400)]
    texts = [" ".join(f"n{k}x{i}" if rng.random() < 0.05 else w for i, w in enumerate(base)) for k in range(120)]
    made, pairs = [], ngram_join._pairs

    def counted(left, right, on):
        found = pairs(left, right, on)
        made.append((left, right, on, found.count()))
        return found

    monkeypatch.setattr(ngram_join, "_pairs", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    ngram_join.similar_groups(docs).count()
    left, right, on, distinct = made[1]
    rows = left.alias("x").join(right.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.node") != F.col("y.node")) & on & ngram_join._near("x", "y"))
    assert distinct > 1000 and rows.count() < 3 * distinct


def test_groups_leave_no_shuffle_files_of_their_steps(spark):
    def shuffles() -> int:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum("shuffle_" in files.apply(k).getName() for k in range(files.size()))

    texts = [" ".join(f"w{k}x{n}" for n in range(60)) for k in range(5)]
    docs = spark.createDataFrame([(i, texts[i % 5] + " end" * (i // 5)) for i in range(10)], "doc_id long, text string")
    before = shuffles()
    groups = ngram_join.similar_groups(docs)
    assert shuffles() <= before + 4  # single counts, not the tables of each step
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i % 5 for i in range(10)}


def test_groups_leave_no_table_of_hashes(spark):
    folder = storage.shared_dir(spark)
    before = set(storage.file_names(spark, folder))
    docs = spark.createDataFrame([(i, " ".join(f"w{i % 3}x{n}" for n in range(60))) for i in range(6)], DOCS)
    groups = ngram_join.similar_groups(docs)
    left = [name for name in set(storage.file_names(spark, folder)) - before if not name.startswith("rdd-")]
    assert [spark.read.parquet(f"{folder}/{name}").columns for name in left] == [["id", "n", "signature"]]
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i % 3 for i in range(6)}
