"""Staged tables: read back whole, without shuffle files left behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.sources import storage


def _shuffles(spark) -> int:
    """Blocks of shuffles that the session's block manager still holds."""
    # Listed once: Spark may remove files of earlier jobs meanwhile.
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum("shuffle_" in files.apply(k).getName() for k in range(files.size()))


def test_staged_table_is_whole_and_leaves_no_shuffle(spark):
    before = _shuffles(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    staged = storage.staged(counts, "test-counts")
    assert _shuffles(spark) <= before
    assert sorted(map(tuple, staged.collect())) == [(k, 100) for k in range(10)]


def test_parts_cover_all_keys_and_leave_no_shuffle_for_the_next(spark):
    before, held = _shuffles(spark), []

    def counts(rows):
        held.append(_shuffles(spark))
        return rows.groupBy("k").count()

    rows = spark.range(1000).select(F.when(F.col("id") >= 100, F.col("id") % 10).alias("k"))
    found = storage.written_in_parts(rows, "k", counts, storage.new_folder(spark, "test-parts"))
    assert len(held) == 4 and max(held) <= before
    assert {r.k: r["count"] for r in found.collect()} == {None: 100} | {k: 90 for k in range(10)}
