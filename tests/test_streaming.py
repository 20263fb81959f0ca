"""Streams over a landing folder: restarts neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import os

from builders import buy_box, sales_export

from shelfwise.sources import storage
from shelfwise.streaming import ingest


def _land(df, landing: str, name: str) -> None:
    # One Parquet file per landed export, named like the exports.
    tmp = os.path.join(landing, "_tmp_" + name)
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(landing, name))


def _local_folder(spark, name: str) -> str:
    return storage.new_folder(spark, name).removeprefix("file:")


def test_sales_stream_splits_rows_and_resumes(spark):
    base = _local_folder(spark, "test-sales-stream")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    first = sales_export(spark, [("A", "2025-01-05", "2025-01-05", 1.0), ("A", "2025/01/05", "2025-01-05", 2.0)])
    second = sales_export(spark, [("B", "2025-01-05", "2025-01-12", float("nan")), ("B", "2025-01-05", " x", 3.0)])
    _land(first, landing, "sales_snapshots-001.parquet")
    args = (f"{base}/typed", f"{base}/quarantine", f"{base}/checkpoint")
    ingest.ingest_sales(spark, landing, *args, files_per_batch=1)
    _land(second, landing, "sales_snapshots-002.parquet")
    ingest.ingest_sales(spark, landing, *args, files_per_batch=1)
    ingest.ingest_sales(spark, landing, *args, files_per_batch=1)  # nothing new
    typed = sorted((r.product_id, r.period, r.sales) for r in ingest.read_typed_sales(spark, args[0]).collect())
    assert typed == [("A", dt.date(2025, 1, 5), 1.0), ("B", dt.date(2025, 1, 12), None)]
    reasons = sorted(r.reason for r in ingest.read_quarantine(spark, args[1]).collect())
    assert reasons == ["bad_period", "bad_snapshot_week"]


def test_buy_box_stream_keeps_late_rows_and_counts_update(spark):
    base = _local_folder(spark, "test-bb-stream")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    w = dt.date(2025, 1, 5)
    _land(buy_box(spark, [("A", "s1", w, 50), ("B", "s1", w, 50)]), landing, "buy_box_observations-1.parquet")
    ingest.ingest_buy_box(spark, landing, f"{base}/table", f"{base}/ck-table")
    ingest.count_buy_box_weeks(spark, landing, f"{base}/partials", f"{base}/ck-counts")
    # A late file for the same week, with a repeated row and a new product.
    late = buy_box(spark, [("A", "s1", w, 50), ("C", "s2", w, 10), ("A", "s1", w, 50)])
    _land(late, landing, "buy_box_observations-2.parquet")
    for _ in range(2):
        ingest.ingest_buy_box(spark, landing, f"{base}/table", f"{base}/ck-table")
        ingest.count_buy_box_weeks(spark, landing, f"{base}/partials", f"{base}/ck-counts")
    assert ingest.read_buy_box_table(spark, f"{base}/table").count() == 5
    counts = ingest.week_counts(spark, f"{base}/partials").collect()
    assert [(r.observations, r.products) for r in counts] == [(5, 3)]


def test_buy_box_streams_read_an_export_landed_as_a_folder(spark):
    base = _local_folder(spark, "test-bb-folder")
    landing = os.path.join(base, "landing")
    w = dt.date(2025, 1, 5)
    shares = buy_box(spark, [("A", "s1", w, 50), ("B", "s1", w, 50), ("A", "s2", w, 50)])
    shares.repartition(2).write.parquet(os.path.join(landing, "buy_box_observations.parquet"))
    _land(buy_box(spark, [("C", "s1", w, 100)]), landing, "buy_box_observations-2.parquet")
    for _ in range(2):
        ingest.ingest_buy_box(spark, landing, f"{base}/table", f"{base}/ck-table")
        ingest.count_buy_box_weeks(spark, landing, f"{base}/partials", f"{base}/ck-counts")
    assert ingest.read_buy_box_table(spark, f"{base}/table").count() == 4
    counts = ingest.week_counts(spark, f"{base}/partials").collect()
    assert [(r.observations, r.products) for r in counts] == [(4, 3)]


def test_sales_stream_reads_an_export_landed_as_a_folder(spark):
    base = _local_folder(spark, "test-sales-folder")
    landing = os.path.join(base, "landing")
    w = dt.date(2025, 1, 5)
    sales = sales_export(spark, [("A", w, w, 1.0), ("B", w, w, 2.0), ("C", w, " x", 3.0)])
    sales.repartition(2).write.parquet(os.path.join(landing, "sales_snapshots.parquet"))
    for _ in range(2):
        ingest.ingest_sales(spark, landing, f"{base}/typed", f"{base}/quarantine", f"{base}/checkpoint")
    assert sorted(r.product_id for r in ingest.read_typed_sales(spark, f"{base}/typed").collect()) == ["A", "B"]
    assert [r.product_id for r in ingest.read_quarantine(spark, f"{base}/quarantine").collect()] == ["C"]


def test_scheduled_stream_keeps_running_until_stopped(spark):
    base = _local_folder(spark, "test-scheduled-stream")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    w = dt.date(2025, 1, 5)
    query = ingest.ingest_buy_box(spark, landing, f"{base}/table", f"{base}/ck", every="1 second")
    try:
        _land(buy_box(spark, [("A", "s1", w, 50)]), landing, "buy_box_observations-1.parquet")
        query.processAllAvailable()
        _land(buy_box(spark, [("B", "s2", w, 25)]), landing, "buy_box_observations-2.parquet")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert ingest.read_buy_box_table(spark, f"{base}/table").count() == 2
