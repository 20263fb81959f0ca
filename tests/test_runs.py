"""Backfills and request-driven runs: a stopped run resumes to the same table."""

from __future__ import annotations

import pytest

from shelfwise.plans import jobs, runs
from shelfwise.sources import readers, report_table, storage


def _table_rows(spark, path):
    return sorted((tuple(r) for r in report_table.read_report_table(spark, path).collect()), key=str)


def _fresh_store(spark, data_dir, name):
    path = storage.new_folder(spark, name) + "/report_store"
    report_table.import_report_export(spark, readers.read_report_export(spark, data_dir), path)
    return path, path.rsplit("/", 1)[0] + "/progress"


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return readers.read_sales_export(spark, sf0001), readers.read_buy_box(spark, sf0001)


def test_backfill_resumes_after_a_stop(spark, sf0001, inputs):
    sales, bb = inputs
    whole, whole_progress = _fresh_store(spark, sf0001, "test-backfill-whole")
    weeks = runs.stored_weeks(spark, whole)
    runs.backfill_weeks(spark, sales, bb, whole, weeks, jobs.CURRENT, progress_path=whole_progress, weeks_per_step=5)

    parts, progress = _fresh_store(spark, sf0001, "test-backfill-parts")
    first = runs.backfill_weeks(
        spark, sales, bb, parts, weeks, jobs.CURRENT, progress_path=progress, weeks_per_step=5, max_steps=1
    )
    assert len(first) == 5
    rest = runs.backfill_weeks(spark, sales, bb, parts, weeks, jobs.CURRENT, progress_path=progress, weeks_per_step=5)
    assert sorted(first + rest) == weeks
    again = runs.backfill_weeks(spark, sales, bb, parts, weeks, jobs.CURRENT, progress_path=progress)
    assert again == []
    assert _table_rows(spark, parts) == _table_rows(spark, whole)


def test_request_runs_resume_and_skip_refused_requests(spark, sf0001, inputs):
    sales, bb = inputs
    requests = readers.read_requests(spark, sf0001)
    queue = runs.request_queue(requests)
    assert 0 < len(queue) < requests.count()  # refused requests never enter the queue

    whole, whole_progress = _fresh_store(spark, sf0001, "test-requests-whole")
    runs.run_requests(spark, sales, bb, whole, requests, jobs.CURRENT, progress_path=whole_progress)

    parts, progress = _fresh_store(spark, sf0001, "test-requests-parts")
    first = runs.run_requests(
        spark, sales, bb, parts, requests, jobs.CURRENT, progress_path=progress, requests_per_step=10, max_steps=2
    )
    assert first == [rid for rid, _ in queue[:20]]
    runs.run_requests(spark, sales, bb, parts, requests, jobs.CURRENT, progress_path=progress, requests_per_step=10)
    assert _table_rows(spark, parts) == _table_rows(spark, whole)


def test_weekly_run_twice_equals_once(spark, sf0001, inputs):
    from shelfwise.plans import weekly

    sales, bb = inputs
    once, _ = _fresh_store(spark, sf0001, "test-weekly-once")
    weekly.weekly_run(spark, sales, bb, once, jobs.CURRENT)
    twice, _ = _fresh_store(spark, sf0001, "test-weekly-twice")
    weekly.weekly_run(spark, sales, bb, twice, jobs.CURRENT)
    weekly.weekly_run(spark, sales, bb, twice, jobs.CURRENT)
    assert _table_rows(spark, twice) == _table_rows(spark, once)
    stored_week = [r for r in _table_rows(spark, once) if r[3] == jobs.CURRENT.week.isoformat()]
    assert len(stored_week) >= weekly.lost_sales_report(sales, bb, jobs.CURRENT).count()
