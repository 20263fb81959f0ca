"""The tables with nulls, repeated rows and repeated keys, when they are present."""

from __future__ import annotations

import os

import pytest
from oracle import compare, duckdb_rows

from shelfwise.plans import expected_sql, jobs


@pytest.fixture(scope="module")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def test_report_stops_on_repeated_product_weeks(spark, odd_dir):
    with pytest.raises(Exception, match="two rows for one product and period"):
        jobs.lost_sales_report(spark, odd_dir).collect()


@pytest.mark.parametrize(
    "name",
    [
        "normalize_sales_snapshots",
        "sales_quarantine",
        "history_coverage",
        "duplicate_period_check",
        "snapshot_revisions",
        "buy_box_share_totals",
        "buy_box_repeated_rows",
        "seller_name_variants",
        "mart_repeated_rows",
        "mart_null_key_migration",
        "request_validation",
    ],
)
def test_queries_without_the_series_match(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols, expected = duckdb_rows(odd_dir, getattr(expected_sql, name.upper()))
    assert list(df.columns) == cols
    problem = compare([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
