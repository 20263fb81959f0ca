"""Plan checks: built-in expressions only, filters at the scan, one shuffle by product."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from builders import sales_export
from pyspark.sql import functions as F

from shelfwise.operators import buybox, series, snapshots
from shelfwise.plans import jobs
from shelfwise.sources import readers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["lost_sales_report", "extended_series", "weekly_sales_totals", "snapshot_revisions", "top_sellers_by_lost_sales"],
)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_buy_box_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan(jobs.buy_box_week(spark, sf0001))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    for f in ("EqualTo(marketplace,Northmart)", "EqualTo(reporting_range,Weekly)", "EqualTo(period,2026-12-27)"):
        assert f in pushed
    read_schema = re.search(r"ReadSchema: (struct<.*>)", text).group(1)
    assert "loaded_at" not in read_schema


def test_newest_version_is_pushed_to_the_sales_scan(spark, sf0001):
    text = plan(jobs.latest_snapshot(spark, sf0001))
    assert re.search(r"PushedFilters: \[.*EqualTo\(snapshot_week,ScalarSubquery", text)


def test_series_shuffles_the_rows_once_by_product(spark, sf0001):
    latest = snapshots.latest_snapshot(readers.read_sales_export(spark, sf0001))
    per_product = series.product_weeks(latest, [jobs.CURRENT.week], jobs.CURRENT.run_date)
    text = plan(per_product, mode="simple")
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    windows = re.findall(r"windowspecdefinition\(([^,]+),", text)
    assert windows and all("product_id" in w for w in windows)


def test_market_scan_has_no_shuffle(spark, sf0001):
    df = buybox.market_scan(readers.read_buy_box(spark, sf0001), "Northmart", "Weekly")
    assert "Exchange" not in plan(df)


def test_duplicate_check_aggregates_repeated_weeks_only(spark):
    week, other = "2025-01-05", "2024-12-29"
    repeated = [("A", week, week, 1.0), ("A", week, week, None), ("A", week, week, 1.0)]
    rows = sales_export(spark, [*repeated, ("A", week, other, 1.0), ("A", other, other, 1.0), ("B", week, week, 1.0)])
    found = snapshots.duplicate_periods(snapshots.typed_sales(rows))
    assert [(r.product_id, r.copies, r.distinct_values, r.is_newest) for r in found.collect()] == [("A", 3, 2, True)]
    text = plan(snapshots.duplicate_periods(snapshots.typed_sales(rows), newest=F.lit(week)), mode="simple")
    before_shuffle = text.split("Exchange hashpartitioning", 1)[1]
    assert "Aggregate" not in before_shuffle
