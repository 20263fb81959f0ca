"""The report on a small case worked by hand that reaches all four anchor sources."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import buy_box, sales_export, sundays

from shelfwise.params import ReportParams
from shelfwise.plans import weekly

T = dt.date(2025, 3, 30)
PARAMS = ReportParams(week=T, run_date=dt.date(2025, 4, 16), marketplace="A")
NEW, OLD = dt.date(2025, 4, 13), dt.date(2025, 4, 6)


@pytest.fixture(scope="module")
def golden(spark):
    d = dt.date
    sales = [
        ("A", OLD, d(2025, 3, 30), 999),  # older version: ignored
        ("A", NEW, d(2025, 3, 23), 100),
        ("A", NEW, d(2025, 3, 30), 120),  # observed
        ("B", NEW, d(2025, 3, 16), 10),
        ("B", NEW, d(2025, 4, 6), 40),  # the gap fills with 20, 30
        ("C", NEW, d(2025, 3, 9), 50),
        ("C", NEW, d(2025, 3, 16), 70),  # short history, forecast
        ("E", NEW, d(2025, 4, 6), 500),  # starts after the week
        ("G", NEW, d(2025, 3, 30), 1000),  # no buy-box row: not in the mean
    ]
    sales += [("F", NEW, w, i + 1) for i, w in enumerate(sundays(d(2024, 9, 22), 26))]
    bb_rows = [
        ("A", "s1", T, 60),
        ("A", "s2", T, 40),
        ("B", "s1", T, 50),
        ("C", "s3", T, 25),
        ("D", "s1", T, 10),
        ("E", "s2", T, 100),
        ("F", "s1", T, 100),
    ]
    bb = buy_box(spark, bb_rows).unionByName(
        buy_box(spark, [("A", "s1", T, 50)], marketplace="B")
    ).unionByName(buy_box(spark, [("A", "s1", d(2025, 3, 23), 50)]))
    out = weekly.lost_sales_report(sales_export(spark, sales), bb, PARAMS, with_source=True)
    return {(r.product_id, r.seller_name): r for r in out.collect()}


def test_rows_are_the_selected_buy_box_rows(golden):
    assert set(golden) == {
        ("A", "s1"), ("A", "s2"), ("B", "s1"), ("C", "s3"), ("D", "s1"), ("E", "s2"), ("F", "s1")
    }


def test_anchors_amounts_flags_and_sources(golden):
    f_second = (350 + 13.5) / 26
    mean = (120 + 120 + 30 + 60 + f_second) / 5
    expected = {
        ("A", "s1"): (120, 72.00, 1.0, "observed"),
        ("A", "s2"): (120, 48.00, 1.0, "observed"),
        ("B", "s1"): (30, 15.00, 1.0, "interpolated"),
        ("C", "s3"): (60, 15.00, 1.0, "forecast"),
        ("D", "s1"): (mean, 6.88, None, "imputed"),
        ("E", "s2"): (mean, 68.80, 1.0, "imputed"),
        ("F", "s1"): (f_second, 13.98, 0.0, "forecast"),
    }
    for key, (anchor, lost, flag, source) in expected.items():
        row = golden[key]
        assert row.anchor == pytest.approx(anchor, rel=1e-12), key
        assert row.lost_sales == pytest.approx(lost, abs=1e-9), key
        assert row.flag == flag, key
        assert row.anchor_source == source, key
        assert row.period == "2025-03-30"
        assert row.report_run_date == "2025-04-16"
