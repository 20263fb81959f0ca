"""Report rules: snapshots, coverage flags, imputation, rounding and key handling."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import buy_box, sales_export, sundays
from pyspark.sql import functions as F

from shelfwise.functions.numeric import round_cents_half_even
from shelfwise.operators import snapshots
from shelfwise.params import ReportParams
from shelfwise.plans import weekly

d = dt.date
T = d(2025, 3, 30)
NEW, OLD = d(2025, 4, 13), d(2025, 4, 6)
PARAMS = ReportParams(week=T, run_date=d(2025, 4, 16), marketplace="A")


def _report(spark, sales, bb_rows):
    out = weekly.lost_sales_report(sales_export(spark, sales), buy_box(spark, bb_rows), PARAMS)
    return out.orderBy("product_id", "seller_name").collect()


def test_product_only_in_older_version_is_imputed_without_flag(spark):
    sales = [("A", NEW, T, 100), ("Z", OLD, T, 7)]
    rows = {r.product_id: r for r in _report(spark, sales, [("A", "s", T, 50), ("Z", "s", T, 50)])}
    assert rows["Z"].anchor == 100 and rows["Z"].flag is None
    assert rows["A"].flag == 1.0


def test_weekday_only_product_is_imputed_and_flagged(spark):
    sales = [("A", NEW, T, 100), ("W", NEW, d(2025, 3, 26), 5)]
    rows = {r.product_id: r for r in _report(spark, sales, [("A", "s", T, 50), ("W", "s", T, 50)])}
    assert rows["W"].anchor == 100 and rows["W"].flag == 1.0


def test_flag_counts_raw_rows(spark):
    sales = [("P25", NEW, w, 1) for w in sundays(d(2024, 9, 29), 25)]
    sales += [("P26", NEW, w, 1) for w in sundays(d(2024, 9, 22), 26)]
    sales += [("P2", NEW, d(2024, 6, 16), 1), ("P2", NEW, d(2024, 6, 16) + dt.timedelta(weeks=40), 1)]
    cov = snapshots.history_coverage(snapshots.latest_snapshot(sales_export(spark, sales)))
    flags = {r.product_id: r.flag for r in cov.collect()}
    assert flags == {"P25": 1, "P26": 0, "P2": 1}


def test_no_anchor_anywhere_leaves_nulls(spark):
    sales = [("A", NEW, d(2025, 4, 6), 100)]  # starts after the week
    rows = _report(spark, sales, [("A", "s", T, 50), ("B", "s", T, 50)])
    assert all(r.anchor is None and r.lost_sales is None for r in rows)


def test_rounding_is_half_even_on_the_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    got = [r[0] for r in df.select(round_cents_half_even(F.col("x"))).collect()]
    assert got == [0.12, 1.01, 0.55]


def test_shares_are_not_checked_and_repeats_stay(spark):
    sales = [("A", NEW, T, 100)]
    bb_rows = [("A", "s1", T, None), ("A", "s2", T, 150), ("A", "s3", T, 20), ("A", "s3", T, 20)]
    rows = _report(spark, sales, bb_rows)
    amounts = sorted((r.seller_name, r.lost_sales) for r in rows)
    assert amounts == [("s1", None), ("s2", 150.0), ("s3", 20.0), ("s3", 20.0)]


def test_null_product_key_is_kept_and_imputed(spark):
    sales = [("A", NEW, T, 100)]
    rows = _report(spark, sales, [("A", "s1", T, 50), (None, "s2", T, 10)])
    nulls = [r for r in rows if r.product_id is None]
    assert len(nulls) == 1 and nulls[0].anchor == 100 and nulls[0].flag is None


def test_keys_match_exactly(spark):
    sales = [("A", NEW, T, 100), ("0B", NEW, T, 50)]
    rows = _report(spark, sales, [("A ", "s", T, 50), ("B", "s", T, 50), ("0B", "s", T, 50)])
    by_key = {r.product_id: r for r in rows}
    assert by_key["0B"].anchor == 50
    assert by_key["A "].anchor == 50 and by_key["A "].flag is None  # imputed: no trimming


def test_duplicate_week_in_newest_version_stops_the_report(spark):
    sales = [("A", NEW, T, 100), ("A", NEW, T, 101)]
    with pytest.raises(Exception, match="two rows for one product and period"):
        _report(spark, sales, [("A", "s", T, 50)])


def test_malformed_dates_are_quarantined(spark):
    raw = sales_export(
        spark,
        [
            ("A", "2025-04-13", "2025-03-30", 1.0),
            ("A", "2025/04/13", "2025-03-30", 1.0),
            ("A", "2025-04-13", " 2025-03-30", 1.0),
            ("A", "2025-04-13", "2025-03-30T00:00:00", 1.0),
            ("A", "2025-04-13", "", 1.0),
            ("A", "2025-04-13", None, float("nan")),
            ("A", "2025-02-30", "2025-03-30", 1.0),
        ],
    )
    typed = snapshots.typed_sales(raw).collect()
    quarantined = snapshots.quarantined_sales(raw).collect()
    assert len(typed) == 2 and len(quarantined) == 5
    assert [r for r in typed if r.period is None][0].sales is None  # NaN became null
    reasons = sorted(r.reason for r in quarantined)
    assert reasons == ["bad_period"] * 3 + ["bad_snapshot_week"] * 2


def test_strict_dates_check_the_calendar(spark):
    from shelfwise.functions.dates import strict_date

    texts = ["2024-02-29", "2023-02-29", "2026-13-01", "2026-12-32", "0000-01-01", "9999-12-31", "2026-1-05"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(strict_date("x").cast("string")).collect()]
    assert got == ["2024-02-29", None, None, None, None, "9999-12-31", None]


def test_weekly_run_with_duplicate_weeks_leaves_the_table(spark):
    from shelfwise.sources import report_table, schemas, storage

    path = storage.new_folder(spark, "test-failed-run") + "/report"
    stored = spark.createDataFrame(
        [("A", "s0", 50.0, T.isoformat(), 1.0, 0.5, 1.0, "2025-04-01")], schemas.REPORT
    )
    report_table.import_report_export(spark, stored, path)
    sales = [("A", NEW, T, 100), ("A", NEW, T, 101)]
    with pytest.raises(Exception, match="two rows for one product and period"):
        weekly.weekly_run(spark, sales_export(spark, sales), buy_box(spark, [("A", "s1", T, 50)]), path, PARAMS)
    assert [r.seller_name for r in report_table.read_report_table(spark, path).collect()] == ["s0"]
