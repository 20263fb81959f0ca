"""Weekly grid, gap filling, horizon and recursive forecast on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import latest_rows, sundays

from shelfwise.operators import series

d = dt.date
W0 = d(2025, 1, 5)  # a Sunday


def _series(spark, rows, **kw):
    out = series.weekly_series(latest_rows(spark, rows), **kw).orderBy("product_id", "period")
    return [(r.product_id, r.period, r.observed, r.sales, r.had_row) for r in out.collect()]


def test_weekday_rows_set_bounds_but_lose_their_value(spark):
    rows = [("P", W0, 10), ("P", W0 + dt.timedelta(days=3), 99), ("P", W0 + dt.timedelta(days=14), 30)]
    got = _series(spark, rows)
    assert [g[3] for g in got] == [10, 20, 30]
    assert [g[1] for g in got] == sundays(W0, 3)


def test_a_single_weekday_row_gives_no_series(spark):
    assert _series(spark, [("P", d(2025, 1, 8), 5)]) == []


def test_edges_fill_per_product(spark):
    rows = [("X", W0, 10), ("X", W0 + dt.timedelta(days=7), None), ("Y", W0, 40), ("Y", W0 + dt.timedelta(days=7), 50)]
    got = {(g[0], g[1]): g[3] for g in _series(spark, rows)}
    assert got[("X", W0 + dt.timedelta(days=7))] == 10  # carried forward, not blended with Y


def test_leading_null_stays_trailing_null_carries(spark):
    values = [None, 10, None, 30, None]
    rows = [("P", w, v) for w, v in zip(sundays(W0, 5), values)]
    got = _series(spark, rows)
    assert [g[3] for g in got] == [None, 10, 20, 30, 30]
    assert all(g[4] for g in got)  # every week had a row


def test_missing_weeks_are_filled_linearly(spark):
    rows = [("P", W0, 0), ("P", W0 + dt.timedelta(days=28), 8)]
    got = _series(spark, rows)
    assert [g[3] for g in got] == [0, 2, 4, 6, 8]
    assert [g[4] for g in got] == [True, False, False, False, True]


def test_duplicate_week_in_newest_version_fails(spark):
    rows = [("P", W0, 1), ("P", W0, 2)]
    with pytest.raises(Exception, match="two rows for one product and period"):
        _series(spark, rows)


def _forecast(spark, rows, run_date, window=26):
    grid = series.weekly_series(latest_rows(spark, rows), window=window)
    tails = series.forecast_tails(grid, window)
    out = series.moving_average_forecast(tails, run_date, window=window).orderBy("period")
    return [(r.period, r.sales, r.moving_average) for r in out.collect()]


def test_recursive_mean_with_short_window(spark):
    rows = [("P", w, v) for w, v in zip(sundays(W0, 3), [1, 2, 3])]
    got = _forecast(spark, rows, W0, window=3)
    assert [g[1] for g in got[:3]] == pytest.approx([2, 7 / 3, 22 / 9])
    assert all(g[1] == g[2] for g in got)


def test_short_history_is_flat_then_moves(spark):
    rows = [("P", W0, 50), ("P", W0 + dt.timedelta(days=7), 70)]
    got = _forecast(spark, rows, W0 + dt.timedelta(days=7 * 30))
    values = [g[1] for g in got]
    assert values[:25] == pytest.approx([60] * 25)
    assert values[25] == pytest.approx(1570 / 26)


def test_null_in_window_makes_every_step_null(spark):
    rows = [("P", W0, None), ("P", W0 + dt.timedelta(days=7), 10)]
    got = _forecast(spark, rows, W0)
    assert len(got) == 12 and all(g[1] is None for g in got)


@pytest.mark.parametrize("offset_days,expected", [(-7, 12), (83, 12), (84, 13), (140, 21)])
def test_horizon_counts_sundays_to_run_date(spark, offset_days, expected):
    rows = [("P", W0, 1)]
    grid = series.weekly_series(latest_rows(spark, rows))
    got = series.forecast_horizons(grid, W0 + dt.timedelta(days=offset_days)).collect()
    assert got[0].horizon == expected and got[0].last_period == W0


def test_forecast_starts_after_last_grid_week(spark):
    rows = [("P", W0, 4), ("P", W0 + dt.timedelta(days=9), 5)]  # last row is a Tuesday
    got = _forecast(spark, rows, W0)
    assert got[0][0] == W0 + dt.timedelta(days=14)


def test_weekday_target_gets_no_forecast(spark):
    from shelfwise.operators.series import product_weeks

    rows = [("P", W0, 4.0)]
    wednesday = W0 + dt.timedelta(days=3)
    got = product_weeks(latest_rows(spark, rows), [wednesday, W0 + dt.timedelta(days=7)], W0).collect()
    by_week = {r.period: r for r in got}
    assert by_week[wednesday].anchor is None
    assert by_week[W0 + dt.timedelta(days=7)].anchor_source == "forecast"
