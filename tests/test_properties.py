"""Properties of gap filling, the forecast and the imputation mean on generated data."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import latest_rows, sundays
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators import series

START = dt.date(2025, 1, 5)
values = st.lists(st.one_of(st.none(), st.floats(0, 1000, allow_nan=False)), min_size=1, max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=values, b=values)
def test_filling_keeps_values_and_stays_between_neighbours(spark, a, b):
    rows = [("a", w, v) for w, v in zip(sundays(START, len(a)), a)]
    rows += [("b", w, v) for w, v in zip(sundays(START, len(b)), b)]
    grid = series.weekly_series(latest_rows(spark, rows))
    got = {(r.product_id, r.period): r.sales for r in grid.collect()}
    alone = {
        (r.product_id, r.period): r.sales
        for r in series.weekly_series(latest_rows(spark, [r for r in rows if r[0] == "a"])).collect()
    }
    for key, value in alone.items():
        assert got[key] == value  # one product never changes another's series
    for name, vals in (("a", a), ("b", b)):
        known = [(i, v) for i, v in enumerate(vals) if v is not None]
        for i, v in enumerate(vals):
            filled = got[(name, START + dt.timedelta(days=7 * i))]
            if v is not None:
                assert filled == v
                continue
            before = [k for k in known if k[0] < i]
            after = [k for k in known if k[0] > i]
            if not before:
                assert filled is None
            elif not after:
                assert filled == before[-1][1]
            else:
                lo, hi = sorted((before[-1][1], after[0][1]))
                assert lo - 1e-9 <= filled <= hi + 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=st.lists(st.floats(0, 1000, allow_nan=False), min_size=1, max_size=30))
def test_forecast_stays_within_its_starting_window(spark, vals):
    rows = [("p", w, v) for w, v in zip(sundays(START, len(vals)), vals)]
    grid = series.weekly_series(latest_rows(spark, rows))
    fc = series.moving_average_forecast(series.forecast_tails(grid), START).collect()
    window = vals[-26:]
    assert len(fc) >= 12
    for r in fc:
        assert min(window) - 1e-6 <= r.sales <= max(window) + 1e-6
        assert r.moving_average == r.sales


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from([0, 7])), max_size=15),
    anchors=st.dictionaries(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.floats(0, 500))),
)
def test_weighted_mean_equals_the_row_mean(spark, rows, anchors):
    from shelfwise.operators import report

    weeks = [START, START + dt.timedelta(days=7)]
    bb = spark.createDataFrame(
        [(p, weeks[0] + dt.timedelta(days=d)) for p, d in rows], "product_id string, period date"
    )
    per_week = spark.createDataFrame(
        [(p, w, v) for p, v in anchors.items() for w in weeks], "product_id string, period date, anchor double"
    )
    keys = ["product_id", "period"]
    keyed = bb.where(bb.product_id.isNotNull())
    joined = keyed.join(per_week, keys, "left")
    plain = {r.period: r.mean_anchor for r in report.period_mean_anchor(joined).collect()}
    weighted = {r.period: r.mean_anchor for r in report.weighted_mean_anchor(keyed, per_week, keys).collect()}
    for week, value in plain.items():
        if value is None:
            assert weighted.get(week) is None
        else:
            assert weighted[week] == pytest.approx(value)
