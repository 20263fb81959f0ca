"""Stacked gap filling against a brute-force pass down one Python list."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from builders import latest_rows, sundays

from shelfwise.operators import series, stacked


def _brute_force(column: list[float | None]) -> list[float | None]:
    known = [i for i, v in enumerate(column) if v is not None]
    out = []
    for i, v in enumerate(column):
        if v is not None:
            out.append(v)
            continue
        before = [k for k in known if k < i]
        after = [k for k in known if k > i]
        if not before:
            out.append(None)
        elif not after:
            out.append(column[before[-1]])
        else:
            a, b = before[-1], after[0]
            out.append(column[a] + (column[b] - column[a]) * (i - a) / (b - a))
    return out


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_stacked_fill_matches_brute_force(spark, buckets):
    rng = random.Random(7)
    start = dt.date(2025, 1, 5)
    rows = []
    for p in range(12):
        n = rng.randint(1, 6)
        values = [None if rng.random() < 0.45 else float(rng.randint(0, 100)) for _ in range(n)]
        if p == 4:
            values = [None] * n  # a product with no known value at all
        for w, v in zip(sundays(start, n), values):
            rows.append((f"p{p:02d}", w, v))
    grid = series.weekly_series(latest_rows(spark, rows))
    got = stacked.stacked_fill(grid, buckets=buckets).orderBy("product_id", "period").collect()
    expected = _brute_force([v for _, _, v in sorted(rows, key=lambda r: (r[0], r[1]))])
    assert [r.sales for r in got] == pytest.approx(expected)
