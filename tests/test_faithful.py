"""The report with the original job's quirks, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import buy_box, sales_export

from shelfwise.plans.faithful import reference_faithful_report

T = dt.date(2025, 3, 30)
TODAY = dt.date(2025, 4, 16)


def test_stacked_filling_strict_dates_and_text_keys(spark):
    v = "2025-04-13"
    sales = sales_export(
        spark,
        [
            ("P1", v, "2025-03-16", 10.0),
            ("P1", v, "2025-03-23", None),
            ("P1", v, "2025-03-30", None),  # trailing gap: borrows from P2 when stacked
            ("P2", v, "2025-03-16", None),  # leading gap
            ("P2", v, "2025-03-23", 40.0),
            ("P2", v, "2025-03-30", 50.0),
            ("P3", " 2025-04-13", "2025-03-30", 7.0),  # other layouts give no values
            ("P3", v, "30-03-2025", 7.0),
            ("nan", v, "2025-03-30", 80.0),
            ("P1", "2025-04-06", "2025-03-30", 999.0),  # older version: ignored
        ],
    )
    bb = buy_box(spark, [("P1", "s1", T, 50), ("P2", "s2", T, 100), ("P3", "s3", T, 100), (None, "s4", T, 50)])
    got = {r.product_id: r for r in reference_faithful_report(sales, bb, T, "A", today=TODAY).collect()}

    # Stacked column (P1 then P2, by week): 10, null, null, null, 40, 50.
    # P1 at the week is row 2, between row 0 (10) and row 4 (40): 10 + 30 * 2 / 4 = 25.
    assert got["P1"].anchor == pytest.approx(25.0)
    assert got["P1"].lost_sales == pytest.approx(12.5)
    assert got["P2"].anchor == 50.0
    # The null key became the text 'nan' and matched the product of that name.
    assert got["nan"].anchor == 80.0 and got["nan"].lost_sales == 40.0 and got["nan"].flag == 1.0
    # Without readable dates P3 takes the mean of the other rows.
    assert got["P3"].anchor == pytest.approx((25 + 50 + 80) / 3) and got["P3"].flag is None
    assert {r.report_run_date for r in got.values()} == {TODAY.isoformat()}
