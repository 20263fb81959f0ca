"""Small in-memory inputs for tests, typed like the real exports."""

from __future__ import annotations

import datetime as dt

from shelfwise.sources import schemas


def sundays(start: dt.date, n: int) -> list[dt.date]:
    return [start + dt.timedelta(days=7 * i) for i in range(n)]


def sales_export(spark, rows):
    """Rows of (product_id, snapshot_week, period, sales); dates may be date or text."""
    def text(v):
        return v.isoformat() if isinstance(v, dt.date) else v

    data = [(p, text(s), text(d), None if v is None else float(v)) for p, s, d, v in rows]
    return spark.createDataFrame(data, schemas.RAW_SALES)


def latest_rows(spark, rows):
    """Typed rows of one version: (product_id, period, sales)."""
    data = [(p, d, None if v is None else float(v)) for p, d, v in rows]
    return spark.createDataFrame(data, "product_id string, period date, sales double")


def buy_box(spark, rows, marketplace="A", reporting_range="Weekly"):
    """Rows of (product_id, seller_name, period, buy_box_percent)."""
    data = [
        (p, s, d, marketplace, reporting_range, None if v is None else float(v), dt.datetime(2025, 1, 1))
        for p, s, d, v in rows
    ]
    return spark.createDataFrame(data, schemas.BUY_BOX)
