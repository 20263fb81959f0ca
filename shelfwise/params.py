"""Parameters of one report run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ReportParams:
    """Everything that selects and shapes one weekly report.

    ``week`` is the Sunday being reported; ``run_date`` stands in for "today": it sets
    the forecast horizon and is stamped on every report row. The remaining values are
    the model's constants, kept as arguments so they can be tuned.
    """

    week: dt.date
    run_date: dt.date
    marketplace: str
    reporting_range: str = "Weekly"
    window: int = 26  # moving-average window of the forecast, in weeks
    min_horizon: int = 12  # the forecast always runs at least this many weeks
    min_history_weeks: int = 26  # fewer raw weeks than this flags a product

    def for_week(self, week: dt.date) -> "ReportParams":
        return replace(self, week=week)

    def for_market(self, marketplace: str, reporting_range: str) -> "ReportParams":
        return replace(self, marketplace=marketplace, reporting_range=reporting_range)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
