"""Date helpers: strict parsing and Sunday-based week arithmetic.

Weeks end on Sunday. All helpers are plain Spark expressions, so they stay inside
whole-stage code generation and can be pushed around by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a date: four-digit year, two-digit month and day, nothing else. \z is
# the very end; $ would also match before a final line end.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text strictly; anything else (including null) gives null.

    No trimming: a leading space or a trailing time of day fails. Impossible calendar
    dates such as ``2026-02-30``, and year 0000, fail as well. The shape is checked
    with a regular expression and the calendar by a cast, which is much cheaper than
    a pattern-based parser.
    """
    t = _col(text)
    shaped = t.rlike(ISO_DATE_PATTERN) & (F.substring(t, 1, 4) != "0000")
    return F.when(shaped, t.try_cast("date"))


def is_sunday(d: Column | str) -> Column:
    return F.dayofweek(_col(d)) == 1


def iso_weekday(d: Column | str) -> Column:
    """ISO day number: 1 for Monday to 7 for Sunday."""
    return F.weekday(_col(d)) + 1


def first_sunday_on_or_after(d: Column | str) -> Column:
    return F.next_day(F.date_sub(_col(d), 1), "Sun")


def last_sunday_on_or_before(d: Column | str) -> Column:
    return F.date_sub(F.next_day(_col(d), "Sun"), 7)


def weeks_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole weeks from ``earlier`` to ``later`` (both Sundays), as an integer."""
    return F.floor(F.datediff(_col(later), _col(earlier)) / 7).cast("int")


def sundays_between(start: Column | str, end: Column | str) -> Column:
    """Number of Sundays d with start <= d <= end (0 when there is none)."""
    first = first_sunday_on_or_after(start)
    last = last_sunday_on_or_before(end)
    return F.when(first <= last, weeks_between(last, first) + 1).otherwise(F.lit(0))


def weekly_dates(start: Column, end: Column) -> Column:
    """Array of the Sundays from ``start`` to ``end`` (both Sundays); empty if start > end."""
    return F.when(
        start <= end, F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))
    ).otherwise(F.array().cast("array<date>"))
