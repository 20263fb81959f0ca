"""Column-level helpers built only from Spark's own functions (no Python UDFs)."""

from shelfwise.functions.dates import (
    first_sunday_on_or_after,
    is_sunday,
    iso_weekday,
    last_sunday_on_or_before,
    strict_date,
    sundays_between,
    weeks_between,
)
from shelfwise.functions.numeric import nan_to_null, round_cents_half_even
from shelfwise.functions.text import fold_name

__all__ = [
    "first_sunday_on_or_after",
    "fold_name",
    "is_sunday",
    "iso_weekday",
    "last_sunday_on_or_before",
    "nan_to_null",
    "round_cents_half_even",
    "strict_date",
    "sundays_between",
    "weeks_between",
]
