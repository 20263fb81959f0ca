"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as a missing value, so that aggregates skip it the way nulls are skipped."""
    x = F.col(c) if isinstance(c, str) else c
    return F.nanvl(x, F.lit(None).cast("double"))


def round_cents_half_even(x: Column) -> Column:
    """Round a double to cents: scale by 100, round half to even, unscale.

    All three steps stay in binary floating point, so 0.125 gives 0.12, 1.015 gives
    1.01 and 0.545 gives 0.55. Spark's ``round`` (half up) and ``bround`` (on the
    decimal value) both differ from this on such inputs.
    """
    return F.rint(x * 100) / 100
