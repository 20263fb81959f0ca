"""Weekly series per product: grid, gap filling and the recursive moving-average forecast.

The series is built in one pass over the newest version's rows, hash-partitioned by
product once. A single window (partitioned by product, ordered by period) gives each
row the product's date bounds, the previous and next known Sunday values and the next
Sunday row. From that, every row emits the grid weeks it "owns" (its own Sunday up to
the next Sunday row; the first row also owns the leading weeks) with their filled
values, through one ``explode``. There is no grid table and no join back to the
observations, and all later per-product steps (tails for the forecast, anchors) reuse
the same partitioning, so the rows are shuffled exactly once.

The forecast needs only the last ``window`` grid values of a product, so it runs on a
bounded array per product with Spark's higher-order ``aggregate``: each step is the mean
of the last ``window`` values including earlier forecasts. A null anywhere in a window
makes that step null, and later windows that include it null too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import (
    first_sunday_on_or_after,
    last_sunday_on_or_before,
    sundays_between,
    weekly_dates,
    weeks_between,
)

DUPLICATE_WEEK_MESSAGE = (
    "the newest sales version has two rows for one product and period; "
    "fix the export before running the report"
)


def _clip(start: Column, end: Column, lo: Column | None, hi: Column | None) -> Column:
    a = start if lo is None else F.greatest(start, lo)
    b = end if hi is None else F.least(end, hi)
    return weekly_dates(a, b)


def _series_rows(
    latest: DataFrame,
    *,
    weeks: Sequence[dt.date] | None,
    window: int,
    markers: bool,
) -> DataFrame:
    """Grid rows of every product, plus (with ``markers``) one row per product whose
    ``period`` is null, so products without any grid week still reach per-product
    aggregates. Every row carries ``weeks_available``, the product's raw rows with a
    non-null period."""
    rows = latest.where(F.col("product_id").isNotNull()).select(
        "product_id",
        "period",
        "sales",
        (F.dayofweek("period") == 1).alias("is_sunday"),
    )
    rows = rows.select(
        "*",
        F.when(
            F.col("is_sunday") & F.col("sales").isNotNull(),
            F.struct(F.col("period").alias("p"), F.col("sales").alias("v")),
        ).alias("known"),
        F.when(F.col("is_sunday"), F.col("period")).alias("sunday_period"),
    )
    # Rows with a null period sort first; they count for nothing but the marker.
    w = Window.partitionBy("product_id").orderBy("period")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = rows.select(
        "product_id",
        "period",
        "sales",
        F.coalesce(F.col("is_sunday"), F.lit(False)).alias("is_sunday"),
        "known",
        F.min("period").over(whole).alias("first_period"),
        F.max("period").over(whole).alias("last_period"),
        F.count("period").over(whole).alias("weeks_available"),
        F.lag("period").over(w).alias("prev_period"),
        F.row_number().over(w).alias("rn"),
        F.expr("lag(known, 1) IGNORE NULLS").over(w).alias("prev_known"),
        F.expr("lead(known, 1) IGNORE NULLS").over(w).alias("next_known"),
        F.expr("lead(sunday_period, 1) IGNORE NULLS").over(w).alias("next_sunday"),
    )
    grid_start = first_sunday_on_or_after(F.col("first_period"))
    grid_end = last_sunday_on_or_before(F.col("last_period"))
    own_end = F.coalesce(F.date_sub(F.col("next_sunday"), 7), grid_end)
    lead_end = F.date_sub(
        F.coalesce(
            F.when(F.col("is_sunday"), F.col("period")),
            F.col("next_sunday"),
            F.date_add(grid_end, 7),
        ),
        7,
    )
    empty = F.array().cast("array<date>")
    first_row = F.col("rn") == 1

    def owned(lo: Column | None, hi: Column | None) -> Column:
        leading = F.when(first_row, _clip(grid_start, lead_end, lo, hi)).otherwise(empty)
        own = F.when(F.col("is_sunday"), _clip(F.col("period"), own_end, lo, hi)).otherwise(empty)
        return F.concat(leading, own)

    def tagged(dates: Column, in_weeks: bool, in_tail: bool) -> Column:
        return F.transform(
            dates,
            lambda d: F.struct(
                d.alias("week"), F.lit(in_weeks).alias("in_weeks"), F.lit(in_tail).alias("in_tail")
            ),
        )

    if weeks is None:
        emitted = tagged(owned(None, None), True, True)
    else:
        # Grid weeks are Sundays: from the first one requested or after, to the last before.
        first, last = min(weeks), max(weeks)
        lo = F.lit(first + dt.timedelta(days=6 - first.weekday()))
        hi = F.lit(last - dt.timedelta(days=(last.weekday() + 1) % 7))
        tail_lo = F.date_sub(grid_end, 7 * (window - 1))
        tail = F.when(hi > grid_end, owned(tail_lo, grid_end)).otherwise(empty)
        emitted = F.concat(tagged(owned(lo, hi), True, False), tagged(tail, False, True))
    if markers:
        marker = F.when(first_row, F.array(F.lit(None).cast("date"))).otherwise(empty)
        emitted = F.concat(emitted, tagged(marker, False, False))

    # The duplicate check is part of the generator's input, which is evaluated for
    # every row, so no pruning of later columns can drop it.
    guarded = F.when(
        F.col("prev_period") == F.col("period"), F.raise_error(F.lit(DUPLICATE_WEEK_MESSAGE))
    ).otherwise(emitted)
    exploded = staged.select(
        "product_id",
        "period",
        "sales",
        "is_sunday",
        "known",
        "prev_known",
        "next_known",
        "weeks_available",
        grid_start.alias("grid_start"),
        grid_end.alias("grid_end"),
        F.explode(guarded).alias("e"),
    )

    x = F.col("e.week")
    own_week = F.col("is_sunday") & (x == F.col("period"))
    row_known = F.col("known").isNotNull()
    y0 = F.when(row_known, F.col("known")).otherwise(F.col("prev_known"))
    y1 = F.when(row_known & own_week, F.col("known")).otherwise(F.col("next_known"))
    observed = F.when(own_week, F.col("sales"))
    interpolated = (
        F.when(y0.isNull(), F.lit(None).cast("double"))
        .when(y1.isNull(), y0["v"])
        .otherwise(
            y0["v"]
            + (y1["v"] - y0["v"])
            * weeks_between(x, y0["p"]).cast("double")
            / weeks_between(y1["p"], y0["p"]).cast("double")
        )
    )
    filled = F.when(observed.isNotNull(), observed).otherwise(interpolated)
    return exploded.select(
        "product_id",
        x.alias("period"),
        F.when(x.isNotNull(), observed).alias("observed"),
        F.coalesce(own_week, F.lit(False)).alias("had_row"),
        F.when(x.isNotNull(), filled).alias("sales"),
        "grid_start",
        "grid_end",
        "weeks_available",
        F.col("e.in_weeks").alias("in_weeks"),
        F.col("e.in_tail").alias("in_tail"),
    )


def weekly_series(
    latest: DataFrame,
    *,
    weeks: Sequence[dt.date] | None = None,
    window: int = 26,
) -> DataFrame:
    """Each product's weekly series on every Sunday of its own date range.

    Input: typed rows of the newest version (``product_id``, ``period``, ``sales``).
    Output, one row per grid week: ``product_id``, ``period``, ``observed`` (the
    Sunday row's value or null), ``had_row`` (a row existed that Sunday), ``sales``
    (the value after linear interpolation: interior gaps between the nearest known
    weeks, leading gaps null, trailing gaps carry the last value), ``grid_start`` and
    ``grid_end`` (the product's first and last grid Sunday), ``weeks_available`` and
    ``in_weeks`` / ``in_tail`` tags.

    Rows on other weekdays only set the range. Null products and periods take no part.
    Two rows for one product and period make the query fail.

    With ``weeks`` given, only what those weeks need is emitted: the grid weeks from
    the first to the last requested week (``in_weeks``), plus the last ``window`` grid
    weeks of products whose history ends before the last requested week (``in_tail``),
    which the forecast needs. Without ``weeks`` the whole grid is emitted, every row
    tagged both ways.
    """
    return _series_rows(latest, weeks=weeks, window=window, markers=False)


def weekly_grid(series: DataFrame) -> DataFrame:
    """Grid weeks with the observed value (null for missing weeks and null values)."""
    return series.select("product_id", "period", F.col("observed").alias("sales"))


def interpolate_gaps(series: DataFrame) -> DataFrame:
    """Grid weeks with their filled values."""
    return series.select("product_id", "period", "sales")


def missing_weeks(series: DataFrame) -> DataFrame:
    """Grid weeks that had to be filled: absent weeks and weeks with a null value."""
    return series.where(F.col("observed").isNull()).select(
        "product_id", "period", "had_row", F.col("sales").alias("filled_sales")
    )


def horizon(grid_end: Column, run_date: dt.date, min_horizon: int = 12) -> Column:
    """Forecast length: the Sundays from the last grid week to the run date
    (the last grid week counts), at least ``min_horizon``."""
    return F.greatest(F.lit(min_horizon), sundays_between(grid_end, F.lit(run_date))).cast("int")


def forecast_tails(series: DataFrame, window: int = 26) -> DataFrame:
    """Per product: its last grid Sunday and its last ``window`` filled values in order."""
    tail = series.where(
        F.col("in_tail") & (F.col("period") >= F.date_sub(F.col("grid_end"), 7 * (window - 1)))
    )
    return tail.groupBy("product_id").agg(
        F.max("grid_end").alias("grid_end"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("period", "sales"))), lambda s: s["sales"]
        ).alias("tail"),
    )


def recursive_mean(values: Column, steps: Column, window: int = 26) -> Column:
    """Forecast ``steps`` values: each is the mean of the last ``window`` entries of the
    history followed by the forecasts so far (all entries while there are fewer)."""

    def step(acc: Column, _i: Column) -> Column:
        recent = F.slice(acc, F.greatest(F.size(acc) - (window - 1), F.lit(1)), window)
        total = F.aggregate(recent, F.lit(0.0).cast("double"), lambda s, v: s + v)
        return F.concat(acc, F.array(total / F.size(recent)))

    full = F.aggregate(F.sequence(F.lit(1), steps), values, step)
    return F.when((steps >= 1) & (F.size(values) > 0), F.slice(full, F.size(values) + 1, steps))


def forecast_horizons(series: DataFrame, run_date: dt.date, min_horizon: int = 12) -> DataFrame:
    """One row per product with grid weeks: its last grid Sunday and forecast length."""
    ends = series.groupBy("product_id").agg(F.max("grid_end").alias("last_period"))
    return ends.select(
        "product_id", "last_period", horizon(F.col("last_period"), run_date, min_horizon).alias("horizon")
    )


def forecast_steps(
    tails: DataFrame, run_date: dt.date, *, window: int = 26, min_horizon: int = 12
) -> DataFrame:
    """Forecast rows for every product: one per step, with how many weeks ahead it lies,
    dated on the following Sundays."""
    h = horizon(F.col("grid_end"), run_date, min_horizon)
    steps = tails.select(
        "product_id", "grid_end", F.posexplode(recursive_mean(F.col("tail"), h, window)).alias("i", "f")
    )
    ahead = F.col("i") + 1
    return steps.select(
        "product_id", ahead.alias("weeks_ahead"), F.date_add(F.col("grid_end"), ahead * 7).alias("period"), "f"
    )


def moving_average_forecast(
    tails: DataFrame, run_date: dt.date, *, window: int = 26, min_horizon: int = 12
) -> DataFrame:
    """Forecast rows for every product, in the columns of the extended series."""
    steps = forecast_steps(tails, run_date, window=window, min_horizon=min_horizon)
    return steps.select("product_id", "period", F.col("f").alias("sales"), F.col("f").alias("moving_average"))


def extended_series(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """Filled history (``moving_average`` null) followed by the forecast, ordered."""
    history = interpolate_gaps(series).withColumn("moving_average", F.lit(None).cast("double"))
    return history.unionByName(forecast).orderBy("product_id", "period")


def product_weeks(
    latest: DataFrame,
    weeks: Sequence[dt.date],
    run_date: dt.date,
    *,
    window: int = 26,
    min_horizon: int = 12,
    min_history_weeks: int = 26,
) -> DataFrame:
    """One row per product of the newest version and requested week.

    Columns: ``product_id``, ``period`` (the week), ``anchor`` (the product's sales
    value that week, or null), ``anchor_source`` ('observed' when the grid has a value
    that week, 'interpolated' for a filled gap or carried-forward last value,
    'forecast' after the grid and within the horizon, else null), ``weeks_available``
    and ``flag`` (1 below ``min_history_weeks`` raw weeks, else 0).

    Everything comes from one shuffle of the newest version by product: the window
    pass, then one aggregate per product holding the values at the requested weeks
    and the forecast tail. The result stays hash-partitioned by product.
    """
    weeks = sorted(set(weeks))
    target = F.array(*[F.lit(w) for w in weeks])
    rows = _series_rows(latest, weeks=weeks, window=window, markers=True)
    in_tail = F.col("in_tail") & (
        F.col("period") >= F.date_sub(F.col("grid_end"), 7 * (window - 1))
    )
    at_week = F.col("in_weeks") & F.array_contains(target, F.col("period"))
    per_product = rows.groupBy("product_id").agg(
        F.max("weeks_available").alias("weeks_available"),
        F.max("grid_end").alias("grid_end"),
        F.map_from_entries(
            F.collect_list(
                F.when(at_week, F.struct("period", F.struct("sales", "observed")))
            )
        ).alias("at_weeks"),
        F.transform(
            F.array_sort(F.collect_list(F.when(in_tail, F.struct("period", "sales")))),
            lambda s: s["sales"],
        ).alias("tail"),
    )
    h = horizon(F.col("grid_end"), run_date, min_horizon)
    # Forecast weeks are whole weeks after the last grid week; products without any
    # grid week (weekday rows only) have no history to forecast.
    ahead = F.when(
        F.size("tail") > 0,
        F.filter(
            target,
            lambda t: (t > F.col("grid_end"))
            & (F.datediff(t, F.col("grid_end")) % 7 == 0)
            & (weeks_between(t, F.col("grid_end")) <= h),
        ),
    ).otherwise(F.array().cast("array<date>"))
    k_max = weeks_between(F.element_at(ahead, -1), F.col("grid_end"))
    with_forecast = per_product.select(
        "product_id",
        "weeks_available",
        "grid_end",
        "at_weeks",
        ahead.alias("ahead"),
        F.when(F.size(ahead) > 0, recursive_mean(F.col("tail"), k_max, window)).alias("f"),
    )
    per_week = with_forecast.select("*", F.explode(target).alias("period"))
    inner = F.try_element_at(F.col("at_weeks"), F.col("period"))
    ahead_value = F.when(
        F.array_contains(F.col("ahead"), F.col("period")),
        F.try_element_at(F.col("f"), weeks_between(F.col("period"), F.col("grid_end"))),
    )
    source = (
        F.when(inner["sales"].isNotNull() & inner["observed"].isNotNull(), F.lit("observed"))
        .when(inner["sales"].isNotNull(), F.lit("interpolated"))
        .when(ahead_value.isNotNull(), F.lit("forecast"))
    )
    result = per_week.select(
        "product_id",
        "period",
        F.coalesce(inner["sales"], ahead_value).alias("anchor"),
        source.alias("anchor_source"),
        "weeks_available",
        F.when(F.col("weeks_available") < min_history_weeks, 1).otherwise(0).cast("int").alias("flag"),
    )
    return result
