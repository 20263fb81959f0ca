"""The weekly report with every quirk of the original job kept, for comparisons.

Differences from :func:`shelfwise.plans.weekly.lost_sales_report`, all on purpose:

- dates: the run date and the forecast horizon come from the clock (``today``);
- keys: a null buy-box product becomes the text 'nan', as a text cast in pandas wrote
  it, and matches a product of that name;
- gap filling runs once down all products stacked in key order, so gaps at a
  product's edges borrow from neighbouring products (``operators.stacked``), and the
  forecast starts from those values.

Sales dates count only if they are exactly yyyy-MM-dd. The original job stopped at any
other text; here such rows give no values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import buybox, report, series, snapshots, stacked
from shelfwise.sources import storage

TEXT_NULL_KEY = "nan"


def reference_faithful_report(
    raw_sales: DataFrame,
    bb: DataFrame,
    week: dt.date,
    marketplace: str,
    reporting_range: str = "Weekly",
    *,
    today: dt.date | None = None,
    window: int = 26,
    min_horizon: int = 12,
    min_history_weeks: int = 26,
) -> DataFrame:
    today = today or dt.date.today()
    latest = snapshots.latest_snapshot(raw_sales)
    grid = series.weekly_series(latest, window=window)
    filled = stacked.stacked_fill(grid)
    stacked_grid = grid.select("product_id", "period", "grid_end", "in_tail").join(
        filled, ["product_id", "period"]
    )
    forecast = series.moving_average_forecast(
        series.forecast_tails(stacked_grid, window), today, window=window, min_horizon=min_horizon
    )
    at_week = F.col("period") == F.lit(week)
    anchors = (
        filled.where(at_week & F.col("sales").isNotNull())
        .select("product_id", F.col("sales").alias("anchor"), F.lit("grid").alias("anchor_source"))
        .unionByName(
            forecast.where(at_week & F.col("sales").isNotNull()).select(
                "product_id", F.col("sales").alias("anchor"), F.lit("forecast").alias("anchor_source")
            )
        )
    )
    coverage = snapshots.history_coverage(latest, min_history_weeks)
    per_product = coverage.join(anchors, "product_id", "left").select(
        "product_id", F.lit(week).alias("period"), "anchor", "anchor_source", "flag"
    )
    storage.shared_dir(raw_sales.sparkSession)
    per_product = per_product.checkpoint(eager=True)
    rows = buybox.week_rows(bb, [week], marketplace, reporting_range).withColumn(
        "product_id", F.coalesce(F.col("product_id"), F.lit(TEXT_NULL_KEY))
    )
    return report.assemble(rows, per_product, today, single_week=True)
