"""End-to-end plans: one or many weeks' reports, and the weekly job that stores them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import buybox, report, series, snapshots
from shelfwise.params import ReportParams
from shelfwise.sources import report_table, schemas, storage


def product_weeks(raw_sales: DataFrame, weeks: Sequence[dt.date], params: ReportParams) -> DataFrame:
    """Anchors, sources and flags of every product of the newest version, per week.

    The frame is written once to the shared folder: a report reads it twice, for its rows
    and for their mean, and Catalyst would otherwise build the series twice, since each
    reader prunes it differently. Joins shuffle both sides by product, so that adaptive
    execution can split a hot product. The write is also where a bad export (two rows for
    one product and week) stops the job, before anything else is written.
    """
    weeks = sorted(set(weeks))
    per_product = series.product_weeks(
        snapshots.latest_snapshot(raw_sales),
        weeks,
        params.run_date,
        window=params.window,
        min_horizon=params.min_horizon,
        min_history_weeks=params.min_history_weeks,
    )
    return storage.staged(per_product, "product-weeks")


def report_from_product_weeks(
    per_product: DataFrame,
    bb: DataFrame,
    weeks: Sequence[dt.date],
    params: ReportParams,
    *,
    with_source: bool = False,
) -> DataFrame:
    """Report rows for the given weeks from an already built per-product frame.

    ``per_product`` must cover at least these weeks; rows of other weeks are ignored.
    """
    weeks = sorted(set(weeks))
    if len(weeks) == 1:
        per_product = per_product.where(F.col("period") == F.lit(weeks[0]))
    else:
        per_product = per_product.where(F.col("period").isin(*weeks))
    rows = buybox.week_rows(bb, weeks, params.marketplace, params.reporting_range)
    return report.assemble(
        rows,
        per_product,
        params.run_date,
        single_week=len(weeks) == 1,
        with_source=with_source,
    )


def report_for_weeks(
    raw_sales: DataFrame,
    bb: DataFrame,
    weeks: Sequence[dt.date],
    params: ReportParams,
    *,
    with_source: bool = False,
) -> DataFrame:
    """Report rows for the given weeks of one market, all with ``params.run_date``.

    Every week uses the same newest sales version, series and forecasts; imputation
    means are per week. Only the grid weeks the requested weeks need are built.
    """
    weeks = sorted(set(weeks))
    per_product = product_weeks(raw_sales, weeks, params)
    return report_from_product_weeks(per_product, bb, weeks, params, with_source=with_source)


def lost_sales_report(
    raw_sales: DataFrame, bb: DataFrame, params: ReportParams, *, with_source: bool = False
) -> DataFrame:
    """One week's report: each selected buy-box row with the product's sales anchor,
    the amount attributed to the seller and the short-history flag."""
    return report_for_weeks(raw_sales, bb, [params.week], params, with_source=with_source)


def all_markets_report(raw_sales: DataFrame, bb: DataFrame, params: ReportParams) -> DataFrame:
    """One week's report for every marketplace and reporting range of that week.

    Anchors and flags are shared; the imputation mean is taken within each market.
    """
    per_product = product_weeks(raw_sales, [params.week], params)
    rows = buybox.all_markets_week_rows(bb, params.week)
    return report.assemble(
        rows,
        per_product,
        params.run_date,
        single_week=True,
        group_cols=("period", "marketplace", "reporting_range"),
    )


def anchor_source_breakdown(labelled: DataFrame) -> DataFrame:
    """Report rows per anchor source, with products, flags and the amount."""
    return labelled.groupBy("anchor_source").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("product_id").alias("products"),
        F.count_if(F.col("flag") == 0).alias("flag_0"),
        F.count_if(F.col("flag") == 1).alias("flag_1"),
        F.count_if(F.col("flag").isNull()).alias("flag_null"),
        F.coalesce(F.sum("lost_sales"), F.lit(0.0)).alias("lost_sales_total"),
    )


def weekly_run(
    spark: SparkSession,
    raw_sales: DataFrame,
    bb: DataFrame,
    table_path: str,
    params: ReportParams,
    *,
    quarantine_path: str | None = None,
) -> int:
    """The weekly job: build one week's report and merge it into the stored table.

    Malformed sales rows are written to ``quarantine_path`` (replacing the previous
    run's list). The batch is staged first, so a failing batch (for instance two rows
    for one product and week in the newest export) stops the job before the table is
    touched; survivors and new rows are then committed together. Re-running the same
    week with the same inputs leaves the same table. Returns the weeks rewritten.
    """
    if quarantine_path is not None:
        snapshots.quarantined_sales(raw_sales).write.mode("overwrite").parquet(quarantine_path)
    batch = lost_sales_report(raw_sales, bb, params)
    return report_table.replace_report_keys(spark, batch, table_path)


def import_single_market(
    spark: SparkSession, stored: DataFrame, table_path: str, marketplace: str, reporting_range: str
) -> None:
    """A new stored report for several markets at ``table_path``, with all rows of a report
    that so far covered this market alone."""
    rows = stored.withColumns({"marketplace": F.lit(marketplace), "reporting_range": F.lit(reporting_range)})
    report_table.import_report_export(spark, rows, table_path, schemas.MARKET_REPORT)


def all_markets_run(
    spark: SparkSession, raw_sales: DataFrame, bb: DataFrame, table_path: str, params: ReportParams
) -> int:
    """The weekly job for every marketplace and reporting range with buy-box rows that week.

    All are reported at once and merged in one commit into a stored report for several
    markets, in which no market's batch removes another's rows. Returns the weeks rewritten.
    """
    return report_table.replace_market_keys(spark, all_markets_report(raw_sales, bb, params), table_path)
