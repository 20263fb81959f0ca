"""Job entry points: each takes a session and the folder holding the exports.

The folder holds ``sales_snapshots``, ``buy_box_observations``, ``report_store`` and
``report_requests`` as Parquet. Each job returns a lazy DataFrame, except that jobs
which write tables (the stored report, quarantine lists, streams) run their writes
first, inside a fresh folder under the session's ``spark.checkpoint.dir``, and return
what they wrote, read back.

``CURRENT`` is the reporting run these entry points answer for: the week ending
2026-12-27, run on 2027-01-06, for the Northmart weekly range. Pass other parameters
to the plan functions in :mod:`shelfwise.plans.weekly` to report another week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import sundays_between
from shelfwise.operators import buybox, report, series, snapshots, stacked, store
from shelfwise.operators.requests import validate_requests
from shelfwise.params import ReportParams
from shelfwise.plans import faithful, runs, weekly
from shelfwise.sources import readers, report_table, schemas, storage
from shelfwise.streaming import ingest

CURRENT = ReportParams(
    week=dt.date(2026, 12, 27),
    run_date=dt.date(2027, 1, 6),
    marketplace="Northmart",
    reporting_range="Weekly",
)
# Backfill range of the multi-week report: every Sunday from the first to the last.
MULTI_WEEK_FIRST = dt.date(2026, 10, 4)
MULTI_WEEK_LAST = dt.date(2027, 1, 3)
# The older export the forecast back-test starts from, and the day it was run.
BACKTEST_VERSION = dt.date(2026, 12, 20)
BACKTEST_RUN_DATE = dt.date(2026, 12, 23)


# ---------------------------------------------------------------- inputs


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_sales_export(spark, data_dir)


def _bb(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_buy_box(spark, data_dir)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_snapshot(_sales(spark, data_dir))


def _full_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.weekly_series(_latest(spark, data_dir), window=CURRENT.window)


def _week_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the newest version with a sales value at the report week."""
    per_product = weekly.product_weeks(_sales(spark, data_dir), [CURRENT.week], CURRENT)
    return per_product.where(F.col("anchor").isNotNull())


def _coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.history_coverage(_latest(spark, data_dir), CURRENT.min_history_weeks)


def _bb_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return buybox.week_rows(
        _bb(spark, data_dir), [CURRENT.week], CURRENT.marketplace, CURRENT.reporting_range
    )


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_report_export(spark, data_dir)


def _copy_store(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fresh report table holding the stored report export; returns its path."""
    path = storage.new_folder(spark, name) + "/report_store"
    report_table.import_report_export(spark, _store(spark, data_dir), path)
    return path


# ---------------------------------------------------------------- sales exports


def normalize_sales_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales rows; malformed rows are written to a quarantine table first."""
    raw = _sales(spark, data_dir)
    quarantine = storage.new_folder(spark, "sales-quarantine")
    snapshots.quarantined_sales(raw).write.parquet(quarantine)
    return snapshots.typed_sales(raw)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales rows whose date text cannot be read, with the reason."""
    return snapshots.quarantined_sales(_sales(spark, data_dir))


def newest_snapshot_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest export version, which every later step uses."""
    return snapshots.newest_version(_sales(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the newest export version only."""
    return _latest(spark, data_dir)


def product_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last period of each product in the newest version, and the Sundays between."""
    bounds = snapshots.product_bounds(_latest(spark, data_dir))
    return bounds.withColumn(
        "grid_weeks", sundays_between(F.col("first_period"), F.col("last_period")).cast("int")
    )


def weekly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's series on every Sunday of its own range; missing weeks are null."""
    return series.weekly_grid(_full_series(spark, data_dir))


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's weekly series with gaps filled linearly between known weeks."""
    return series.interpolate_gaps(_full_series(spark, data_dir))


def interpolate_gaps_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap filling over all products stacked in key order, as the original job did it."""
    return stacked.stacked_fill(_full_series(spark, data_dir))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid weeks that had to be filled, whether a row existed, and the filled value."""
    return series.missing_weeks(_full_series(spark, data_dir))


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many weeks each product's forecast runs (at least 12, up to the run date)."""
    return series.forecast_horizons(
        _full_series(spark, data_dir), CURRENT.run_date, CURRENT.min_horizon
    )


def _forecast(grid: DataFrame, run_date: dt.date) -> DataFrame:
    return series.moving_average_forecast(
        series.forecast_tails(grid, CURRENT.window),
        run_date,
        window=CURRENT.window,
        min_horizon=CURRENT.min_horizon,
    )


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive 26-week moving-average forecast of every product."""
    return _forecast(_full_series(spark, data_dir), CURRENT.run_date)


def extended_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled history followed by the forecast, ordered by product and week."""
    grid = storage.staged(_full_series(spark, data_dir), "weekly-series")
    return series.extended_series(grid, _forecast(grid, CURRENT.run_date))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weeks per product in the newest version and the short-history flag."""
    return _coverage(spark, data_dir)


def sales_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's sales value at the report week (observed, filled or forecast)."""
    return _week_anchors(spark, data_dir).select("product_id", "period", "anchor")


def weekly_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: products with a value, and observed, filled and forecast totals."""
    grid = storage.staged(_full_series(spark, data_dir), "weekly-series")
    history = grid.select(
        "period",
        F.col("sales").alias("value"),
        F.col("observed").alias("observed_part"),
        F.when(F.col("observed").isNull(), F.col("sales")).alias("filled_part"),
        F.lit(None).cast("double").alias("forecast_part"),
    )
    ahead = _forecast(grid, CURRENT.run_date).select(
        "period",
        F.col("sales").alias("value"),
        F.lit(None).cast("double").alias("observed_part"),
        F.lit(None).cast("double").alias("filled_part"),
        F.col("sales").alias("forecast_part"),
    )
    zero = F.lit(0.0)
    return (
        history.unionByName(ahead)
        .groupBy("period")
        .agg(
            F.count("value").alias("products"),
            F.coalesce(F.sum("observed_part"), zero).alias("observed_total"),
            F.coalesce(F.sum("filled_part"), zero).alias("filled_total"),
            F.coalesce(F.sum("forecast_part"), zero).alias("forecast_total"),
        )
    )


def non_sunday_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-version rows on other weekdays, and whether they set a grid bound."""
    return snapshots.non_sunday_rows(_latest(spark, data_dir))


def duplicate_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product weeks reported more than once within one export version."""
    return snapshots.duplicate_periods(snapshots.typed_sales(_sales(spark, data_dir)))


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product weeks the newest version restated, added or removed against the previous."""
    return snapshots.snapshot_revisions(_sales(spark, data_dir))


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per export version: size, products, date range, nulls, quarantined rows."""
    raw = _sales(spark, data_dir)
    return snapshots.snapshot_summary(snapshots.typed_sales(raw), snapshots.quarantined_sales(raw))


def products_dropped_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products seen in an older version but absent from the newest."""
    return snapshots.products_dropped_from_latest(snapshots.typed_sales(_sales(spark, data_dir)))


def sales_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All export versions as one change history, written as a table; any version can be
    restored from it, to reproduce an earlier report."""
    return storage.staged(snapshots.version_history(snapshots.typed_sales(_sales(spark, data_dir))), "sales-history")


def _backtest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts made from an older export next to the values the newest one reported.

    The older export is read alone: exact repeated rows count once, and products with
    two different values for one week are left out (the series would stop on them).
    """
    # The version is chosen by its text, which the scan can filter on.
    raw = _sales(spark, data_dir).where(F.col("snapshot_week") == BACKTEST_VERSION.isoformat())
    version = snapshots.typed_sales(raw).distinct()
    keyed = version.where(F.col("product_id").isNotNull() & F.col("period").isNotNull())
    conflicting = (
        keyed.groupBy("product_id", "period")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("product_id")
        .distinct()
    )
    clean = version.join(conflicting, "product_id", "left_anti")
    tails = series.forecast_tails(series.weekly_series(clean, window=CURRENT.window), CURRENT.window)
    predicted = series.forecast_steps(
        tails, BACKTEST_RUN_DATE, window=CURRENT.window, min_horizon=CURRENT.min_horizon
    )
    actual = series.weekly_grid(_full_series(spark, data_dir)).where(F.col("sales").isNotNull())
    return predicted.where(F.col("f").isNotNull()).join(
        actual.select("product_id", "period", F.col("sales").alias("a")), ["product_id", "period"]
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the forecast from an older export matched what the newest one reported."""
    return _backtest_pairs(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("weeks_compared"),
        F.avg(F.abs(F.col("f") - F.col("a"))).alias("mae"),
        F.avg(F.col("f") - F.col("a")).alias("bias"),
    )


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test error by weeks ahead of the older export's last grid week."""
    return (
        _backtest_pairs(spark, data_dir)
        .groupBy("weeks_ahead")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.countDistinct("product_id").alias("products"),
            F.avg(F.abs(F.col("f") - F.col("a"))).alias("mae"),
            F.avg(F.col("f") - F.col("a")).alias("bias"),
        )
    )


# ---------------------------------------------------------------- buy box


def buy_box_market_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-box shares of one marketplace and range over all weeks."""
    return buybox.market_scan(_bb(spark, data_dir), CURRENT.marketplace, CURRENT.reporting_range)


def buy_box_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-box rows that enter the week's report."""
    return _bb_week(spark, data_dir)


def buy_box_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers and summed shares per product, week, marketplace and range."""
    return buybox.share_totals(_bb(spark, data_dir))


def buy_box_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a product's buy box passed to another leading seller, and from whom."""
    return buybox.takeovers(_bb(spark, data_dir))


def share_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-box groups whose shares miss 100 by more than 5 points or hold a null share."""
    return buybox.share_outliers(_bb(spark, data_dir), tolerance=5.0)


def seller_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller names that differ only in case or edge white space."""
    return buybox.seller_name_variants(_bb(spark, data_dir))


def buy_box_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-box rows delivered more than once, with their copies."""
    return buybox.repeated_rows(_bb(spark, data_dir))


def approx_seller_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products per seller and week (within a few percent)."""
    return buybox.seller_product_reach(_bb(spark, data_dir))


# ---------------------------------------------------------------- the report, step by step


def anchor_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week's buy-box rows with their product's anchor, before imputation."""
    return report.anchor_join(_bb_week(spark, data_dir), _week_anchors(spark, data_dir), single_week=True)


def period_mean_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week's mean anchor over the joined rows, used for imputation."""
    return report.period_mean_anchor(anchor_join(spark, data_dir))


def impute_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with missing anchors filled by the weekly mean."""
    joined = anchor_join(spark, data_dir)
    return report.impute_anchors(joined, report.period_mean_anchor(joined))


def lost_sales_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined, imputed rows with the amount attributed to each seller."""
    return report.lost_sales_amounts(impute_anchors(spark, data_dir)).drop("imputed")


def coverage_flag_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts with the short-history flag attached."""
    return report.coverage_flag_join(lost_sales_amounts(spark, data_dir), _coverage(spark, data_dir))


def report_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined rows shaped into the fixed eight-column report."""
    return report.report_format(coverage_flag_join(spark, data_dir), CURRENT.run_date)


def lost_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week's report: buy-box rows with anchor, amount and flag."""
    return weekly.lost_sales_report(_sales(spark, data_dir), _bb(spark, data_dir), CURRENT)


def report_with_anchor_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week's report, each row labelled with where its anchor came from."""
    return weekly.lost_sales_report(
        _sales(spark, data_dir), _bb(spark, data_dir), CURRENT, with_source=True
    )


def anchor_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week's report summarised by anchor source and flag."""
    return weekly.anchor_source_breakdown(report_with_anchor_source(spark, data_dir))


def multi_week_weeks() -> list[dt.date]:
    """The Sundays of the multi-week report."""
    n = (MULTI_WEEK_LAST - MULTI_WEEK_FIRST).days // 7
    return [MULTI_WEEK_FIRST + dt.timedelta(days=7 * i) for i in range(n + 1)]


def multi_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows for a range of weeks at once, with one run date."""
    return weekly.report_for_weeks(
        _sales(spark, data_dir), _bb(spark, data_dir), multi_week_weeks(), CURRENT
    )


def reference_faithful_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with the original job's quirks: clock dates, text keys and stacked gap
    filling (for comparing against old results)."""
    return faithful.reference_faithful_report(
        _sales(spark, data_dir),
        _bb(spark, data_dir),
        CURRENT.week,
        CURRENT.marketplace,
        CURRENT.reporting_range,
    )


def all_markets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week's report for every marketplace and range, each imputed on its own."""
    return weekly.all_markets_report(_sales(spark, data_dir), _bb(spark, data_dir), CURRENT)


def unmatched_buy_box_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-box products of the week without a sales anchor, with the first reason."""
    latest = _latest(spark, data_dir)
    week = F.lit(CURRENT.week)
    wanted = _bb_week(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("observations")
    )
    anchored = _week_anchors(spark, data_dir).select(F.col("product_id").alias("_anchored"))
    missing = wanted.join(anchored, wanted["product_id"] == anchored["_anchored"], "left_anti")
    products = latest.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    bounds = snapshots.product_bounds(latest).select(
        "product_id",
        F.next_day(F.date_sub("first_period", 1), "Sun").alias("grid_start"),
        F.date_sub(F.next_day("last_period", "Sun"), 7).alias("grid_end"),
        F.lit(True).alias("_has_rows"),
    )
    known = products.select("product_id", F.lit(True).alias("_in_latest"))
    trimmed = products.select(F.col("product_id").alias("_trimmed"), F.lit(True).alias("_trim_match"))
    joined = (
        missing.join(known, "product_id", "left")
        .join(bounds, "product_id", "left")
        .join(trimmed, F.regexp_replace("product_id", r"(?U)^\s+|\s+$", "") == F.col("_trimmed"), "left")
    )
    h = series.horizon(F.col("grid_end"), CURRENT.run_date, CURRENT.min_horizon)
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("null_key"))
        .when(F.col("_in_latest").isNull(), F.lit("no_sales_rows"))
        .when(F.col("_has_rows").isNull() | (F.col("grid_start") > F.col("grid_end")), F.lit("no_sunday"))
        .when(F.col("grid_start") > week, F.lit("starts_after_week"))
        .when(week > F.date_add(F.col("grid_end"), h * 7), F.lit("beyond_horizon"))
        .otherwise(F.lit("null_value"))
    )
    return joined.select(
        "product_id",
        "observations",
        reason.alias("reason"),
        F.coalesce(F.col("_trim_match"), F.lit(False)).alias("matches_after_trim"),
    )


# ---------------------------------------------------------------- the stored report


def seller_weekly_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lost sales per seller and week, with products covered."""
    return store.seller_weekly_lost_sales(_store(spark, data_dir))


def top_sellers_by_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sellers with the most stored lost sales in each week."""
    return store.top_sellers(store.seller_weekly_lost_sales(_store(spark, data_dir)), 10)


def product_lost_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored shares and lost sales per product and week."""
    return store.product_lost_sales_totals(_store(spark, data_dir))


def lost_sales_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's weekly stored total next to the week before."""
    return store.week_over_week(store.seller_weekly_lost_sales(_store(spark, data_dir)))


def mart_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored week: rows, products, runs and the last run date."""
    return store.run_summary(_store(spark, data_dir))


def mart_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report rows present more than once."""
    return store.repeated_rows(_store(spark, data_dir))


def approx_lost_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lost sales per stored week."""
    return store.lost_sales_quantiles(_store(spark, data_dir))


def stored_vs_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored week: rows and lost sales as stored next to what a backfill on the
    newest inputs would leave, to review it before running it."""
    stored = _store(spark, data_dir)
    weeks = sorted(
        {r.week for r in stored.select(F.to_date("period", "yyyy-MM-dd").alias("week")).distinct().collect()}
        - {None}
    )
    batch = storage.staged(weekly.report_for_weeks(_sales(spark, data_dir), _bb(spark, data_dir), weeks, CURRENT), "recomputed")
    # Stored products that the batch lacks survive a backfill.
    kept = report_table.surviving_rows(stored, batch, per_week=True)
    recomputed = kept.select("period", "lost_sales").unionByName(batch.select("period", "lost_sales"))

    def totals(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("period").agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"), F.sum("lost_sales").alias(f"{tag}_lost_sales")
        )

    both = totals(stored, "stored").join(totals(recomputed, "recomputed"), "period", "full_outer")
    return both.select(
        "period",
        F.coalesce(F.col("stored_rows"), F.lit(0)).alias("stored_rows"),
        F.coalesce(F.col("recomputed_rows"), F.lit(0)).alias("recomputed_rows"),
        "stored_lost_sales",
        "recomputed_lost_sales",
        (F.col("recomputed_lost_sales") - F.col("stored_lost_sales")).alias("change"),
    )


def mart_null_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite, in place, the stored weeks holding keys saved as 'nan' or 'None'."""
    path = _copy_store(spark, data_dir, "null-key-migration")
    stored = report_table.read_report_table(spark, path)
    affected = stored.where(F.col("product_id").isin(*store.TEXT_NULL_KEYS))
    report_table.rewrite_weeks(spark, path, affected, store.null_key_fix)
    return report_table.read_report_table(spark, path)


# ---------------------------------------------------------------- merging into the store


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_sales_report(spark, data_dir)


def batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weeks x distinct products of the week's batch (what a merge deletes)."""
    batch = _batch(spark, data_dir)
    # The batch's weeks are its report weeks, a handful of dates.
    weeks = sorted({r[0] for r in batch.select("period").distinct().collect()})
    products = batch.select("product_id").distinct()
    return products.select(
        F.explode(F.array(*[F.lit(w) for w in weeks]).cast("array<string>")).alias("period"),
        "product_id",
    )


def mart_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows a merge of the week's report keeps."""
    return report_table.surviving_rows(_store(spark, data_dir), _batch(spark, data_dir))


def _per_product(rows: DataFrame, tag: str) -> DataFrame:
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias(f"{tag}_rows"), F.sum("lost_sales").alias(f"{tag}_lost_sales")
    )


def mart_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product of the week: stored and batch rows and totals, and what a merge does."""
    stored = _store(spark, data_dir).where(F.col("period") == CURRENT.week.isoformat())
    s, b = _per_product(stored, "stored"), _per_product(_batch(spark, data_dir), "batch")
    both = s.join(b, s["product_id"].eqNullSafe(b["product_id"]), "full_outer").select(
        F.coalesce(s["product_id"], b["product_id"]).alias("product_id"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).alias("stored_rows"),
        F.coalesce(F.col("batch_rows"), F.lit(0)).alias("batch_rows"),
        "stored_lost_sales",
        "batch_lost_sales",
        F.when(F.col("stored_rows").isNull(), F.lit("added"))
        .when(F.col("batch_rows").isNull(), F.lit("kept"))
        .otherwise(F.lit("replaced"))
        .alias("status"),
    )
    return both


def mart_keyed_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after merging the week's report into it."""
    path = _copy_store(spark, data_dir, "keyed-replace")
    report_table.replace_report_keys(spark, _batch(spark, data_dir), path)
    return report_table.read_report_table(spark, path)


def mart_create_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after appending the week's report under the fixed schema."""
    path = _copy_store(spark, data_dir, "create-append")
    report_table.append_report(spark, _batch(spark, data_dir), path)
    return report_table.read_report_table(spark, path)


def weekly_lost_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly job end to end: quarantine, report, merge; the stored table after it."""
    path = _copy_store(spark, data_dir, "weekly-run")
    quarantine = path.rsplit("/", 1)[0] + "/sales_quarantine"
    weekly.weekly_run(
        spark, _sales(spark, data_dir), _bb(spark, data_dir), path, CURRENT, quarantine_path=quarantine
    )
    return report_table.read_report_table(spark, path)


def all_markets_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly job for all markets; the stored report of several markets after it. Rows
    stored so far were all of the main market."""
    path = storage.new_folder(spark, "all-markets-run") + "/report_store"
    weekly.import_single_market(spark, _store(spark, data_dir), path, CURRENT.marketplace, CURRENT.reporting_range)
    weekly.all_markets_run(spark, _sales(spark, data_dir), _bb(spark, data_dir), path, CURRENT)
    return report_table.read_report_table(spark, path, schemas.MARKET_REPORT)


def late_arrival_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after bringing it up to date with late buy-box rows."""
    path = _copy_store(spark, data_dir, "late-arrivals")
    runs.refresh_late_arrivals(spark, _sales(spark, data_dir), _bb(spark, data_dir), path, CURRENT)
    return report_table.read_report_table(spark, path)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each received request checked, with its tenant, week and status."""
    return validate_requests(readers.read_requests(spark, data_dir))



def mart_backfill_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every stored week from the newest inputs and replace it, resumably."""
    path = _copy_store(spark, data_dir, "backfill")
    runs.backfill_weeks(
        spark,
        _sales(spark, data_dir),
        _bb(spark, data_dir),
        path,
        runs.stored_weeks(spark, path),
        CURRENT,
        progress_path=path.rsplit("/", 1)[0] + "/progress",
    )
    return report_table.read_report_table(spark, path)


def request_driven_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job for every valid request in arrival order, resumably."""
    path = _copy_store(spark, data_dir, "request-runs")
    runs.run_requests(
        spark,
        _sales(spark, data_dir),
        _bb(spark, data_dir),
        path,
        readers.read_requests(spark, data_dir),
        CURRENT,
        progress_path=path.rsplit("/", 1)[0] + "/progress",
    )
    return report_table.read_report_table(spark, path)


# ---------------------------------------------------------------- streams


def stream_sales_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed sales exports into a typed table and a quarantine table."""
    base = storage.new_folder(spark, "sales-stream")
    ingest.ingest_sales(
        spark, data_dir, f"{base}/typed", f"{base}/quarantine", f"{base}/checkpoint"
    )
    return ingest.read_typed_sales(spark, f"{base}/typed")


def stream_buy_box_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed buy-box files, late rows included, into the store."""
    base = storage.new_folder(spark, "buy-box-stream")
    ingest.ingest_buy_box(spark, data_dir, f"{base}/table", f"{base}/checkpoint")
    return ingest.read_buy_box_table(spark, f"{base}/table")


def stream_buy_box_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running observation counts per week, marketplace and range, from the stream."""
    base = storage.new_folder(spark, "buy-box-counts")
    ingest.count_buy_box_weeks(spark, data_dir, f"{base}/partials", f"{base}/checkpoint")
    return ingest.week_counts(spark, f"{base}/partials")
