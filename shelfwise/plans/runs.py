"""Jobs that run many weeks: backfills and request-driven runs, both resumable.

The series of every pending week is built once, in one pass over the newest sales
version, and checkpointed. Weeks are then processed in steps: each step assembles
the report of a few weeks from that frame, merges it into the stored table
with a per-week keyed replace (exactly what running those weeks one by one leaves),
commits, and then records its units as completed. Started again with the same
progress folder, a job skips what is recorded and resumes with the rest; a step that
committed but was not recorded runs once more, which changes nothing, because each
step's merge is idempotent. The final table does not depend on the order of weeks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.requests import OK, validate_requests
from shelfwise.params import ReportParams
from shelfwise.plans.weekly import product_weeks, report_for_weeks, report_from_product_weeks
from shelfwise.sources import report_table, storage
from shelfwise.sources.progress import Progress


def _steps(items: Sequence, size: int) -> Iterator[Sequence]:
    for i in range(0, len(items), size):
        yield items[i : i + size]


def stored_weeks(spark: SparkSession, table_path: str) -> list[dt.date]:
    """Distinct report weeks in the stored table (one row per week, so small)."""
    rows = (
        report_table.read_report_table(spark, table_path)
        .select(F.to_date("period", "yyyy-MM-dd").alias("week"))
        .distinct()
        .collect()
    )
    return sorted(r.week for r in rows if r.week is not None)


def backfill_weeks(
    spark: SparkSession,
    raw_sales: DataFrame,
    bb: DataFrame,
    table_path: str,
    weeks: Sequence[dt.date],
    params: ReportParams,
    *,
    progress_path: str,
    weeks_per_step: int = 13,
    max_steps: int | None = None,
) -> list[dt.date]:
    """Recompute the given weeks from the newest inputs and replace them in the table.

    Returns the weeks completed by this call. ``max_steps`` bounds the work of one
    call; the remaining weeks are picked up by the next call with the same progress.
    """
    progress = Progress(spark, progress_path)
    done = progress.completed()
    pending = [w for w in sorted(set(weeks)) if w.isoformat() not in done]
    completed: list[dt.date] = []
    if not pending:
        return completed
    per_product = product_weeks(raw_sales, pending, params)
    for n, step in enumerate(_steps(pending, weeks_per_step)):
        if max_steps is not None and n >= max_steps:
            break
        batch = report_from_product_weeks(per_product, bb, step, params)
        report_table.replace_report_keys(spark, batch, table_path, per_week=True)
        progress.record([w.isoformat() for w in step])
        completed.extend(step)
    return completed


def request_queue(requests: DataFrame, done: DataFrame | None = None) -> list[tuple[int, dt.date]]:
    """Valid requests that aren't done yet, in arrival order as (request_id, week).

    ``done`` holds finished request ids as text in ``unit``. Only what is pending reaches
    the driver, which schedules it; refused requests never enter the queue.
    """
    ok = validate_requests(requests).where(F.col("status") == OK)
    if done is not None:
        ok = ok.join(done, F.col("request_id").cast("string") == done["unit"], "left_anti")
    rows = ok.orderBy("received_at", "request_id").select("request_id", "start_date").collect()
    return [(r.request_id, r.start_date) for r in rows]


def run_requests(
    spark: SparkSession,
    raw_sales: DataFrame,
    bb: DataFrame,
    table_path: str,
    requests: DataFrame,
    params: ReportParams,
    *,
    progress_path: str,
    requests_per_step: int = 32,
    max_steps: int | None = None,
) -> list[int]:
    """Run the weekly job for every valid request, in arrival order.

    Every run uses ``params`` except for its week. A step covers several requests:
    their distinct weeks are reported together and merged, then their request ids
    are recorded. Repeated requests for one week leave one copy of its report.
    Returns the request ids completed by this call.
    """
    progress = Progress(spark, progress_path)
    pending = request_queue(requests, progress.units())
    completed: list[int] = []
    if not pending:
        return completed
    per_product = product_weeks(raw_sales, sorted({week for _, week in pending}), params)
    for n, step in enumerate(_steps(pending, requests_per_step)):
        if max_steps is not None and n >= max_steps:
            break
        weeks = sorted({week for _, week in step})
        batch = report_from_product_weeks(per_product, bb, weeks, params)
        report_table.replace_report_keys(spark, batch, table_path, per_week=True)
        progress.record([str(rid) for rid, _ in step])
        completed.extend(rid for rid, _ in step)
    return completed


def stale_products(stored: DataFrame, bb: DataFrame, params: ReportParams) -> DataFrame:
    """(period, product_id) of stored weeks whose buy-box rows are newer than their report.

    A product of a stored week is stale if the report has no row for it, or if one of its
    buy-box rows was loaded on a later day (UTC) than its last run. Null products count as
    one product.
    """
    keys = ["period", "product_id"]
    runs = stored.groupBy(*keys).agg(F.max("report_run_date").alias("last_run"))
    weeks = stored.select("period").distinct()
    loaded = F.date_format(F.to_utc_timestamp("loaded_at", F.current_timezone()), "yyyy-MM-dd")
    market = (F.col("marketplace") == params.marketplace) & (F.col("reporting_range") == params.reporting_range)
    arrived = (
        bb.where(market)
        .groupBy("period", "product_id")
        .agg(F.max("loaded_at").alias("loaded_at"))
        .select(F.date_format("period", "yyyy-MM-dd").alias("period"), "product_id", loaded.alias("last_loaded"))
        .join(F.broadcast(weeks), "period", "left_semi")
    )
    same = [arrived[k].eqNullSafe(runs[k]) for k in keys]
    reported = runs["last_run"].isNotNull() & (arrived["last_loaded"] <= runs["last_run"])
    return arrived.join(runs, [*same, reported], "left_anti").select(*keys)


def refresh_late_arrivals(
    spark: SparkSession, raw_sales: DataFrame, bb: DataFrame, table_path: str, params: ReportParams
) -> list[dt.date]:
    """Bring the stored report up to date with buy-box rows that arrived after its runs.

    Only weeks with stale products are reported again, each over all its buy-box rows, so
    that imputation means are those of a full run. Of these reports only the rows of stale
    products replace stored ones, in one commit. Returns the weeks touched; with nothing
    stale, and so on a second run, the table stays as it is.
    """
    stored = report_table.read_report_table(spark, table_path)
    with storage.briefly_staged(stale_products(stored, bb, params), "stale-products") as stale:
        # One row per stored week.
        weeks = sorted(dt.date.fromisoformat(r[0]) for r in stale.select("period").distinct().collect())
        if not weeks:
            return []
        batch = report_for_weeks(raw_sales, bb, weeks, params)
        same = [batch[k].eqNullSafe(stale[k]) for k in ("period", "product_id")]
        report_table.replace_report_keys(spark, batch.join(stale, same, "left_semi"), table_path, per_week=True)
        return weeks
