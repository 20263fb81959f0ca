"""Report assembly: buy-box rows joined to anchors, imputed, valued, flagged, shaped.

Each selected buy-box row becomes one report row (repeats stay). Product keys match
exactly; a null key matches nothing, so those rows are set aside before the joins
instead of piling into one join task, and rejoin the result with no anchor or flag.

Anchors and coverage flags arrive together in one per-product frame. For a single week
it holds one row per product, so the join is on ``product_id`` alone: the buy-box rows
are shuffled once, next to one row per product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import round_cents_half_even
from shelfwise.sources.schemas import REPORT_COLUMNS

IMPUTED = "imputed"


def _attach_anchor(keyed: DataFrame, anchors: DataFrame, single_week: bool, keep_source: bool) -> DataFrame:
    right_cols = ["product_id", "anchor"] + (["anchor_source"] if keep_source else [])
    if single_week:
        return keyed.join(anchors.select(*right_cols), "product_id", "left")
    return keyed.join(anchors.select("period", *right_cols), ["product_id", "period"], "left")


def _attach_flag(keyed: DataFrame, coverage: DataFrame) -> DataFrame:
    flags = coverage.select("product_id", F.col("flag").cast("double").alias("flag"))
    return keyed.join(flags, "product_id", "left")


def _with_nulls(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    for name, kind in columns.items():
        rows = rows.withColumn(name, F.lit(None).cast(kind))
    return rows


def anchor_join(
    bb_rows: DataFrame, anchors: DataFrame, *, single_week: bool, keep_source: bool = False
) -> DataFrame:
    """Attach each buy-box row to its product's anchor for the row's week, or null."""
    keyed = _attach_anchor(
        bb_rows.where(F.col("product_id").isNotNull()), anchors, single_week, keep_source
    )
    nulls = {"anchor": "double"} | ({"anchor_source": "string"} if keep_source else {})
    unkeyed = _with_nulls(bb_rows.where(F.col("product_id").isNull()), nulls)
    return keyed.unionByName(unkeyed)


def period_mean_anchor(joined: DataFrame, group_cols: Sequence[str] = ("period",)) -> DataFrame:
    """Mean anchor per week over the joined rows that have one, each row counting once
    (a product with three sellers counts three times); null when no row has one."""
    return joined.groupBy(*group_cols).agg(
        F.avg("anchor").alias("mean_anchor"), F.count("anchor").alias("rows_with_anchor")
    )


def weighted_mean_anchor(
    keyed_rows: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str] = ("period",),
) -> DataFrame:
    """The same mean as :func:`period_mean_anchor`, from per-product row counts.

    Each product's anchor is weighted by its number of buy-box rows, which equals
    averaging over the joined rows. The counts are aggregated map-side first, so this
    reads the buy-box rows without shuffling them a second time. When ``keys`` omit the
    week, the rows must all be of one week.
    """
    rest = [g for g in group_cols if g not in keys]
    if rest == ["period"]:
        # One week (the join keys omit it): counting by the join keys alone gives the
        # counts the partitioning of the join, so they are shuffled once.
        counts = keyed_rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_rows"), F.max("period").alias("period")
        )
    else:
        counts = keyed_rows.groupBy(*keys, *rest).agg(F.count(F.lit(1)).alias("_rows"))
    weighted = counts.join(anchors.where(F.col("anchor").isNotNull()), list(keys))
    return weighted.groupBy(*group_cols).agg(
        (F.sum(F.col("_rows") * F.col("anchor")) / F.sum("_rows")).alias("mean_anchor"),
        F.sum("_rows").alias("rows_with_anchor"),
    )


def impute_anchors(
    joined: DataFrame, means: DataFrame, group_cols: Sequence[str] = ("period",)
) -> DataFrame:
    """Fill missing anchors with the week's mean anchor; ``imputed`` marks them.

    ``means`` has one row per report week, or per market and range of the week, whatever
    the number of buy-box rows. It is broadcast, so that those rows are never shuffled
    onto a handful of keys.
    """
    right = F.broadcast(means.select(*group_cols, "mean_anchor"))
    out = joined.join(right, list(group_cols), "left")
    cols = [c for c in joined.columns if c != "anchor"]
    result = out.select(
        *cols,
        F.coalesce(F.col("anchor"), F.col("mean_anchor")).alias("anchor"),
        F.col("anchor").isNull().alias("imputed"),
    )
    if "anchor_source" in joined.columns:
        result = result.withColumn(
            "anchor_source", F.coalesce(F.col("anchor_source"), F.lit(IMPUTED))
        )
    return result


def lost_sales_amounts(imputed: DataFrame) -> DataFrame:
    """Amount attributed to each seller: anchor times share, rounded to cents half to
    even. Shares are not range-checked; a null anchor or share gives null."""
    return imputed.withColumn(
        "lost_sales",
        round_cents_half_even(F.col("anchor") * (F.col("buy_box_percent") / 100)),
    )


def coverage_flag_join(rows: DataFrame, coverage: DataFrame) -> DataFrame:
    """Attach the short-history flag as a double; null for products without sales rows."""
    keyed = _attach_flag(rows.where(F.col("product_id").isNotNull()), coverage)
    unkeyed = _with_nulls(rows.where(F.col("product_id").isNull()), {"flag": "double"})
    return keyed.unionByName(unkeyed)


def report_format(rows: DataFrame, run_date: dt.date, extra: Sequence[str] = ()) -> DataFrame:
    """The fixed eight-column report: dates as yyyy-MM-dd text, the run date stamped."""
    shaped = rows.withColumn("period", F.date_format("period", "yyyy-MM-dd")).withColumn(
        "report_run_date", F.lit(run_date.isoformat())
    )
    return shaped.select(*REPORT_COLUMNS, *extra)


def assemble(
    bb_rows: DataFrame,
    per_product: DataFrame,
    run_date: dt.date,
    *,
    single_week: bool,
    group_cols: Sequence[str] = ("period",),
    with_source: bool = False,
) -> DataFrame:
    """Buy-box rows -> anchors and flags -> imputation -> amounts -> eight columns.

    ``per_product`` holds one row per product and week with ``anchor``,
    ``anchor_source`` and ``flag`` (see ``series.product_weeks``); anchors and flags
    come in one join. ``group_cols`` decides which rows share an imputation mean: one
    week by default, or one week of one market when several are reported together.
    """
    right = per_product.select(
        "product_id",
        "period",
        "anchor",
        "anchor_source",
        F.col("flag").cast("double").alias("flag"),
    )
    if single_week:
        right = right.drop("period")
        keys = ["product_id"]
    else:
        keys = ["product_id", "period"]
    if not with_source:
        right = right.drop("anchor_source")
    # Null keys match nothing: keep them out of the join (and out of one hot task).
    keyed_rows = bb_rows.where(F.col("product_id").isNotNull())
    keyed = keyed_rows.join(right, keys, "left")
    nulls = {"anchor": "double", "flag": "double"} | (
        {"anchor_source": "string"} if with_source else {}
    )
    unkeyed = _with_nulls(bb_rows.where(F.col("product_id").isNull()), nulls)
    joined = keyed.unionByName(unkeyed)
    means = weighted_mean_anchor(keyed_rows, right.select(*keys, "anchor"), keys, group_cols)
    valued = lost_sales_amounts(impute_anchors(joined, means, group_cols))
    market_cols = [c for c in group_cols if c != "period"]
    source_cols = ["anchor_source"] if with_source else []
    out = report_format(valued, run_date, extra=market_cols + source_cols)
    return out.select(*market_cols, *REPORT_COLUMNS, *source_cols)
