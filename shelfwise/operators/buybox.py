"""Buy-box observations: selection for a report and data-quality views.

Marketplace, reporting range and week are compared as exact typed values, so the
filters reach the Parquet scan. Text is compared exactly: 'northmart' or 'Weekly '
are other markets, not the same one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import nan_to_null
from shelfwise.functions.text import fold_name

REPORT_INPUT_COLUMNS = ["product_id", "seller_name", "buy_box_percent", "period"]


def market_scan(bb: DataFrame, marketplace: str, reporting_range: str) -> DataFrame:
    """Rows of one marketplace and reporting range over all weeks, in four columns.

    Nulls, repeats and out-of-range shares are kept as delivered.
    """
    return bb.where(
        (F.col("marketplace") == F.lit(marketplace))
        & (F.col("reporting_range") == F.lit(reporting_range))
    ).select(*REPORT_INPUT_COLUMNS)


def week_rows(
    bb: DataFrame, weeks: list[dt.date], marketplace: str, reporting_range: str
) -> DataFrame:
    """Rows that enter the report for the given weeks of one market."""
    scan = market_scan(bb, marketplace, reporting_range)
    if len(weeks) == 1:
        return scan.where(F.col("period") == F.lit(weeks[0]))
    return scan.where(F.col("period").isin(*weeks))


def all_markets_week_rows(bb: DataFrame, week: dt.date) -> DataFrame:
    """Rows of one week for every marketplace and reporting range, with both columns."""
    return bb.where(F.col("period") == F.lit(week)).select(
        "marketplace", "reporting_range", *REPORT_INPUT_COLUMNS
    )


def share_totals(bb: DataFrame) -> DataFrame:
    """Per product, week, marketplace and range: rows, distinct sellers, summed shares
    and null shares. A null product is its own group; no threshold is applied."""
    return bb.groupBy("product_id", "period", "marketplace", "reporting_range").agg(
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("seller_name").alias("sellers"),
        F.sum("buy_box_percent").alias("share_total"),
        F.count_if(F.col("buy_box_percent").isNull()).alias("null_shares"),
    )


def share_outliers(bb: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Groups (product, week, marketplace, range) whose shares do not add up.

    A group is an outlier when its non-null shares sum to more than ``tolerance``
    points away from 100, or when it holds a null share. ``deviation`` is the sum
    minus 100 (null when every share is null).
    """
    totals = share_totals(bb).where(F.col("product_id").isNotNull())
    deviation = F.col("share_total") - 100
    return totals.select(
        "product_id",
        "period",
        "marketplace",
        "reporting_range",
        "observations",
        "sellers",
        "share_total",
        "null_shares",
        deviation.alias("deviation"),
    ).where((F.abs(deviation) > tolerance) | (F.col("null_shares") > 0) | F.col("share_total").isNull())


def seller_name_variants(bb: DataFrame) -> DataFrame:
    """Raw seller names whose folded form (edge white space removed, lower case) is
    shared with at least one other raw name."""
    names = (
        bb.where(F.col("seller_name").isNotNull())
        .groupBy("seller_name")
        .agg(F.count(F.lit(1)).alias("observations"))
        .withColumn("folded_name", fold_name("seller_name"))
    )
    by_folded = Window.partitionBy("folded_name")
    return (
        names.withColumn("variants", F.count(F.lit(1)).over(by_folded))
        .where(F.col("variants") >= 2)
        .select("seller_name", "folded_name", "observations", "variants")
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column (null equal to null),
    with the number of copies."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def seller_product_reach(bb: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct products per seller and week, across all markets.

    HyperLogLog sketches of up to 2**lg_k registers are merged map-side, so a seller
    holding a large share of all rows costs no more than any other. Small groups keep a
    plain list of hashes, which is small and exact.
    """
    return (
        bb.where(F.col("seller_name").isNotNull())
        .groupBy("seller_name", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k))
            .cast("double")
            .alias("products_estimate")
        )
    )


def takeovers(bb: DataFrame) -> DataFrame:
    """Weeks in which another seller leads a product's buy box than in the last week before
    that has a leader, however long ago, per marketplace and reporting range.

    The leader has the greatest share of a single row; on a tie the first folded name in
    code point order. Rows without a product, seller or share take no part. After the
    aggregation a series has one row per week, which bounds the window.
    """
    series = ["product_id", "marketplace", "reporting_range"]
    share = nan_to_null(F.col("buy_box_percent"))
    known = bb.where(F.col("product_id").isNotNull() & F.col("seller_name").isNotNull() & share.isNotNull())
    best = F.min(F.struct((-F.col("buy_box_percent")).alias("share"), fold_name("seller_name").alias("seller")))
    leaders = known.groupBy(*series, "period").agg(best.alias("best")).select(
        *series, "period", F.col("best.seller").alias("seller_name"), (-F.col("best.share")).alias("buy_box_percent")
    )
    by_week = Window.partitionBy(*series).orderBy("period")
    before = leaders.select(
        "*",
        F.lag("period").over(by_week).alias("previous_period"),
        F.lag("seller_name").over(by_week).alias("previous_seller"),
    )
    return before.where(F.col("seller_name") != F.col("previous_seller"))
