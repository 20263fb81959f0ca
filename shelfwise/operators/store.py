"""Analytics over the stored report: dashboard totals and data-quality views.

All of these are aggregations keyed by seller, product or week; partial aggregation
runs map-side, so a seller holding a large share of all rows does not land whole on
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import strict_date
from shelfwise.functions.numeric import round_cents_half_even
from shelfwise.operators.buybox import repeated_rows

__all__ = [
    "lost_sales_quantiles",
    "null_key_fix",
    "product_lost_sales_totals",
    "repeated_rows",
    "run_summary",
    "seller_weekly_lost_sales",
    "top_sellers",
    "week_over_week",
]

# Product keys an old run wrote as text instead of leaving them null.
TEXT_NULL_KEYS = ["nan", "None"]


def seller_weekly_lost_sales(store: DataFrame) -> DataFrame:
    """Per seller and week: rows, distinct products and total lost sales."""
    return store.groupBy("seller_name", "period").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("product_id").alias("products"),
        F.sum("lost_sales").alias("lost_sales_total"),
    )


def top_sellers(seller_weekly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most lost sales per week.

    Totals are compared after rounding to cents; ties go to the seller name in code
    point order. The row-number filter lets Spark keep only the top ``k`` per week
    in each task before the shuffle.
    """
    ranked = seller_weekly.where(
        F.col("seller_name").isNotNull() & F.col("lost_sales_total").isNotNull()
    )
    order = Window.partitionBy("period").orderBy(
        round_cents_half_even(F.col("lost_sales_total")).desc(), F.col("seller_name").asc()
    )
    return (
        ranked.withColumn("seller_rank", F.row_number().over(order))
        .where(F.col("seller_rank") <= k)
        .select("period", F.col("seller_rank").cast("int"), "seller_name", "lost_sales_total")
    )


def product_lost_sales_totals(store: DataFrame) -> DataFrame:
    """Per product and week: rows, summed shares and summed lost sales."""
    return store.groupBy("product_id", "period").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum("buy_box_percent").alias("share_total"),
        F.sum("lost_sales").alias("lost_sales_total"),
    )


def week_over_week(seller_weekly: DataFrame) -> DataFrame:
    """Each seller's weekly total next to its total for the week exactly 7 days before.

    After the weekly aggregation a seller has one row per week, so the window per
    seller is bounded by the number of weeks.
    """
    rows = seller_weekly.where(F.col("seller_name").isNotNull()).withColumn(
        "_week", strict_date("period")
    )
    by_seller = Window.partitionBy("seller_name").orderBy("_week")
    prev_week = F.lag("_week").over(by_seller)
    prev_total = F.lag("lost_sales_total").over(by_seller)
    with_prev = rows.select(
        "seller_name",
        "period",
        "lost_sales_total",
        F.when(F.datediff(F.col("_week"), prev_week) == 7, prev_total).alias("previous_total"),
    )
    return with_prev.withColumn("change", F.col("lost_sales_total") - F.col("previous_total"))


def run_summary(store: DataFrame) -> DataFrame:
    """Per stored week: rows, products, distinct runs, last run date and total."""
    return store.groupBy("period").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("report_run_date").alias("runs"),
        F.max("report_run_date").alias("last_run_date"),
        F.sum("lost_sales").alias("lost_sales_total"),
    )


def lost_sales_quantiles(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-row lost sales per week.

    Relative rank error is about 1 / ``accuracy``; values are taken from the data,
    not interpolated.
    """
    q = F.percentile_approx("lost_sales", [0.5, 0.9, 0.99], accuracy)
    return (
        store.where(F.col("lost_sales").isNotNull())
        .groupBy("period")
        .agg(q.alias("_q"))
        .select(
            "period",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def null_key_fix(store: DataFrame) -> DataFrame:
    """Product keys saved as the exact text 'nan' or 'None' become real nulls."""
    return store.withColumn(
        "product_id",
        F.when(F.col("product_id").isin(*TEXT_NULL_KEYS), F.lit(None).cast("string")).otherwise(
            F.col("product_id")
        ),
    )
