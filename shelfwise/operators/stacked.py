"""Gap filling over all products stacked into one column, as the original job did it.

The original job interpolated once down the whole stacked column (products in key
order, weeks in order) by row position, ignoring product boundaries. Inside a product
that equals per-product filling, since its grid rows are consecutive weeks; only the
gaps at a product's edges differ, where the nearest known value lies in a neighbouring
product, possibly several products away.

This is computed without putting the column in one task. Each product is summarised
(grid rows, first and last known offset and value). A distributed prefix scan over
the summaries, in product order, gives every product its first global row and the
nearest known value before and after it: products are range-partitioned into buckets
(checkpointed, so bucket ids stay fixed), scanned within each bucket, and the bucket
totals (one row per bucket, a number set by the caller) are scanned and broadcast.
The summaries then join back to the grid rows by product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import weeks_between
from shelfwise.sources import storage


def _at(idx: Column, value: Column) -> Column:
    return F.struct(idx.cast("long").alias("i"), value.alias("v"))


def _between(row: Column, a: Column, b: Column) -> Column:
    """Value at global ``row`` from known points ``a`` above and ``b`` below."""
    return (
        F.when(a.isNull(), F.lit(None).cast("double"))
        .when(b.isNull(), a["v"])
        .otherwise(a["v"] + (b["v"] - a["v"]) * (row - a["i"]).cast("double") / (b["i"] - a["i"]).cast("double"))
    )


def stacked_fill(series: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fill a full weekly series (from ``series.weekly_series``) the stacked way.

    Returns ``product_id``, ``period`` and ``sales`` for every grid row.
    """
    spark = series.sparkSession
    storage.shared_dir(spark)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = series.select(
        "product_id",
        "period",
        "observed",
        "sales",
        weeks_between(F.col("period"), F.col("grid_start")).alias("offset"),
    )
    known = F.col("observed").isNotNull()
    summary = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(known, F.struct("offset", "observed"))).alias("first_known"),
        F.max(F.when(known, F.struct("offset", "observed"))).alias("last_known"),
    )
    bucketed = (
        summary.repartitionByRange(buckets, "product_id")
        .withColumn("bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    in_bucket = Window.partitionBy("bucket").orderBy("product_id")
    local = bucketed.withColumn(
        "local_start",
        F.coalesce(F.sum("n").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    local = local.select(
        "*",
        F.when(
            F.col("first_known").isNotNull(),
            _at(F.col("local_start") + F.col("first_known.offset"), F.col("first_known.observed")),
        ).alias("own_first"),
        F.when(
            F.col("last_known").isNotNull(),
            _at(F.col("local_start") + F.col("last_known.offset"), F.col("last_known.observed")),
        ).alias("own_last"),
    )
    local = local.select(
        "*",
        F.expr("lag(own_last, 1) IGNORE NULLS").over(in_bucket).alias("prev_local"),
        F.expr("lead(own_first, 1) IGNORE NULLS").over(in_bucket).alias("next_local"),
    )

    # One row per bucket: its size and its first and last known points.
    per_bucket = local.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        F.min(F.when(F.col("own_first").isNotNull(), F.struct("product_id", "own_first"))).alias("bf"),
        F.max(F.when(F.col("own_last").isNotNull(), F.struct("product_id", "own_last"))).alias("bl"),
    )
    across = Window.orderBy("bucket")
    per_bucket = per_bucket.withColumn(
        "offset", F.coalesce(F.sum("size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    per_bucket = per_bucket.select(
        "bucket",
        "offset",
        F.when(F.col("bf").isNotNull(), _at(F.col("offset") + F.col("bf.own_first.i"), F.col("bf.own_first.v"))).alias("g_first"),
        F.when(F.col("bl").isNotNull(), _at(F.col("offset") + F.col("bl.own_last.i"), F.col("bl.own_last.v"))).alias("g_last"),
    )
    per_bucket = per_bucket.select(
        "bucket",
        "offset",
        F.expr("lag(g_last, 1) IGNORE NULLS").over(across).alias("prev_bucket"),
        F.expr("lead(g_first, 1) IGNORE NULLS").over(across).alias("next_bucket"),
    )

    def shifted(p: str) -> Column:
        return F.when(F.col(p).isNotNull(), _at(F.col("offset") + F.col(f"{p}.i"), F.col(f"{p}.v")))

    products = local.join(F.broadcast(per_bucket), "bucket").select(
        "product_id",
        (F.col("offset") + F.col("local_start")).alias("start"),
        F.col("first_known.offset").alias("f"),
        F.col("last_known.offset").alias("l"),
        shifted("own_first").alias("own_first"),
        shifted("own_last").alias("own_last"),
        F.coalesce(shifted("prev_local"), F.col("prev_bucket")).alias("prev"),
        F.coalesce(shifted("next_local"), F.col("next_bucket")).alias("next"),
    )

    joined = rows.join(products, "product_id")
    row = F.col("start") + F.col("offset")
    before_first = F.col("f").isNull() | (F.col("offset") < F.col("f"))
    after_last = F.col("offset") > F.col("l")
    edge = (
        F.when(F.col("f").isNull(), _between(row, F.col("prev"), F.col("next")))
        .when(before_first, _between(row, F.col("prev"), F.col("own_first")))
        .otherwise(_between(row, F.col("own_last"), F.col("next")))
    )
    value = (
        F.when(F.col("observed").isNotNull(), F.col("observed"))
        .when(before_first | after_last, edge)
        .otherwise(F.col("sales"))
    )
    return joined.select("product_id", "period", value.alias("sales"))
