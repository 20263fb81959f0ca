"""Sales export versions: parsing, the newest version and checks across versions.

Every export version repeats each product's whole weekly history up to its own week,
and only the newest version feeds the report. The newest version is found with one
aggregate over the version column and applied as a scalar subquery, which Spark
pushes into the Parquet scan, so the rows of older versions are skipped at the source
wherever the files' statistics allow it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import iso_weekday, strict_date
from shelfwise.functions.numeric import nan_to_null

BAD_SNAPSHOT_WEEK = "bad_snapshot_week"
BAD_PERIOD = "bad_period"


def _reason() -> F.Column:
    return F.when(strict_date("snapshot_week").isNull(), F.lit(BAD_SNAPSHOT_WEEK)).when(
        F.col("period").isNotNull() & strict_date("period").isNull(), F.lit(BAD_PERIOD)
    )


def typed_sales(raw: DataFrame) -> DataFrame:
    """Rows whose date text reads strictly as yyyy-MM-dd, typed; NaN sales become null.

    Null periods are kept. Repeated rows stay.
    """
    return raw.where(_reason().isNull()).select(
        F.col("product_id").cast("string").alias("product_id"),
        strict_date("snapshot_week").alias("snapshot_week"),
        strict_date("period").alias("period"),
        nan_to_null(F.col("sales").cast("double")).alias("sales"),
    )


def quarantined_sales(raw: DataFrame) -> DataFrame:
    """Raw rows left out by :func:`typed_sales`, unchanged, with the reason."""
    return raw.select(
        "product_id", "snapshot_week", "period", "sales", _reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def newest_version_text(raw: DataFrame) -> F.Column:
    """Scalar subquery: the newest valid version, as its yyyy-MM-dd text.

    Valid version text is exactly yyyy-MM-dd, so its text order is its date order.
    """
    return raw.select(F.max(_valid_version_text())).scalar()


def newest_version(raw: DataFrame) -> DataFrame:
    """One row: the newest export version among rows with valid version text."""
    return raw.select(F.max(strict_date("snapshot_week")).alias("snapshot_week"))


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Typed rows of the newest version only.

    Null products, null periods, weekday periods and periods after the version all
    stay; a product seen only in older versions has no rows here.
    """
    return typed_sales(raw.where(F.col("snapshot_week") == newest_version_text(raw)))


def history_coverage(latest: DataFrame, min_weeks: int = 26) -> DataFrame:
    """Raw weeks per product in the newest version and the short-history flag.

    Rows with a null period do not count; null sales and weekday rows do. Filled weeks
    are not rows and never count. ``flag`` is 1 below ``min_weeks``, else 0.
    """
    return (
        latest.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("period").alias("weeks_available"))
        .select(
            "product_id",
            "weeks_available",
            F.when(F.col("weeks_available") < min_weeks, 1).otherwise(0).cast("int").alias("flag"),
        )
    )


def duplicate_periods(typed: DataFrame, newest: F.Column | None = None) -> DataFrame:
    """Product weeks reported more than once within one version.

    ``distinct_values`` counts distinct sales values, a null counting as one value.
    ``is_newest`` marks the newest version, where such rows stop the weekly job.
    """
    newest = newest if newest is not None else typed.select(F.max("snapshot_week")).scalar()
    rows = typed.where(F.col("product_id").isNotNull() & F.col("period").isNotNull())
    # Nearly every product week is a group of its own, and an aggregate over all rows would hold
    # them all in memory. The window sorts them instead; only repeated ones are aggregated.
    key = ["product_id", "period", "snapshot_week"]
    copies = F.count(F.lit(1)).over(Window.partitionBy(*key))
    repeated = rows.withColumn("copies", copies).where(F.col("copies") >= 2)
    return (
        repeated.groupBy(*key, "copies")
        .agg(
            (
                F.countDistinct("sales")
                + F.max(F.when(F.col("sales").isNull(), 1).otherwise(0))
            ).alias("distinct_values"),
        )
        .select(
            "snapshot_week",
            "product_id",
            "period",
            "copies",
            F.col("distinct_values").cast("long").alias("distinct_values"),
            (F.col("snapshot_week") == newest).alias("is_newest"),
        )
    )


def _valid_version_text() -> F.Column:
    return F.when(strict_date("snapshot_week").isNotNull(), F.col("snapshot_week"))


def version_rows(raw: DataFrame, version_text: F.Column) -> DataFrame:
    """Distinct typed (product_id, period, sales) of one version, keys non-null.

    The version is compared as raw text, so the filter reaches the scan and only
    that version's rows are parsed.
    """
    rows = typed_sales(raw.where(F.col("snapshot_week") == version_text))
    return (
        rows.where(F.col("product_id").isNotNull() & F.col("period").isNotNull())
        .select("product_id", "period", "sales")
        .distinct()
    )


def snapshot_revisions(raw: DataFrame) -> DataFrame:
    """What the newest version changed against the one before it.

    'changed': a key in both versions, one row per distinct previous value that
    differs from the newest value (null equals only null); 'added': a key only in the
    newest; 'removed': a key only in the previous version, one row per distinct value.
    Valid version text is yyyy-MM-dd, so text order is version order.
    """
    newest = raw.select(F.max(_valid_version_text())).scalar()
    previous = raw.where(F.col("snapshot_week") < newest).select(F.max(_valid_version_text())).scalar()
    new = version_rows(raw, newest).select(
        "product_id", "period", F.col("sales").alias("newest_sales"), F.lit(True).alias("_in_new")
    )
    old = version_rows(raw, previous).select(
        "product_id", "period", F.col("sales").alias("previous_sales"), F.lit(True).alias("_in_old")
    )
    both = old.join(new, ["product_id", "period"], "full_outer")
    status = (
        F.when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(F.col("_in_old").isNull(), F.lit("added"))
        .when(~F.col("previous_sales").eqNullSafe(F.col("newest_sales")), F.lit("changed"))
    )
    return both.select(
        "product_id", "period", "previous_sales", "newest_sales", status.alias("status")
    ).where(F.col("status").isNotNull())


def snapshot_summary(typed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One line per export version: size, products, date range, missing values and
    how many raw rows with that version's text were quarantined."""
    summary = typed.groupBy("snapshot_week").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("product_id").alias("products"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
    )
    set_aside = quarantine.groupBy(F.col("snapshot_week").alias("_version_text")).agg(
        F.count(F.lit(1)).alias("quarantined")
    )
    joined = summary.join(
        set_aside,
        F.date_format(summary["snapshot_week"], "yyyy-MM-dd") == set_aside["_version_text"],
        "left",
    )
    return joined.select(
        "snapshot_week",
        "report_rows",
        "products",
        "first_period",
        "last_period",
        "null_sales",
        F.coalesce(F.col("quarantined"), F.lit(0)).cast("long").alias("quarantined"),
    )


def products_dropped_from_latest(typed: DataFrame) -> DataFrame:
    """Products with rows in an older version but none in the newest.

    ``last_version`` is the newest version a product still appears in and
    ``last_period`` its greatest non-null period there.
    """
    newest = typed.select(F.max("snapshot_week")).scalar()
    per_product = (
        typed.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max(F.col("snapshot_week") == newest).alias("_in_newest"),
            # Greatest (version, period): nulls sort first, so a non-null period wins.
            F.max(F.struct("snapshot_week", "period")).alias("_last"),
        )
    )
    return per_product.where(~F.col("_in_newest")).select(
        "product_id",
        F.col("_last.snapshot_week").alias("last_version"),
        F.col("_last.period").alias("last_period"),
    )


def product_bounds(latest: DataFrame) -> DataFrame:
    """First and last non-null period per non-null product (any weekday, any value)."""
    return (
        latest.where(F.col("product_id").isNotNull() & F.col("period").isNotNull())
        .groupBy("product_id")
        .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    )


def non_sunday_rows(latest: DataFrame) -> DataFrame:
    """Rows of the newest version dated on another weekday than Sunday.

    ``sets_bound`` is true when the row is the product's first or last period, so
    it moves the edge of the product's weekly grid even though its value is dropped.
    """
    whole = Window.partitionBy("product_id")
    rows = latest.where(F.col("product_id").isNotNull() & F.col("period").isNotNull())
    with_bounds = rows.select(
        "product_id",
        "period",
        "sales",
        F.min("period").over(whole).alias("_first"),
        F.max("period").over(whole).alias("_last"),
    )
    return with_bounds.where(F.dayofweek("period") != 1).select(
        "product_id",
        "period",
        "sales",
        iso_weekday("period").cast("int").alias("weekday"),
        ((F.col("period") == F.col("_first")) | (F.col("period") == F.col("_last"))).alias(
            "sets_bound"
        ),
    )


def version_history(typed: DataFrame) -> DataFrame:
    """All export versions as one change history: a row for each distinct (product_id,
    period, sales) and unbroken run of successive versions that hold it.

    ``first_version`` and ``last_version`` bound the run. A value that leaves and returns
    has two rows; two values of one product week are separate, and exact repeats within a
    version count once. Null keys and values are kept. Each fact is shuffled once, with the
    list of its versions, of which there is one a week.
    """
    versions = typed.select(F.sort_array(F.collect_set("snapshot_week"))).scalar()
    numbered = typed.withColumn("number", F.array_position(versions, F.col("snapshot_week")))
    facts = numbered.groupBy("product_id", "period", "sales").agg(
        F.sort_array(F.collect_set("number")).alias("held")
    )

    def bounds(step: int) -> F.Column:
        """Held versions whose neighbour on that side isn't held."""
        neighbour = lambda v, i: F.get("held", i.cast("int") + step)
        return F.filter("held", lambda v, i: ~neighbour(v, i).eqNullSafe(v + step))

    runs = F.arrays_zip(bounds(-1).alias("first"), bounds(1).alias("last"))
    rows = facts.select("product_id", "period", "sales", F.explode(runs).alias("run"))
    at = lambda side: F.element_at(versions, F.col(f"run.{side}").cast("int"))
    return rows.select(
        "product_id",
        "period",
        "sales",
        at("first").alias("first_version"),
        at("last").alias("last_version"),
    )


def restored_version(history: DataFrame, version: dt.date) -> DataFrame:
    """The distinct rows of one export version, typed like the export's, from the history."""
    held = (F.col("first_version") <= F.lit(version)) & (F.col("last_version") >= F.lit(version))
    return history.where(held).select("product_id", F.lit(version).alias("snapshot_week"), "period", "sales")
