"""Continuous ingestion of the exports with Structured Streaming.

Exports land as Parquet in a landing folder, each as one file or as a folder of part
files. Each stream watches for those matching its export's name pattern and is
restartable: progress lives in the stream's checkpoint folder, and every write is
idempotent per micro-batch, so a restart neither loses nor doubles rows.

- Sales: each micro-batch is split into typed rows and quarantined rows, written to
  a per-batch folder of each table; a replayed batch overwrites its own folder. Typed
  rows are partitioned by export version, of which a report reads the newest only.
- Buy box: rows are appended as they are, through the Parquet file sink, whose
  commit log makes the output exactly-once, partitioned by week, so that a week's
  report reads that week's folder. Late rows are ordinary rows: there is no watermark
  and nothing is dropped for lateness.
- Week counts: each micro-batch contributes partial counts and its distinct
  products per (week, marketplace, range); the running totals are the merge of all
  partials, so late rows update their week's totals and the stream keeps no growing
  in-memory state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import snapshots
from shelfwise.sources import schemas

SALES_PATTERN = "sales_snapshots*.parquet"
BUY_BOX_PATTERN = "buy_box_observations*.parquet"
WEEK_KEYS = ["period", "marketplace", "reporting_range"]


def _source(spark: SparkSession, landing_dir: str, pattern: str, schema, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # In the path, the pattern matches folders too; as a file filter it would drop their part files.
    return reader.parquet(f"{landing_dir.rstrip('/')}/{pattern}")


def _batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id}"


def _run(writer, every: str | None) -> StreamingQuery | None:
    """Start the stream. Without ``every``, process what has landed and stop; with
    it (for example ``"5 minutes"``), keep running on that schedule and return the
    query for the caller to monitor and stop."""
    if every is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.trigger(processingTime=every).start()


def ingest_sales(
    spark: SparkSession,
    landing_dir: str,
    typed_table: str,
    quarantine_table: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    pattern: str = SALES_PATTERN,
    every: str | None = None,
) -> StreamingQuery | None:
    """Split landed sales export files into typed and quarantined rows (restartable).

    Without ``every`` the stream processes what has landed and stops; with ``every``
    it keeps running on that schedule and the running query is returned.
    """
    stream = _source(spark, landing_dir, pattern, schemas.RAW_SALES, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            snapshots.typed_sales(batch).write.mode("overwrite").partitionBy("snapshot_week").parquet(
                _batch_folder(typed_table, batch_id)
            )
            snapshots.quarantined_sales(batch).write.mode("overwrite").parquet(
                _batch_folder(quarantine_table, batch_id)
            )
        finally:
            batch.unpersist()

    return _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), every)


def read_typed_sales(spark: SparkSession, typed_table: str) -> DataFrame:
    return spark.read.schema(schemas.SALES).parquet(typed_table).select(*schemas.SALES.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_table: str) -> DataFrame:
    return (
        spark.read.schema(schemas.SALES_QUARANTINE)
        .parquet(quarantine_table)
        .select(*schemas.SALES_QUARANTINE.fieldNames())
    )


def ingest_buy_box(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    pattern: str = BUY_BOX_PATTERN,
    every: str | None = None,
) -> StreamingQuery | None:
    """Append every landed buy-box file to ``table`` exactly once (``every`` as above)."""
    stream = _source(spark, landing_dir, pattern, schemas.BUY_BOX, files_per_batch)
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy("period")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, every)


def read_buy_box_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested rows; the file sink's log decides which files are committed."""
    return spark.read.schema(schemas.BUY_BOX).parquet(table).select(*schemas.BUY_BOX.names)


def count_buy_box_weeks(
    spark: SparkSession,
    landing_dir: str,
    partials: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    pattern: str = BUY_BOX_PATTERN,
    every: str | None = None,
) -> StreamingQuery | None:
    """Add every landed buy-box file to the running week counts (``every`` as above)."""
    stream = _source(spark, landing_dir, pattern, schemas.BUY_BOX, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counts = batch.groupBy(*WEEK_KEYS).agg(
                F.count(F.lit(1)).alias("observations"), F.max("loaded_at").alias("last_loaded_at")
            )
            counts.write.mode("overwrite").parquet(_batch_folder(f"{partials}/counts", batch_id))
            products = batch.where(F.col("product_id").isNotNull()).select(*WEEK_KEYS, "product_id").distinct()
            products.write.mode("overwrite").parquet(_batch_folder(f"{partials}/products", batch_id))
        finally:
            batch.unpersist()

    return _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), every)


def week_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Running totals per (week, marketplace, range) from all partials so far."""
    counts = (
        spark.read.parquet(f"{partials}/counts")
        .groupBy(*WEEK_KEYS)
        .agg(F.sum("observations").alias("observations"), F.max("last_loaded_at").alias("last_loaded_at"))
    )
    products = (
        spark.read.parquet(f"{partials}/products")
        .groupBy(*WEEK_KEYS)
        .agg(F.countDistinct("product_id").alias("products"))
    )
    keys = [counts[k].eqNullSafe(products[k]) for k in WEEK_KEYS]
    joined = counts.join(products, keys[0] & keys[1] & keys[2], "left")
    return joined.select(
        *[counts[k] for k in WEEK_KEYS],
        F.col("observations").cast("long").alias("observations"),
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
        "last_loaded_at",
    )
