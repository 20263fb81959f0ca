"""Contiguous shards of equal bytes, cut by global prefix sums.

Rows are put in one global order, range-partitioned. The total bytes of each partition,
one small row each, give where every partition starts, so running sums within partitions
become global ones; equal targets on the global sum then cut the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balanced_shards(sizes: DataFrame, order: list[str], shards: int, size: str = "size") -> DataFrame:
    """All rows of sizes with `shard` (from 0) and `slot` (the place within it, without gaps).

    Shards are contiguous in `order` and differ from the mean by less than one row's size
    on either side. A row belongs to the shard that its middle byte falls in, so a row
    larger than a target leaves the shards it covers empty. Null sizes count as 0; ties in
    the order are broken as they come, and an empty table gives no rows. Columns named
    shard or slot are replaced. The ordered rows are checkpointed once, as two later steps
    must see the same partitions; spark.checkpoint.dir must be set. Pass narrow rows: keys
    and sizes, no texts.
    """
    kept = [c for c in sizes.columns if c not in ("shard", "slot")]
    columns = [f"_in_{k}" for k in range(len(kept))]
    at = {name: column for name, column in zip(kept, columns)}
    rows = sizes.select(*(sizes[name].alias(column) for name, column in at.items()))
    ranged = (
        rows.repartitionByRange(*(at[c] for c in order))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_bytes", F.coalesce(F.col(at[size]), F.lit(0)).cast("long"))
        .checkpoint()
    )
    totals = ranged.groupBy("_part").agg(F.sum("_bytes").alias("_own"), F.count("*").alias("_rows"))
    # One row a partition: the window's single task and the broadcast are that small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_part",
        F.coalesce(F.sum("_own").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_own").over(Window.partitionBy()).alias("_all"),
    )
    within = Window.partitionBy("_part").orderBy(*(at[c] for c in order)).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.join(F.broadcast(starts), "_part").select(
        *columns,
        "_all",
        (F.col("_bytes_before") * 2 + F.sum("_bytes").over(within) * 2 - F.col("_bytes")).alias("_middle"),
        (F.col("_rows_before") + F.count("*").over(within)).alias("_number"),
    )
    # The middle is in half bytes; decimals keep the product exact at any total.
    cut = F.floor(F.col("_middle").cast("decimal(30,0)") * shards / F.greatest(F.col("_all") * 2, F.lit(1)))
    placed = placed.withColumn("_shard", F.least(cut, F.lit(shards - 1)).cast("int"))
    firsts = placed.groupBy("_shard").agg(F.min("_number").alias("_first"))
    return placed.join(F.broadcast(firsts), "_shard").select(
        *(F.col(column).alias(name) for name, column in at.items()),
        F.col("_shard").alias("shard"),
        (F.col("_number") - F.col("_first")).alias("slot"),
    )
