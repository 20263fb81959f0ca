"""Progress records for jobs made of several committed steps.

A job that runs many weeks or requests records each completed unit (a text key)
after its commit. When the job is started again with the same progress folder it
skips the recorded units and resumes with the rest. Units must be idempotent, since
a stop between a commit and its record re-runs that unit once more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from shelfwise.sources import storage

PROGRESS = StructType(
    [StructField("unit", StringType(), False), StructField("completed_at", TimestampType())]
)


class Progress:
    """Completed units of one job, kept as a small Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def units(self) -> DataFrame:
        """The completed units, in column ``unit``."""
        if not storage.path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], PROGRESS).select("unit")
        return self.spark.read.schema(PROGRESS).parquet(self.path).select("unit")

    def completed(self) -> set[str]:
        """The same on the driver, for jobs whose own list of units is there too."""
        return {r[0] for r in self.units().collect()}

    def record(self, units: list[str]) -> None:
        if not units:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        df = self.spark.createDataFrame([(u, now) for u in units], PROGRESS)
        df.coalesce(1).write.mode("append").parquet(self.path)
