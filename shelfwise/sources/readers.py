"""Readers for the exports, always with a declared schema (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.sources import schemas

# File names of the tables inside a data folder.
SALES_EXPORT = "sales_snapshots.parquet"
BUY_BOX_EXPORT = "buy_box_observations.parquet"
REPORT_EXPORT = "report_store.parquet"
REQUEST_LOG = "report_requests.parquet"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet under a declared schema; columns are matched by name."""
    return spark.read.schema(schema).parquet(path)


def read_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, SALES_EXPORT), schemas.RAW_SALES)


def read_buy_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, BUY_BOX_EXPORT), schemas.BUY_BOX)


def read_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, REPORT_EXPORT), schemas.REPORT)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, REQUEST_LOG), schemas.REPORT_REQUESTS)


def read_source(spark: SparkSession, source: str, schema: StructType | None = None) -> DataFrame:
    """A table by catalog name, or Parquet files by path (under ``schema`` if given)."""
    if "/" in source or source.endswith(".parquet"):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(source)
    df = spark.table(source)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def query_source(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """A table from SQL text over catalog tables, with named parameters (``:name``)."""
    return spark.sql(sql, args=args or {})
