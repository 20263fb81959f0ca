"""The stored report table: create, append, keyed replace and in-place rewrites.

A table is a folder. Each commit writes new files for the weeks that it touches under
``weeks/commit=.../period=...`` and then a new file under ``versions/`` that lists the week
folders of the whole table. That file appears in one rename, so readers see the table before
or after a commit and never between: a job that stops at any point earlier, even with all its
data written, leaves the table as it was. Files of earlier versions stay, and with them
:func:`read_report_table` can return the table as it was after any commit. Whoever keeps the
table decides when to delete old ones.

One writer at a time is assumed. If another commit was published meanwhile, the later one
fails instead of undoing it.

Batches are staged as Parquet in the shared folder before they are merged. That
materialises an expensive report once, cuts its lineage (an executor lost during the
merge only re-reads staged files) and lets a failing batch, such as one that trips the
duplicate-week check, fail before anything is written to the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.sources import schemas, storage

PARTITION_COLUMN = "period"


def conform_report(df: DataFrame, schema: StructType = schemas.REPORT) -> DataFrame:
    """Cast to the declared schema, in its column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- versions


def _versions(spark: SparkSession, path: str) -> list[str]:
    """File names of the table's versions, oldest first."""
    return [n for n in storage.file_names(spark, f"{path}/versions") if not n.startswith((".", "_"))]


def _week_folders(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[str]]:
    """The number of a version (by default the newest) and the week folders it lists."""
    names = _versions(spark, path)
    number = len(names) if version is None else version
    if not 1 <= number <= len(names):
        raise FileNotFoundError(f"no such version of the report table {path}: {number}")
    return number, json.loads(storage.read_text(spark, f"{path}/versions/{names[number - 1]}"))


def _publish(spark: SparkSession, path: str, number: int, folders: Sequence[str]) -> None:
    """Make these week folders the table's version of that number, in one step."""
    storage.write_text_once(spark, f"{path}/versions/{number:08d}.json", json.dumps(sorted(folders)))


def _write_weeks(rows: DataFrame, path: str) -> list[str]:
    """Write rows as new week folders, which no version lists yet; returns the folders."""
    commit = f"weeks/commit=c{uuid.uuid4().hex}"
    rows.write.partitionBy(PARTITION_COLUMN).parquet(f"{path}/{commit}")
    names = storage.file_names(rows.sparkSession, f"{path}/{commit}")
    return [f"{commit}/{n}" for n in names if n.startswith(f"{PARTITION_COLUMN}=")]


def _replace_weeks(rows: DataFrame, path: str) -> int:
    """Commit rows in place of all stored rows of their weeks; returns how many weeks."""
    spark = rows.sparkSession
    number, folders = _week_folders(spark, path)
    new = _write_weeks(rows, path)
    weeks = {f.rsplit("/", 1)[1] for f in new}
    _publish(spark, path, number + 1, [f for f in folders if f.rsplit("/", 1)[1] not in weeks] + new)
    return len(weeks)


# ---------------------------------------------------------------- create, read, append


def read_report_table(
    spark: SparkSession, path: str, schema: StructType = schemas.REPORT, *, version: int | None = None
) -> DataFrame:
    """The table under its declared schema, ``period`` as text; by default as it is now,
    else as the given commit (from 1) left it."""
    _, folders = _week_folders(spark, path, version)
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", f"{path}/weeks")
    return reader.parquet(*(f"{path}/{f}" for f in folders)).select(*schema.names)


def ensure_report_table(spark: SparkSession, path: str) -> bool:
    """Create the table, empty, if it is absent. Returns True when it was created."""
    if _versions(spark, path):
        return False
    _publish(spark, path, 1, [])
    return True


def register_report_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the table at ``path``, created if absent, queryable as ``name`` in this session,
    as it is now. Register it again to see later commits."""
    ensure_report_table(spark, path)
    read_report_table(spark, path).createOrReplaceTempView(name)


def append_report(
    spark: SparkSession, batch: DataFrame, path: str, schema: StructType = schemas.REPORT
) -> None:
    """Create the table if needed and append the batch under the declared schema."""
    ensure_report_table(spark, path)
    number, folders = _week_folders(spark, path)
    _publish(spark, path, number + 1, folders + _write_weeks(conform_report(batch, schema), path))


def import_report_export(
    spark: SparkSession, export: DataFrame, path: str, schema: StructType = schemas.REPORT
) -> None:
    """Load rows of an existing report export into a new table at ``path``."""
    if storage.path_exists(spark, path):
        raise FileExistsError(f"report table already exists: {path}")
    _publish(spark, path, 1, _write_weeks(conform_report(export, schema), path))


# ---------------------------------------------------------------- merge and rewrite


def without_keys(rows: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """rows whose values of ``keys`` together are no row of batch; null matches null."""
    found = batch.select(*(F.col(k).alias(f"_k_{k}") for k in keys)).distinct()
    same = [rows[k].eqNullSafe(found[f"_k_{k}"]) for k in keys]
    return rows.join(found, same, "left_anti")


def surviving_rows(stored: DataFrame, batch: DataFrame, *, per_week: bool = False) -> DataFrame:
    """Stored rows a merge of ``batch`` keeps.

    By default a stored row goes when its week is one of the batch's weeks and its
    product is one of the batch's products (all stored sellers of a re-reported
    product go; products missing from the batch stay). With ``per_week`` the product
    must be in the batch for that same week, which is what merging several weekly
    runs one after another leaves. Product keys match exactly; null matches null.
    """
    if per_week:
        return without_keys(stored, batch, ["period", "product_id"])
    periods = batch.select(F.col("period").alias("_k_period")).distinct()
    products = batch.select(F.col("product_id").alias("_k_product")).distinct()
    in_weeks = stored.join(periods, stored["period"] == periods["_k_period"], "left_semi")
    other_weeks = stored.join(periods, stored["period"] == periods["_k_period"], "left_anti")
    kept = in_weeks.join(
        products, in_weeks["product_id"].eqNullSafe(products["_k_product"]), "left_anti"
    )
    return other_weeks.unionByName(kept)


def _merge(spark: SparkSession, batch: DataFrame, path: str, schema: StructType, survivors) -> int:
    ensure_report_table(spark, path)
    with storage.briefly_staged(conform_report(batch, schema), "report-batch") as staged:
        # One row per report week: bounded by the weeks in the batch.
        weeks = [r[0] for r in staged.select("period").distinct().collect()]
        if not weeks:
            return 0
        stored = read_report_table(spark, path, schema).where(F.col("period").isin(weeks))
        return _replace_weeks(survivors(stored, staged).unionByName(staged), path)


def replace_report_keys(
    spark: SparkSession, batch: DataFrame, path: str, *, per_week: bool = False
) -> int:
    """Merge a batch into the table: drop the stored rows it replaces, then add it.

    Survivors of the touched weeks and the batch are written anew and take the place of
    those weeks in one commit. An empty batch changes nothing. Applying the same batch
    twice equals applying it once. Returns the number of weeks rewritten.
    """
    return _merge(spark, batch, path, schemas.REPORT, lambda s, b: surviving_rows(s, b, per_week=per_week))


def replace_market_keys(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Merge a batch into a table of several markets. A stored row goes only if the batch has
    its marketplace, reporting range, week and product, so that markets never touch each
    other's rows. Otherwise as :func:`replace_report_keys`."""
    keys = ["marketplace", "reporting_range", "period", "product_id"]
    return _merge(spark, batch, path, schemas.MARKET_REPORT, lambda s, b: without_keys(s, b, keys))


def rewrite_weeks(spark: SparkSession, path: str, affected: DataFrame, fix) -> int:
    """Rewrite, in one commit, the weeks of the table where ``affected`` holds rows.

    ``fix`` maps the stored rows of those weeks to their new rows, at least one a week.
    Returns the number of weeks rewritten; nothing is written when no week is affected.
    """
    weeks = [r[0] for r in affected.select("period").distinct().collect()]
    if not weeks:
        return 0
    stored = read_report_table(spark, path).where(F.col("period").isin(weeks))
    return _replace_weeks(conform_report(fix(stored)), path)
