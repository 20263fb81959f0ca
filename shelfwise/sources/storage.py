"""Where jobs keep their tables: the shared folder named by ``spark.checkpoint.dir``.

Jobs that stage data, record progress or write tables put them under the session's
checkpoint folder, which on a cluster is shared storage every executor can reach.
Only a local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (for example "
            "on HDFS or an object store) so that staged tables survive executor loss"
        )
    folder = tempfile.mkdtemp(prefix="shelfwise-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hadoop_conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if it is absent."""
    fs, jpath = _fs_and_path(spark, folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(jpath)) if fs.exists(jpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, such as a table's list of folders."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole, by a rename, and replaces no other."""
    folder, name = path.rsplit("/", 1)
    fs, draft = _fs_and_path(spark, f"{folder}/.{name}-{uuid.uuid4().hex[:12]}")
    _, target = _fs_and_path(spark, path)
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"another writer was first: {path}")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end within the block remove their shuffle files then, not at some later
    garbage collection. For results that are written or fetched once."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def brief_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder path for the length of a ``with`` block. The folder is removed at its
    end, so nothing lazy that reads it may leave the block."""
    folder = new_folder(spark, name)
    try:
        yield folder
    finally:
        fs, jpath = _fs_and_path(spark, folder)
        fs.delete(jpath, True)


@contextmanager
def briefly_staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written once and read back, for the length of a ``with`` block. The folder is
    removed at its end, so nothing lazy may leave the block."""
    with brief_folder(df.sparkSession, name) as folder:
        df.write.parquet(folder)
        yield df.sparkSession.read.schema(df.schema).parquet(folder)


def written_in_parts(rows: DataFrame, key: str, step: Callable[[DataFrame], DataFrame], folder: str, parts: int = 4) -> DataFrame:
    """``step(rows)`` written to the folder and read back, for a step that handles the rows
    of each key apart from all others.

    One part of the keys follows another, so that only a part of the step's shuffle files is
    on disk at a time. ``rows`` is read once for each part and must give the same rows then.
    """
    spark = rows.sparkSession
    with shuffles_removed(spark):
        for part in range(parts):
            done = step(rows.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part))
            done.write.mode("append").parquet(folder)
    return spark.read.schema(done.schema).parquet(folder)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared folder and read it back.

    Later steps then share one computation, and a lost executor costs them a read only.
    """
    folder = new_folder(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
