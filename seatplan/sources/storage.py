"""Versioned tables on plain files.

A rerun of a load must replace the table, yet the library never deletes a
folder it was handed. So every load writes a complete new version
``<table>/version=<time>-<id>/`` and readers take the newest version whose
write committed (Spark's ``_SUCCESS`` marker). Old versions stay until the
owner of the folder removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def uri_path(spark: SparkSession, path: str) -> str:
    """The absolute path within its file system, without scheme and host."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toUri().getPath().rstrip("/")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def new_version_id(newest: str | None) -> str:
    """A version id that sorts after the folder ``newest``, even if the clock was set back."""
    number = max(int(time.time() * 1000), _batch_of(newest) + 1 if newest else 0)
    return f"{number:015d}-{uuid.uuid4().hex[:8]}"


def batch_version_id(batch_id: int) -> str:
    """A version id that sorts by streaming batch number; two attempts at the
    same batch get distinct ids."""
    return f"{batch_id:015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None,
                  version_id: str | None = None) -> str:
    """Writes ``df`` as a new complete version of ``table``; returns its folder."""
    version_id = version_id or new_version_id(current_version(df.sparkSession, table))
    folder = f"{table.rstrip('/')}/{VERSION_PREFIX}{version_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def _versions(spark: SparkSession, table: str) -> list[str]:
    root = table.rstrip("/")
    return [f"{root}/{name}" for name in subfolders(spark, root) if name.startswith(VERSION_PREFIX)]


def _committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Folders of all committed versions, oldest first."""
    return [f for f in _versions(spark, table) if _committed(spark, f)]


def current_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Folder of the newest committed version, or None; optionally only of batches before ``before``.

    The newest folders are looked at first, so old versions cost nothing."""
    newest_first = reversed(_versions(spark, table))
    return next((f for f in newest_first if (before is None or _batch_of(f) < before) and _committed(spark, f)), None)


def _batch_of(folder: str) -> int:
    return int(folder.rsplit("/", 1)[-1][len(VERSION_PREFIX):].split("-", 1)[0])


def batch_versions(spark: SparkSession, table: str, before: int | None = None, after: int = -1) -> list[str]:
    """For a table written one version per streaming batch: one committed
    folder per batch number (any one when a retried batch committed twice;
    a batch's attempts hold the same rows), optionally only batches before
    ``before`` and after ``after``."""
    chosen: dict[int, str] = {}
    for folder in _versions(spark, table):
        b = _batch_of(folder)
        if b > after and (before is None or b < before) and _committed(spark, folder):
            chosen[b] = folder
    return [chosen[b] for b in sorted(chosen)]


SNAPSHOT_PREFIX = "snapshot="


def _snapshot(spark: SparkSession, table: str, before: int | None = None) -> tuple[int, str | None]:
    """The newest whole copy of a table of changes and the batch it ends with (-1: none)."""
    for name in reversed(subfolders(spark, table)):
        if name.startswith(SNAPSHOT_PREFIX):
            last = int(name[len(SNAPSHOT_PREFIX):].split("-", 1)[0])
            if (before is None or last < before) and _committed(spark, f"{table}/{name}"):
                return last, f"{table}/{name}"
    return -1, None


def added_before(spark: SparkSession, table: str, batch_id: int) -> list[str]:
    """Folders that together hold all rows that batches before ``batch_id`` added with ``add_rows``."""
    done, snapshot = _snapshot(spark, table, before=batch_id)
    return ([snapshot] if snapshot else []) + batch_versions(spark, table, before=batch_id, after=done)


def add_rows(rows: DataFrame, table: str, batch_id: int, snapshot_every: int = 100) -> None:
    """Adds a batch's rows to a table whose batches never change each other's rows.

    Every ``snapshot_every`` batches all rows are written together once, so that
    ``added_before`` never names more folders than that.
    """
    spark = rows.sparkSession
    write_version(rows, table, version_id=batch_version_id(batch_id))
    if (batch_id + 1) % snapshot_every == 0:
        so_far = spark.read.schema(rows.schema).parquet(*added_before(spark, table, batch_id + 1))
        so_far.write.parquet(f"{table}/{SNAPSHOT_PREFIX}{batch_version_id(batch_id)}")


def read_latest(spark: SparkSession, table: str, key: str, schema: StructType) -> DataFrame:
    """The newest row per ``key`` of a table to which each streaming batch adds the rows it changed."""
    table = table.rstrip("/")
    done, snapshot = _snapshot(spark, table)
    changes = batch_versions(spark, table, after=done)
    rows = spark.read.schema(schema).parquet(snapshot) if snapshot else spark.createDataFrame([], schema)
    if not changes:
        return rows
    changed = spark.read.schema(schema).parquet(*changes).withColumn("_from", F.col("_metadata.file_path"))
    batch = F.regexp_extract("_from", f"/{VERSION_PREFIX}([0-9]+)-[^/]*/[^/]*$", 1).cast("long")
    both = rows.withColumn("_batch", F.lit(-1).cast("long")).unionByName(changed.withColumn("_batch", batch).drop("_from"))
    newest = both.groupBy(key).agg(F.max_by(F.struct(*schema.names), "_batch").alias("_row"))
    return newest.select("_row.*")


def write_changes(rows: DataFrame, table: str, batch_id: int, key: str, snapshot_every: int = 100) -> None:
    """Adds the rows that a batch changed, and no others.

    Every ``snapshot_every`` batches the whole table is written once, so that
    readers never open more batches than that.
    """
    spark, table = rows.sparkSession, table.rstrip("/")
    write_version(rows, table, version_id=batch_version_id(batch_id))
    if (batch_id + 1) % snapshot_every == 0:
        read_latest(spark, table, key, rows.schema).write.parquet(f"{table}/{SNAPSHOT_PREFIX}{batch_version_id(batch_id)}")


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame:
    folder = current_version(spark, table)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {table}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)
