"""Readers for the registrar tables stored as Parquet.

``tables_dir`` holds one ``<name>.parquet`` per table. Readers return lazy
DataFrames; Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatplan.sources.storage import current_version, exists

SECTION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; of one that was loaded several times, the newest version."""
    path = table_path(tables_dir, name)
    return spark.read.parquet(current_version(spark, path) or path)


def read_section_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw schedule export lines: ``value, file_name, line_no``."""
    return read_table(spark, tables_dir, "section_lines").select(
        "value", "file_name", "line_no"
    )


def read_enrollment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "enrollment_feed")


def read_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rooms")


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated export files read as plain text lines.

    The text reader honours no quotes and no header, which is how the
    reports read exports. ``file_name`` is the file's path. Lines are not
    numbered here, which would take a second read; where numbers matter, load
    the folder with ``text_exports.load_text_exports``.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value"),
        F.input_file_name().alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Schedule lines of a tables folder or, where it has no ``section_lines``
    table, of a folder of text exports at any depth."""
    stored = exists(spark, table_path(path, "section_lines"))
    return read_section_lines(spark, path) if stored else read_export_text(spark, path)
