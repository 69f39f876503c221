"""Export files stored by delivery, so that a corrected file replaces its own lines only.

Each delivery is one new version of the table and holds the delivered files'
lines and, per file, a row without text that says the file was delivered, which
also counts for files that are now empty. A delivery is there as a whole or not at
all. Readers take each file's lines from its newest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatplan.sources import storage
from seatplan.sources.tables import SECTION_LINES_SCHEMA


def deliver(lines: DataFrame, files: DataFrame, table: str) -> None:
    """Stores ``lines`` (``value, file_name, line_no``) as all that the ``files`` (``file_name``) hold from now on.

    Lines of files that are not listed are an error, as nobody would read them.
    """
    listed = files.select("file_name").distinct().withColumn("_listed", F.lit(True))
    known = F.when(F.col("_listed").isNull(), F.raise_error(F.lit("a line of a file that was not delivered")).cast("string"))
    held = lines.select("value", "file_name", "line_no").join(listed, "file_name", "left").select(
        F.coalesce(known, "value").alias("value"), "file_name", "line_no", F.lit(False).alias("is_file"))
    marks = listed.select(F.lit(None).cast("string").alias("value"), "file_name", F.lit(None).cast("long").alias("line_no"),
                          F.lit(True).alias("is_file"))
    storage.write_version(held.unionByName(marks), table, ["is_file"])


def delivered_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines of every file as last delivered: ``value, file_name, line_no``."""
    versions = storage.committed_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], SECTION_LINES_SCHEMA)
    schema = "value string, file_name string, line_no long, version string, is_file boolean"
    stored = spark.read.schema(schema).option("basePath", table).parquet(*versions)
    # One row per file; a delivery whose files have all been replaced is not read.
    newest = stored.filter("is_file").groupBy("file_name").agg(F.max("version").alias("version"))
    return stored.filter("NOT is_file").join(newest, ["file_name", "version"], "left_semi").select(
        "value", "file_name", "line_no")
