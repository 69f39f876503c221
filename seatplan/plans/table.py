"""The parsed schedule stored once as a table, so reports need not re-parse
raw text: every parsed line with a ``kept_<profile>`` flag per cleaning
profile, partitioned by year, plus a quarantine of rejected lines per
profile. A rerun writes a new complete version, which readers then use; the
earlier version is not read again and is never counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seatplan.operators.cleaning import PROFILE_NAMES, rejected_schedule_lines, with_profile_flags
from seatplan.operators.parsing import PARSED_COLUMNS, parse_schedule_lines
from seatplan.sources import storage

TABLE_COLUMNS = PARSED_COLUMNS + [f"kept_{p}" for p in PROFILE_NAMES]

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("semester", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("time_slot", T.StringType()),
        T.StructField("enrolled", T.IntegerType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("capacity_raw", T.StringType()),
        T.StructField("hall", T.StringType()),
        *[T.StructField(f"kept_{p}", T.BooleanType()) for p in PROFILE_NAMES],
        T.StructField("year", T.IntegerType()),
    ]
)


def flagged_schedule(lines: DataFrame) -> DataFrame:
    """Parsed lines with their profile flags, in table column order."""
    return with_profile_flags(parse_schedule_lines(lines)).select(*TABLE_COLUMNS)


def load_clean_schedule_table(
    spark: SparkSession, lines: DataFrame, table: str, quarantine: str
) -> DataFrame:
    """Writes the flagged schedule partitioned by year and the rejected lines
    partitioned by profile, each as a new version; returns the table as read
    back."""
    storage.write_version(flagged_schedule(lines), table, ["year"])
    rejected = rejected_schedule_lines(parse_schedule_lines(lines, keep_value=True))
    storage.write_version(rejected, quarantine, ["profile"])
    return read_clean_schedule_table(spark, table)


def read_clean_schedule_table(spark: SparkSession, table: str) -> DataFrame:
    """The current version of the stored schedule, in table column order."""
    return storage.read_current(spark, table, TABLE_SCHEMA).select(*TABLE_COLUMNS)
