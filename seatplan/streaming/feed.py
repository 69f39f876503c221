"""Structured Streaming over the registration change feed.

Feed batches land in a folder as Parquet files in arrival order and may be
replayed. The stream drops redelivered events by ``event_id`` and keeps, per
section, the latest event by (event_time, event_id) and the event count in
the checkpoint's state store; arrival order and lateness do not matter and
no event is dropped for being late. Each batch adds the sections that it changed
to the stored sections table, whose readers take a section's newest row; so a
batch writes as much as it changed, however large the table is, and replaying a
batch or restarting after a stop applies every event once.
Deleted sections stay in the stored table as tombstones (op 'delete') so an
older event arriving later cannot bring them back; readers see only
upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatplan.operators.feed import CURRENT_COLUMNS, STATE_COLUMNS, feed_hall_year_enrollment
from seatplan.sources import storage

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("class_nbr", T.LongType()),
        T.StructField("semester", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("time_slot", T.StringType()),
        T.StructField("enrolled", T.IntegerType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

STORED_COLUMNS = CURRENT_COLUMNS + ["op"]
STORED_SCHEMA = T.StructType(
    [FEED_SCHEMA["class_nbr"]]
    + [FEED_SCHEMA[c] for c in STATE_COLUMNS]
    + [
        T.StructField("last_event_id", T.LongType()),
        T.StructField("last_event_time", T.TimestampType()),
        T.StructField("events", T.LongType()),
        FEED_SCHEMA["op"],
    ]
)


def feed_stream(spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_dir)


def _section_state_stream(events: DataFrame) -> DataFrame:
    latest = F.struct(
        F.col("event_time"), F.col("event_id"), F.col("op"), *[F.col(c) for c in STATE_COLUMNS]
    )
    states = events.dropDuplicates(["event_id"]).groupBy("class_nbr").agg(
        F.max(latest).alias("_last"), F.count(F.lit(1)).alias("events")
    )
    return states


def _flatten(states: DataFrame) -> DataFrame:
    return states.select(
        "class_nbr",
        *[F.col(f"_last.{c}").alias(c) for c in STATE_COLUMNS],
        F.col("_last.event_id").alias("last_event_id"),
        F.col("_last.event_time").alias("last_event_time"),
        F.col("events").cast("long").alias("events"),
        F.col("_last.op").alias("op"),
    )


def upsert_sections(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    checkpoint: str,
    totals_table: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merges newly arrived feed events into the stored sections table and
    returns the current sections (latest event an upsert). With
    ``totals_table``, also publishes live hall-year totals after each batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        storage.write_changes(_flatten(batch).select(*STORED_COLUMNS), table, batch_id, "class_nbr")
        if totals_table:
            storage.write_version(feed_hall_year_enrollment(read_sections(spark, table)), totals_table)

    query = (
        _section_state_stream(feed_stream(spark, feed_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_sections(spark, table)


def read_sections(spark: SparkSession, table: str) -> DataFrame:
    """Current sections from the stored table, tombstones left out."""
    stored = storage.read_latest(spark, table, "class_nbr", STORED_SCHEMA)
    return stored.filter(F.col("op") == "upsert").select(*CURRENT_COLUMNS)
