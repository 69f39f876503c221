"""Alerts for sections that fill up while registration is open.

The feed is read as a stream. Each batch publishes the sections that are full for
the first time, and corrects earlier alerts where a late event turns out to have been
the first. Only full events are remembered: their ids, so that a redelivery
counts once, and the earliest one of each section.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatplan.sources import storage
from seatplan.streaming.feed import FEED_SCHEMA, feed_stream

FIRST = ["event_time", "event_id", "semester", "dept", "enrolled", "capacity"]
ALERT_SCHEMA = T.StructType(
    [FEED_SCHEMA["class_nbr"], FEED_SCHEMA["event_id"], T.StructField("full_at", T.TimestampType())]
    + [FEED_SCHEMA[c] for c in FIRST[2:]]
    + [T.StructField("full_events", T.LongType())]
)


def is_full() -> Column:
    """True for events after which a section has seats and none of them is free."""
    return (F.col("op") == "upsert") & (F.col("capacity") > 0) & (F.col("enrolled") >= F.col("capacity"))


def full_sections(events: DataFrame) -> DataFrame:
    """Per section its earliest full event and the number of full events, for tables and streams."""
    per_section = events.filter(is_full()).dropDuplicates(["event_id"]).groupBy("class_nbr").agg(
        F.min(F.struct(*FIRST)).alias("first"), F.count(F.lit(1)).alias("full_events"))
    return per_section.select("class_nbr", "first.event_id", F.col("first.event_time").alias("full_at"),
                              *[f"first.{c}" for c in FIRST[2:]], "full_events")


def full_section_alerts(spark: SparkSession, feed_dir: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Takes in newly arrived feed events and returns the alerts of all sections that were ever full.

    Every batch adds the alerts it raised or changed to ``table`` as one new
    folder, which is where subscribers find them. No event is dropped for being
    late; a section that gains seats or is deleted later keeps its alert.
    """
    query = (
        full_sections(feed_stream(spark, feed_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: storage.write_changes(batch, table, batch_id, "class_nbr"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return storage.read_latest(spark, table, "class_nbr", ALERT_SCHEMA)
