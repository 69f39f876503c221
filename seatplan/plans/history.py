"""The stored history of section states, extended as feed events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatplan.operators.feed import extended_history, feed_section_history
from seatplan.sources import storage


def extend_section_history(feed: DataFrame, table: str) -> DataFrame:
    """Adds the feed's new events to the history stored under ``table``, which
    the first call creates, and returns the whole history as stored.

    Each call writes a complete new version, so a failed call leaves readers
    with the version before, and repeating a call changes nothing."""
    spark = feed.sparkSession
    stored = storage.current_version(spark, table)
    history = extended_history(spark.read.parquet(stored), feed) if stored else feed_section_history(feed)
    return spark.read.parquet(storage.write_version(history, table))
