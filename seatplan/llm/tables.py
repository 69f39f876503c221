"""Intermediate tables of the text operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatplan.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This ends the lineage: later steps read files that every executor can
    reach, and a lost executor costs no more than its own tasks.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
