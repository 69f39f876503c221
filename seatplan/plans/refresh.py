"""Utilization figures kept in step with corrected export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatplan.operators.parsing import parse_schedule_lines
from seatplan.operators.utilization import totals_by_hall_semester, utilization_by_hall_year
from seatplan.sources import deliveries, storage


def refresh_utilization(spark: SparkSession, exports: str, report: str) -> DataFrame:
    """Stores utilization by hall and year over the delivered ``exports`` as the ``report``'s new version."""
    lines = deliveries.delivered_lines(spark, exports)
    figures = utilization_by_hall_year(totals_by_hall_semester(parse_schedule_lines(lines)))
    return spark.read.parquet(storage.write_version(figures, report))


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Halls and years whose students or seats differ; a side that lacks the hall and year is null."""
    side = lambda df, name: df.select("hall", "year", F.col("enrolled").alias(f"enrolled_{name}"),
                                      F.col("capacity").alias(f"capacity_{name}"))
    both = side(before, "before").join(side(after, "after"), ["hall", "year"], "full")
    same = F.col("enrolled_before").eqNullSafe(F.col("enrolled_after")) & F.col("capacity_before").eqNullSafe(F.col("capacity_after"))
    return both.filter(~same)


def corrected_exports_refresh(lines: DataFrame, files: DataFrame, exports: str, report: str) -> DataFrame:
    """Takes in ``files`` delivered again with ``lines``, refreshes the report and lists what changed in it."""
    spark = lines.sparkSession
    before = storage.read_current(spark, report)
    deliveries.deliver(lines, files, exports)
    return changed_figures(before, refresh_utilization(spark, exports, report))
