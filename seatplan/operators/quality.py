"""Data-quality and approximate summaries of the schedule exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.operators.cleaning import clean_schedule

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most lines / accuracy.
QUANTILE_ACCURACY = 10000


def repeated_schedule_lines(lines: DataFrame) -> DataFrame:
    """Raw line texts occurring in two or more rows: ``value, copies, files``.

    Grouping is on the exact text. ``files`` is an exact distinct count,
    computed by first collapsing to one row per (value, file) so that a hot
    value spreads over many tasks before the final count.
    """
    per_file = lines.groupBy("value", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_file.groupBy("value").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files")
    )
    return per_value.filter(F.col("copies") >= 2)


def approx_distinct_sections_by_year(parsed_with_value: DataFrame) -> DataFrame:
    """Per year (profile enrollment): exact kept ``lines`` and an estimate of
    distinct ``sections`` (first-field values) from a mergeable sketch."""
    kept = clean_schedule(parsed_with_value, "enrollment").select(
        "year", F.substring_index(F.col("value"), ",", 1).alias("_class")
    )
    return kept.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("_class", DISTINCT_RSD).alias("sections"),
    )


def approx_fill_rate_quantiles_by_hall(parsed: DataFrame) -> DataFrame:
    """Per hall (profile fit, capacity > 0): exact ``lines`` and sketch-based
    median and 90th percentile of enrolled / capacity."""
    kept = clean_schedule(parsed, "fit").filter(F.col("capacity") > 0)
    fill = kept.select("hall", (F.col("enrolled").cast("double") / F.col("capacity")).alias("_fill"))
    agg = fill.groupBy("hall").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("_fill", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("hall", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
