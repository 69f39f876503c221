"""Seat utilization: the share of offered seats that were filled.

All ratios are ratios of sums (100 * enrolled / capacity), never means of
ratios, not capped at 100, and null when the seats sum to zero. Reports
take ``float32=True`` to print the ratio as single-precision reports do. Every
report derives from one aggregate per hall and semester, so a job that
needs several of them scans and sums the raw lines once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.functions.columns import utf8_prefix, year_of
from seatplan.operators import trends
from seatplan.operators.cleaning import clean_schedule
from seatplan.operators.steps import utilization_pct

# Years are bucketed in blocks of 64 for the two-level running sum; the
# block number preserves year order.
YEAR_BLOCK = 64


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(F.col("enrolled").cast("long")).alias("enrolled"),
        F.sum(F.col("capacity").cast("long")).alias("capacity"),
    )


def _with_pct(df: DataFrame, float32: bool = False) -> DataFrame:
    return df.withColumn("utilization_pct", utilization_pct("enrolled", "capacity", float32))


def totals_by_hall_semester(parsed: DataFrame) -> DataFrame:
    """``hall, semester, enrolled, capacity`` over lines kept by profile
    utilization; the shared base of the utilization reports."""
    return _sums(clean_schedule(parsed, "utilization"), ["hall", "semester"])


def utilization_by_hall_semester(totals: DataFrame, float32: bool = False) -> DataFrame:
    """Adds ``utilization_pct`` to the hall-semester totals."""
    return _with_pct(totals, float32)


def utilization_by_hall_year(totals: DataFrame, float32: bool = False) -> DataFrame:
    """``hall, year, enrolled, capacity, utilization_pct``, rolled up from the
    hall-semester totals; each group stands alone."""
    by_year = totals.withColumn("year", year_of("semester"))
    return _with_pct(_sums(by_year, ["hall", "year"]), float32)


def utilization_by_year(totals: DataFrame, float32: bool = False) -> DataFrame:
    """Each year's own utilization over all halls."""
    return _with_pct(_sums(totals.withColumn("year", year_of("semester")), ["year"]), float32)


def utilization_by_hall(totals: DataFrame, float32: bool = False) -> DataFrame:
    """Each hall's own utilization over all years."""
    return _with_pct(_sums(totals, ["hall"]), float32)


def utilization_by_hall_slot(parsed: DataFrame, float32: bool = False) -> DataFrame:
    """Utilization per hall and time slot over all years (profile utilization)."""
    return _with_pct(_sums(clean_schedule(parsed, "utilization"), ["hall", "time_slot"]), float32)


def cumulative_utilization_by_year(totals: DataFrame, float32: bool = False) -> DataFrame:
    """Utilization of all years up to and including each year: the running
    sums the yearly utilization report has always printed."""
    per_year = _sums(totals.withColumn("year", year_of("semester")), ["year"])
    block = F.floor(F.col("year") / F.lit(YEAR_BLOCK))
    running = trends.running_sums(per_year, "year", ["enrolled", "capacity"], block)
    return _with_pct(running.select("year", "enrolled", "capacity"), float32)


def cumulative_utilization_by_hall(totals: DataFrame, float32: bool = False) -> DataFrame:
    """Utilization of all halls sorting at or before each hall in UTF-8 byte
    order: the running sums the per-hall utilization report has always printed."""
    per_hall = _sums(totals, ["hall"])
    running = trends.running_sums(
        per_hall, "hall", ["enrolled", "capacity"], utf8_prefix("hall", trends.PREFIX_BYTES)
    )
    return _with_pct(running.select("hall", "enrolled", "capacity"), float32)


def hall_utilization_yoy(totals: DataFrame, float32: bool = False) -> DataFrame:
    """Change in a hall's utilization between consecutive years, in points;
    labels '<hall>_<y> - <hall>_<y+1>'; null when either side is null."""
    hy = utilization_by_hall_year(totals, float32)
    return trends.year_over_year(hy, "hall", "utilization_pct", sep="_")


def hall_utilization_running_extremes(totals: DataFrame, float32: bool = False) -> DataFrame:
    deltas = hall_utilization_yoy(totals, float32).select("hall", "from_year", "pair_label", "delta")
    return trends.running_extremes(deltas)


def hall_utilization_extremes(totals: DataFrame, float32: bool = False) -> DataFrame:
    return trends.extremes(hall_utilization_yoy(totals, float32))


def hall_utilization_top_changes(totals: DataFrame, k: int = 10) -> DataFrame:
    deltas = hall_utilization_yoy(totals).filter(F.col("delta").isNotNull())
    return trends.top_changes(deltas, k, ["hall", "from_year", "pair_label", "delta"])


def hall_utilization_forecast(totals: DataFrame, float32: bool = False) -> DataFrame:
    hy = utilization_by_hall_year(totals, float32)
    return trends.linear_forecast(hy, "hall", "utilization_pct")


def single_precision_reports(totals: DataFrame) -> DataFrame:
    """The three printed utilization reports in one table, in single precision.

    ``report, hall, year, enrolled, capacity, utilization_pct``; hall or year is
    null where a report has none. For comparing results with old printed reports.
    """
    reports = {
        "cumulative_by_year": cumulative_utilization_by_year(totals, True).withColumn("hall", F.lit(None).cast("string")),
        "cumulative_by_hall": cumulative_utilization_by_hall(totals, True).withColumn("year", F.lit(None).cast("int")),
        "by_hall_year": utilization_by_hall_year(totals, True),
    }
    parts = [df.select(F.lit(name).alias("report"), "hall", "year", "enrolled", "capacity",
                       F.col("utilization_pct").cast("float").alias("utilization_pct")) for name, df in reports.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def utilization_reports(parsed: DataFrame, float32: bool = False) -> dict[str, DataFrame]:
    """The five reports of a utilization run, all from one hall-semester
    aggregate: hall-semester totals, cumulative utilization by year and by
    hall, utilization per hall and year, and the hall changes with running
    extremes. Persist ``totals_by_hall_semester`` when writing several of
    them, so the raw lines are scanned once (as the utilization job does)."""
    totals = totals_by_hall_semester(parsed)
    return {
        "totals_by_hall_semester": totals,
        "cumulative_utilization_by_year": cumulative_utilization_by_year(totals, float32),
        "cumulative_utilization_by_hall": cumulative_utilization_by_hall(totals, float32),
        "utilization_by_hall_year": utilization_by_hall_year(totals, float32),
        "hall_utilization_running_extremes": hall_utilization_running_extremes(totals, float32),
    }
