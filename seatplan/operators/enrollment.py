"""Enrollment totals and their year-over-year trends.

Every function takes the parsed schedule (``parse_schedule_lines``) and
applies its own cleaning profile. Sums are 64-bit and count every kept line,
repeats included: the exports carry no identity to de-duplicate on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatplan.functions.columns import ratio_pct, term_of
from seatplan.operators import trends
from seatplan.operators.cleaning import clean_schedule


def _total(df: DataFrame, keys: list[str], value: str = "enrolled") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(value))


def enrollment_by_year(parsed: DataFrame) -> DataFrame:
    """``year, enrolled``: students per year, all terms together (profile enrollment)."""
    return _total(clean_schedule(parsed, "enrollment"), ["year"])


def enrollment_by_dept_year(parsed: DataFrame) -> DataFrame:
    """``dept, year, enrolled``: students per raw department text and year (profile dept)."""
    return _total(clean_schedule(parsed, "dept"), ["dept", "year"])


def enrollment_by_term_year(parsed: DataFrame) -> DataFrame:
    """``term, year, enrolled``: the yearly total split by term (profile enrollment)."""
    kept = clean_schedule(parsed, "enrollment").withColumn("term", term_of("semester"))
    return _total(kept, ["term", "year"])


def enrollment_yoy(parsed: DataFrame) -> DataFrame:
    """``from_year, to_year, pair_label, delta`` for consecutive years."""
    return trends.year_over_year(enrollment_by_year(parsed), None, "enrolled")


def dept_enrollment_yoy(parsed: DataFrame) -> DataFrame:
    """``dept, from_year, to_year, pair_label, delta`` per department."""
    return trends.year_over_year(enrollment_by_dept_year(parsed), "dept", "enrolled", sep="_")


def enrollment_running_extremes(parsed: DataFrame) -> DataFrame:
    """Yearly changes with the largest rise and fall so far, in label order;
    ``*_at`` is the pair's first year, 0 before any rise or fall."""
    deltas = enrollment_yoy(parsed)
    return trends.running_extremes(deltas, at="from_year", seed_at=0)


def enrollment_extremes(parsed: DataFrame) -> DataFrame:
    """The overall largest rise and fall in total enrollment, one row."""
    return trends.extremes(enrollment_yoy(parsed), at="from_year", seed_at=0)


def dept_enrollment_running_extremes(parsed: DataFrame) -> DataFrame:
    """Department changes with the largest rise and fall so far, over all
    departments together in byte order of the pair label."""
    deltas = dept_enrollment_yoy(parsed).select("dept", "from_year", "pair_label", "delta")
    return trends.running_extremes(deltas)


def dept_enrollment_extremes(parsed: DataFrame) -> DataFrame:
    return trends.extremes(dept_enrollment_yoy(parsed))


def dept_largest_changes(parsed: DataFrame) -> DataFrame:
    """Each department's own largest rise and fall."""
    return trends.extremes_by(dept_enrollment_yoy(parsed), ["dept"])


def dept_enrollment_top_changes(parsed: DataFrame, k: int = 10) -> DataFrame:
    return trends.top_changes(
        dept_enrollment_yoy(parsed), k, ["dept", "from_year", "pair_label", "delta"]
    )


def dept_year_gaps(parsed: DataFrame) -> DataFrame:
    return trends.year_gaps(enrollment_by_dept_year(parsed), "dept")


def dept_enrollment_forecast(parsed: DataFrame) -> DataFrame:
    return trends.linear_forecast(enrollment_by_dept_year(parsed), "dept", "enrolled")


def dept_enrollment_share_by_year(parsed: DataFrame) -> DataFrame:
    """Each department's share of its year's department enrollment.

    The year total is a window sum partitioned by year over the already
    aggregated department-year rows, so no second aggregate and join."""
    by_dept = enrollment_by_dept_year(parsed)
    w = Window.partitionBy("year")
    with_total = by_dept.withColumn("year_total", F.sum("enrolled").over(w))
    return with_total.select(
        "dept", "year", "enrolled", "year_total",
        ratio_pct("enrolled", "year_total").alias("share_pct"),
    )
