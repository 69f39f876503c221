"""Space reports: seats offered per hall, idle hall-slots, under-used and
over-filled sections. Each function takes the parsed schedule and applies
its own cleaning profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.functions.columns import ratio_pct
from seatplan.operators import trends
from seatplan.operators.cleaning import clean_schedule, kept_expr

UNDERUSED_SLACK = 15
OVERFILLED_SLACK = 0


def capacity_by_hall_year(parsed: DataFrame) -> DataFrame:
    """``hall, year, capacity``: seats offered, one room counted per section
    held in it (profile capacity)."""
    kept = clean_schedule(parsed, "capacity")
    return kept.groupBy("hall", "year").agg(F.sum(F.col("capacity").cast("long")).alias("capacity"))


def enrollment_by_hall_slot(parsed: DataFrame) -> DataFrame:
    """``hall, time_slot, enrolled`` over all years (profile slot)."""
    kept = clean_schedule(parsed, "slot")
    return kept.groupBy("hall", "time_slot").agg(
        F.sum(F.col("enrolled").cast("long")).alias("enrolled")
    )


def idle_hall_slots(parsed: DataFrame) -> DataFrame:
    """Hall-slot pairs with sections scheduled but zero students in total."""
    return enrollment_by_hall_slot(parsed).filter(F.col("enrolled") == 0).select("hall", "time_slot")


def idle_halls_by_slot(parsed: DataFrame) -> DataFrame:
    """``time_slot, idle_halls``; slots with no idle hall are absent."""
    return idle_hall_slots(parsed).groupBy("time_slot").agg(F.count(F.lit(1)).alias("idle_halls"))


def hall_slot_enrollment_by_year(parsed: DataFrame) -> DataFrame:
    """``hall, time_slot, year, enrolled`` (profile slot, year present)."""
    kept = clean_schedule(parsed, "slot").filter(F.col("year").isNotNull())
    return kept.groupBy("hall", "time_slot", "year").agg(
        F.sum(F.col("enrolled").cast("long")).alias("enrolled")
    )


def idle_hall_slots_by_year(parsed: DataFrame) -> DataFrame:
    return (
        hall_slot_enrollment_by_year(parsed)
        .filter(F.col("enrolled") == 0)
        .select("hall", "time_slot", "year")
    )


def section_seat_gaps(parsed: DataFrame) -> DataFrame:
    """Empty seats and students over capacity of each line kept by profile fit."""
    kept = clean_schedule(parsed, "fit")
    cap = F.col("capacity").cast("long")
    enr = F.col("enrolled").cast("long")
    return kept.select(
        "file_name", "line_no", "hall",
        (cap - enr).alias("empty_seats"),
        (enr - cap).alias("excess_students"),
    )


def underused_sections_by_hall(parsed: DataFrame, slack: int = UNDERUSED_SLACK) -> DataFrame:
    """``hall, sections``: lines with more than ``slack`` empty seats."""
    gaps = section_seat_gaps(parsed)
    return gaps.filter(F.col("empty_seats") > slack).groupBy("hall").agg(
        F.count(F.lit(1)).alias("sections")
    )


def overfilled_sections_by_hall(parsed: DataFrame, slack: int = OVERFILLED_SLACK) -> DataFrame:
    """``hall, sections``: lines enrolled more than ``slack`` beyond capacity."""
    gaps = section_seat_gaps(parsed)
    return gaps.filter(F.col("excess_students") > slack).groupBy("hall").agg(
        F.count(F.lit(1)).alias("sections")
    )


def hall_capacity_yoy(parsed: DataFrame) -> DataFrame:
    """``hall, from_year, to_year, pair_label, delta``; labels '<hall>::<y> - <hall>::<y+1>'."""
    return trends.year_over_year(capacity_by_hall_year(parsed), "hall", "capacity", sep="::")


def hall_capacity_running_extremes(parsed: DataFrame) -> DataFrame:
    deltas = hall_capacity_yoy(parsed).select("hall", "from_year", "pair_label", "delta")
    return trends.running_extremes(deltas)


def hall_capacity_extremes(parsed: DataFrame) -> DataFrame:
    return trends.extremes(hall_capacity_yoy(parsed))


def hall_active_year_runs(parsed: DataFrame) -> DataFrame:
    """Unbroken runs of years with seats offered, per hall."""
    return trends.active_year_runs(capacity_by_hall_year(parsed), "hall", "capacity")


def hall_space_summary(parsed: DataFrame) -> DataFrame:
    """One row per hall combining its seats offered, own utilization, under-used
    and over-filled sections and idle slots; each part keeps its own profile.

    All parts come from one aggregate per hall and time slot, so the lines are
    read once. A hall that no part mentions has no row.
    """
    enrolled, capacity = F.col("enrolled").cast("long"), F.col("capacity").cast("long")
    seated = lambda profile, what: F.sum(F.when(kept_expr(profile), what))
    per_slot = parsed.groupBy("hall", "time_slot").agg(
        seated("capacity", capacity).alias("seats_offered"),
        seated("utilization", enrolled).alias("enrolled"),
        seated("utilization", capacity).alias("capacity"),
        seated("slot", enrolled).alias("in_slot"),
        F.count_if(kept_expr("fit") & (capacity - enrolled > UNDERUSED_SLACK)).alias("underused_sections"),
        F.count_if(kept_expr("fit") & (enrolled - capacity > OVERFILLED_SLACK)).alias("overfilled_sections"),
    )
    sums = ["seats_offered", "enrolled", "capacity", "underused_sections", "overfilled_sections"]
    per_hall = per_slot.groupBy("hall").agg(
        *[F.sum(c).alias(c) for c in sums], F.count_if(F.col("in_slot") == 0).alias("idle_slots")
    )
    return per_hall.filter(
        "seats_offered IS NOT NULL OR capacity IS NOT NULL OR underused_sections + overfilled_sections + idle_slots > 0"
    ).select(
        "hall", "seats_offered", ratio_pct("enrolled", "capacity").alias("utilization_pct"),
        "underused_sections", "overfilled_sections", "idle_slots",
    )
