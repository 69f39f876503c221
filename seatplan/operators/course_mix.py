"""What is taught and when: enrollment by course level, seat use by meeting days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatplan.functions.columns import ratio_pct, term_of
from seatplan.operators.bookings import DAYS
from seatplan.operators.cleaning import clean_schedule
from seatplan.operators.parsing import split_fields

CATALOG = 1
CATALOG_FORM = r"^([0-9]{1,9})([A-Za-z]+)\z"


def catalog_level_enrollment(parsed_with_value: DataFrame) -> DataFrame:
    """Students per year, course level and component (profile enrollment).

    A catalog entry such as 250LEC is level 200, component LEC. Entries of
    another form count under level and component null, so that a year's rows
    still add up to its enrollment."""
    kept = clean_schedule(parsed_with_value, "enrollment")
    entry = F.get(split_fields("value"), CATALOG)
    part = lambda i: F.when(entry.rlike(CATALOG_FORM), F.regexp_extract(entry, CATALOG_FORM, i))
    number = part(1).cast("int")
    return kept.select(
        "year", (number - number % 100).alias("level"), part(2).alias("component"), "enrolled"
    ).groupBy("year", "level", "component").agg(F.sum(F.col("enrolled").cast("long")).alias("enrolled"))


def days_pattern_utilization(parsed_with_value: DataFrame) -> DataFrame:
    """Students, seats and utilization per meeting-day pattern and time slot
    (profile utilization). Patterns are taken as written."""
    kept = clean_schedule(parsed_with_value, "utilization")
    sums = kept.select(
        F.get(split_fields("value"), DAYS).alias("days"), "time_slot", "enrolled", "capacity"
    ).groupBy("days", "time_slot").agg(
        F.sum(F.col("enrolled").cast("long")).alias("enrolled"), F.sum(F.col("capacity").cast("long")).alias("capacity")
    )
    return sums.withColumn("utilization_pct", ratio_pct("enrolled", "capacity"))


COURSE = ["year", "term", "dept", "catalog"]


def section_roles(parsed_with_value: DataFrame) -> DataFrame:
    """Every section of a course and term, largest first, and whether it is kept or merged into the others.

    Sections are kept until their seats hold all students of the course
    (profile fit). A section has the largest figures of its lines, and courses
    with one section are left out.
    """
    least = lambda c: F.greatest(F.max(c), F.lit(0)).cast("long").alias(c)
    sections = clean_schedule(parsed_with_value, "fit").filter("year IS NOT NULL").groupBy(
        "year", F.lower(term_of("semester")).alias("term"), "dept", F.get(split_fields("value"), CATALOG).alias("catalog"),
        F.substring_index("value", ",", 1).alias("class_nbr")).agg(least("enrolled"), least("capacity"))
    course = Window.partitionBy(*COURSE)
    larger = course.orderBy(F.col("capacity").desc(), "class_nbr").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum("capacity").over(larger), F.lit(0))
    return sections.select("*", F.count(F.lit(1)).over(course).alias("_sections"),
                           (held < F.sum("enrolled").over(course)).alias("kept")).filter("_sections > 1").drop("_sections")


def section_consolidation_plan(parsed_with_value: DataFrame) -> DataFrame:
    """Per course and term, how many of its sections would have held all its students, and the seats that frees."""
    return section_roles(parsed_with_value).groupBy(*COURSE).agg(
        F.count(F.lit(1)).alias("sections"), F.sum("enrolled").alias("enrolled"), F.sum("capacity").alias("capacity"),
        F.count_if("kept").alias("sections_needed"), F.sum(F.when(F.col("kept"), 0).otherwise(F.col("capacity"))).alias("seats_freed"))


CUBE_KEYS = ["year", "hall", "dept", "time_slot"]
LINES_PER_TASK = 100_000


def space_dashboard_cube(parsed_with_value: DataFrame) -> DataFrame:
    """Students, seats and sections for every mix of year, hall, department and time slot (profile utilization).

    A null year, hall, dept or time_slot means all its values together. All
    lines of a section meet in one task, which counts it once in each of its
    totals. A task gets about ``LINES_PER_TASK`` lines, however many there are,
    as each of them takes sixteen rows of memory.
    """
    long = lambda c: F.sum(F.col(c).cast("long")).alias(c)
    lines = clean_schedule(parsed_with_value, "utilization").select(
        *CUBE_KEYS, F.substring_index("value", ",", 1).alias("class_nbr"), "semester", "enrolled", "capacity")
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, 1 + parsed_with_value.count() // LINES_PER_TASK)
    mixes = lines.repartition(tasks, "class_nbr", "semester").withColumn(
        "mix", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_KEYS) - 1))))
    totals = mixes.select("class_nbr", "semester", "mix", "enrolled", "capacity", *[
        F.when(F.col("mix").bitwiseAND(2 ** i) > 0, F.col(c)).alias(c) for i, c in enumerate(CUBE_KEYS)])
    per_section = totals.groupBy("class_nbr", "semester", "mix", *CUBE_KEYS).agg(long("enrolled"), long("capacity"))
    cube = per_section.groupBy("mix", *CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("sections"), long("enrolled"), long("capacity")).drop("mix")
    return cube.withColumn("utilization_pct", ratio_pct("enrolled", "capacity"))
