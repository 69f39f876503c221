"""Who teaches and where: room double bookings and instructor loads.

Both read fields the other reports ignore (meeting days, instructor), taken
from the raw line with the same comma split as the parser, so parsing stays
one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatplan.functions.columns import token
from seatplan.operators.cleaning import clean_schedule
from seatplan.operators.parsing import split_fields

# Positions (0-based) of the meeting days and the instructor in a line.
DAYS, INSTRUCTOR = 6, 8


def _class_nbr():
    return F.substring_index(F.col("value"), ",", 1).alias("class_nbr")


def room_double_bookings(parsed_with_value: DataFrame) -> DataFrame:
    """Rooms holding two or more sections at once.

    Lines kept by profile utilization whose location names a room (a hall
    and a room token) are grouped by semester, location, days and time slot;
    a group with two or more distinct class numbers is a conflict. One row
    per section in a conflict: ``semester, location, days, time_slot,
    class_nbr, lines, sections`` (lines of that section in the group,
    distinct sections in the group).

    Lines collapse to one row per (group, section) on every partition before
    the shuffle; a window then counts those rows per group, so the lines are
    scanned once and no pairs of sections are formed.
    """
    kept = clean_schedule(parsed_with_value, "utilization").filter(token("location", 1) != "")
    fields = split_fields("value")
    rows = kept.select(
        "semester", "location", F.get(fields, DAYS).alias("days"), "time_slot", _class_nbr()
    ).filter(F.col("days").isNotNull() & (F.col("days") != ""))
    group = ["semester", "location", "days", "time_slot"]
    per_section = rows.groupBy(*group, "class_nbr").agg(F.count(F.lit(1)).alias("lines"))
    sections = F.count(F.lit(1)).over(Window.partitionBy(*group))
    return per_section.withColumn("sections", sections).filter("sections >= 2").select(
        *group, "class_nbr", "lines", "sections"
    )


def instructor_load_by_term(parsed_with_value: DataFrame) -> DataFrame:
    """Teaching load per instructor and semester (profile fit).

    ``instructor, semester, sections, lines, enrolled, capacity``: distinct
    class numbers, kept lines, and summed students and seats. A section that
    has several lines (re-exports, further meetings) counts once in the sums,
    with its largest figures. Placeholder
    names such as 'Staff' are kept as they are; sections are added up first, so a name on a third of all lines still spreads
    over many tasks.
    """
    kept = clean_schedule(parsed_with_value, "fit")
    fields = split_fields("value")
    rows = kept.select(
        F.get(fields, INSTRUCTOR).alias("instructor"), "semester", _class_nbr(),
        F.col("enrolled").cast("long").alias("enrolled"), F.col("capacity").cast("long").alias("capacity"),
    )
    per_section = rows.groupBy("instructor", "semester", "class_nbr").agg(
        F.count(F.lit(1)).alias("lines"), F.max("enrolled").alias("enrolled"), F.max("capacity").alias("capacity")
    )
    return per_section.groupBy("instructor", "semester").agg(
        F.count(F.lit(1)).alias("sections"),
        F.sum("lines").alias("lines"),
        F.sum("enrolled").alias("enrolled"),
        F.sum("capacity").alias("capacity"),
    )
