"""One row per section, however many lines the exports have for it.

A section is a class number in a term. Exports repeat it when they are sent
again, corrected, or when it meets at several places or times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.functions.columns import term_of
from seatplan.operators.bookings import DAYS
from seatplan.operators.parsing import split_fields
from seatplan.operators.repair import is_lost

SECTION = ["class_nbr", "year", "term"]


def section_meetings(parsed_with_value: DataFrame) -> DataFrame:
    """One row per section and distinct place, days and time slot, over all usable lines.

    ``enrolled`` and ``capacity`` are the largest of the meeting's lines,
    ``dept`` the first in byte order, ``lines`` their number.
    """
    lines = parsed_with_value.filter(~is_lost()).select(
        F.substring_index("value", ",", 1).alias("class_nbr"), "year", F.lower(term_of("semester")).alias("term"),
        "location", F.get(split_fields("value"), F.lit(DAYS)).alias("days"), "time_slot", "dept", "enrolled", "capacity")
    return lines.groupBy(*SECTION, "location", "days", "time_slot").agg(
        F.min("dept").alias("dept"), F.max("enrolled").alias("enrolled"), F.max("capacity").alias("capacity"),
        F.count(F.lit(1)).alias("lines"))


def section_master(meetings: DataFrame) -> DataFrame:
    """Sections with their students and seats counted once; placeholder seats give way to real ones."""
    return meetings.groupBy(*SECTION).agg(
        F.min("dept").alias("dept"), F.max("enrolled").alias("enrolled"), F.max("capacity").alias("capacity"),
        F.count(F.lit(1)).alias("meetings"), F.sum("lines").alias("lines"))
