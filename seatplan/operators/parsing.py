"""Turning raw export lines into typed schedule fields.

A line is split at every comma, quotes are not honoured, and trailing empty
fields are dropped, which is how the schedule reports have always read their
exports. Nothing is dropped or repaired here; cleaning is a separate step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.functions.columns import hall_of, strict_int, year_of

# Positions (0-based) of the fields the reports use.
SEMESTER, DEPT, LOCATION, TIME_SLOT, ENROLLED, CAPACITY = 3, 4, 5, 7, 9, 10

PARSED_COLUMNS = [
    "file_name",
    "line_no",
    "n_fields",
    "semester",
    "dept",
    "location",
    "time_slot",
    "enrolled",
    "capacity",
    "capacity_raw",
    "year",
    "hall",
]


def split_fields(value: str = "value"):
    """Fields of a line: split at commas after removing trailing commas, so
    trailing empty fields vanish. An empty line has one empty field."""
    return F.split(F.expr(f"trim(TRAILING ',' FROM {value})"), ",", -1)


def parse_schedule_lines(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """Typed fields of every line, one output row per input row.

    Output columns: file_name, line_no, n_fields, semester, dept, location,
    time_slot, enrolled, capacity, capacity_raw, year, hall (plus value when
    ``keep_value``). A field beyond the line's end is null; enrolled,
    capacity and year are null unless their text is a strict integer.

    The typed fields are produced by a one-row generator (``inline`` of a
    one-element array), which makes each line's split happen exactly once:
    without it the optimizer substitutes the split into every later filter
    and evaluates it again for each rule.
    """
    f = split_fields().alias("_f")
    fields = lines.select(*(["value"] if keep_value else []), "file_name", "line_no", f)
    g = F.col("_f")
    semester = F.get(g, SEMESTER)
    location = F.get(g, LOCATION)
    typed = F.struct(
        F.size(g).alias("n_fields"),
        semester.alias("semester"),
        F.get(g, DEPT).alias("dept"),
        location.alias("location"),
        F.get(g, TIME_SLOT).alias("time_slot"),
        strict_int(F.get(g, ENROLLED)).alias("enrolled"),
        strict_int(F.get(g, CAPACITY)).alias("capacity"),
        F.get(g, CAPACITY).alias("capacity_raw"),
        year_of(semester).alias("year"),
        hall_of(location).alias("hall"),
    )
    return fields.select(
        *(["value"] if keep_value else []), "file_name", "line_no", F.inline(F.array(typed))
    )
