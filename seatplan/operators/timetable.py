"""The week's timetable: which rooms are in use at each hour, and where space runs short.

An hour is a weekday and a time slot of a term. Lines come from profile slot
with a year; a line meets on each of its weekdays. Repeated lines, and several
lines of one section, count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatplan.functions.columns import hall_of, ratio_pct, term_of
from seatplan.operators.bookings import DAYS
from seatplan.operators.cleaning import clean_schedule
from seatplan.operators.parsing import split_fields
from seatplan.operators.rooms import room_per_location

WEEKDAYS = "MTWRF"
HOUR = ["year", "term", "day", "time_slot"]


def weekdays(days: Column) -> Column:
    """The distinct weekdays of a pattern such as MWF; none if it holds anything but M, T, W, R, F and S."""
    return F.when(days.rlike(f"^[{WEEKDAYS}S]+\\z"), F.array_distinct(F.split(days, ""))).otherwise(F.array().cast("array<string>"))


def _meetings(parsed_with_value: DataFrame, *more: Column) -> DataFrame:
    """Kept lines as ``year, term, days, time_slot`` with the given columns; ``days`` is still the pattern."""
    return clean_schedule(parsed_with_value, "slot").filter("year IS NOT NULL").select(
        "year", F.lower(term_of("semester")).alias("term"), F.get(split_fields("value"), DAYS).alias("days"),
        "time_slot", *more)


def _per_day(meetings: DataFrame) -> DataFrame:
    return meetings.withColumn("day", F.explode(weekdays(F.col("days")))).drop("days")


def _in_service(years: DataFrame, rooms: DataFrame, *groups: str) -> DataFrame:
    """Rooms in service per year and group. Rooms are counted by their last year
    first, so the years meet a few counts, not the inventory."""
    counted = rooms.groupBy(*groups, "retired_year").agg(F.count(F.lit(1)).alias("_n"))
    serves = F.col("retired_year").isNull() | (F.col("retired_year") >= F.col("year"))
    return years.join(counted, serves).groupBy("year", *groups).agg(F.sum("_n").alias("rooms_in_service"))


def room_use_by_week_hour(parsed_with_value: DataFrame, rooms: DataFrame) -> DataFrame:
    """Share of each hall's rooms in use at every hour of a term.

    One row per term, hall with rooms in service that year, and hour at which
    any of the term's lines meets; hours without a room of the hall in use
    stay. A room is in use if a line with students names its exact location.
    """
    # The lines shrink to places and meeting patterns before days are taken apart.
    places = _meetings(parsed_with_value, F.col("location"), (F.col("enrolled") > 0).alias("taken")).groupBy(
        "year", "term", "days", "time_slot", "location").agg(F.max("taken").alias("taken"))
    uses = _per_day(places).groupBy(*HOUR, "location").agg(F.max("taken").alias("taken"))
    hours = uses.select(*HOUR).distinct()

    inventory = room_per_location(rooms).select("location", "retired_year", hall_of("location").alias("hall"))
    halls = _in_service(hours.select("year").distinct(), inventory, "hall")
    used = (
        uses.filter("taken").join(inventory, "location")
        .filter("retired_year IS NULL OR retired_year >= year")
        .groupBy(*HOUR, "hall").agg(F.count(F.lit(1)).alias("rooms_in_use"))
    )
    grid = hours.join(halls, "year").join(used, [*HOUR, "hall"], "left").fillna(0, ["rooms_in_use"])
    return grid.select("year", "term", "hall", "day", "time_slot", "rooms_in_use", "rooms_in_service",
                       ratio_pct("rooms_in_use", "rooms_in_service").alias("use_pct"))


def _needs(parsed_with_value: DataFrame) -> DataFrame:
    """``sections`` per hour and ``size``: the seats that a section needs there."""
    number = F.substring_index("value", ",", 1).alias("section")
    lines = _meetings(parsed_with_value, number, F.col("enrolled")).groupBy(
        "year", "term", "days", "time_slot", "section").agg(F.max("enrolled").alias("enrolled"))
    sections = _per_day(lines).groupBy(*HOUR, "section").agg(F.max("enrolled").alias("size")).filter("size > 0")
    return sections.groupBy(*HOUR, "size").agg(F.count(F.lit(1)).alias("sections"))


def seating_shortage_by_hour(parsed_with_value: DataFrame, rooms: DataFrame) -> DataFrame:
    """How many sections of each hour no assignment of rooms could seat.

    A section needs as many seats as the largest enrollment of its lines at
    that hour, and a room of any hall that has them. A room that holds a large
    section holds every smaller one, so the shortage is the largest surplus,
    over all sizes, of sections that need so many seats over rooms that have
    them. It comes from running counts by size; nothing is matched.
    """
    needs = _needs(parsed_with_value)
    seats = room_per_location(rooms).filter("seats IS NOT NULL").withColumnRenamed("seats", "size")
    hours = needs.select(*HOUR).distinct()
    offers = hours.join(_in_service(hours.select("year").distinct(), seats, "size"), "year")
    sizes = needs.select(*HOUR, "size", "sections", F.lit(0).cast("long").alias("rooms")).unionByName(
        offers.select(*HOUR, "size", F.lit(0).cast("long").alias("sections"), F.col("rooms_in_service").alias("rooms")))
    # Per hour as many rows as there are sizes of sections and rooms.
    larger = Window.partitionBy(*HOUR).orderBy(F.col("size").desc())
    surplus = F.sum(F.col("sections") - F.col("rooms")).over(larger)
    return sizes.withColumn("_surplus", surplus).groupBy(*HOUR).agg(
        F.sum("sections").alias("sections"), F.sum("rooms").alias("rooms"),
        F.greatest(F.max("_surplus"), F.lit(0).cast("long")).alias("unseated"))


def rooms_needed_by_size(parsed_with_value: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rooms of each size or larger that a term needs at its busiest hour, and those in service.

    One row per term and size that a section of the term needs; ``peak_hours``
    are the hours at which so many sections meet. Sections and rooms are as in
    ``seating_shortage_by_hour``.
    """
    term = ["year", "term"]
    needs = _needs(parsed_with_value)
    sizes, hours = needs.select(*term, "size").distinct(), needs.select(*HOUR).distinct()
    larger = lambda *keys: Window.partitionBy(*keys).orderBy(F.col("size").desc())
    at_once = hours.join(sizes, term).join(needs, [*HOUR, "size"], "left").select(
        *HOUR, "size", F.sum(F.coalesce("sections", F.lit(0))).over(larger(*HOUR)).alias("needed"))
    peaks = at_once.groupBy(*term, "size", "needed").agg(F.count(F.lit(1)).alias("hours")).groupBy(*term, "size").agg(
        F.max(F.struct("needed", "hours")).alias("peak"))

    seats = room_per_location(rooms).filter("seats IS NOT NULL").withColumnRenamed("seats", "size")
    terms = sizes.select(*term).distinct()
    offers = terms.join(_in_service(terms.select("year").distinct(), seats, "size"), "year").select(
        *term, "size", F.col("rooms_in_service").alias("rooms"), F.lit(None).cast(peaks.schema["peak"].dataType).alias("peak"))
    both = peaks.select(*term, "size", F.lit(0).cast("long").alias("rooms"), "peak").unionByName(offers)
    return both.withColumn("rooms_available", F.sum("rooms").over(larger(*term))).filter("peak IS NOT NULL").select(
        *term, F.col("size").alias("seats"), F.col("peak.needed").alias("rooms_needed"),
        F.col("peak.hours").alias("peak_hours"), "rooms_available")


def room_seat_fill_by_term(parsed_with_value: DataFrame, rooms: DataFrame) -> DataFrame:
    """How many hours of a term's week each room in service is used, and how full its own seats are then.

    Sections that share a room and an hour add up. Unused rooms stay, with zeros.
    """
    section = F.substring_index("value", ",", 1).alias("section")
    lines = _meetings(parsed_with_value, section, F.col("location"), F.col("enrolled")).groupBy(
        "year", "term", "days", "time_slot", "location", "section").agg(F.max("enrolled").alias("enrolled"))
    meetings = _per_day(lines)
    hours = meetings.filter("enrolled > 0").groupBy(*HOUR, "location", "section").agg(
        F.max("enrolled").cast("long").alias("enrolled")).groupBy(*HOUR, "location").agg(F.sum("enrolled").alias("students"))
    used = hours.groupBy("year", "term", "location").agg(
        F.count(F.lit(1)).alias("hours_in_use"), F.sum("students").alias("student_hours"))
    inventory = room_per_location(rooms)
    serves = F.col("retired_year").isNull() | (F.col("retired_year") >= F.col("year"))
    # A term has a row for every room in service, so the few terms meet the inventory.
    grid = meetings.select("year", "term").distinct().join(inventory, serves)
    filled = grid.join(used, ["year", "term", "location"], "left").fillna(0, ["hours_in_use", "student_hours"])
    offered = F.when(F.col("seats") > 0, F.col("seats").cast("long") * F.col("hours_in_use"))
    return filled.select("year", "term", "room_id", "location", "seats", "hours_in_use", "student_hours",
                         ratio_pct("student_hours", offered).alias("seat_fill_pct"))
