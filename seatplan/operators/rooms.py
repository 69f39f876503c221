"""Reports that join schedule lines with the room inventory.

Lines name rooms only by location text. Counts per room join on the exact
text; finding the room that a text means, and knowing whether a room is taken,
also accept texts that differ in case or blanks only. The joins carry no
broadcast hints: Spark sees the inventory's size in its file and decides.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatplan.functions.columns import hall_of, ratio_pct, term_of
from seatplan.operators.cleaning import clean_schedule, kept_expr, rule_exprs
from seatplan.session import fresh_dir


def place_of(location: str | Column) -> Column:
    """A location in lower case with single blanks: equal for texts that mean one room."""
    text = F.col(location) if isinstance(location, str) else location
    return F.lower(F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r\u00A0]+", " ")))


def room_per_location(rooms: DataFrame) -> DataFrame:
    """One room per location text: the row with the greatest room_id."""
    latest = rooms.groupBy("location").agg(
        F.max(F.struct("room_id", "seats", "retired_year", "building")).alias("_r")
    )
    return latest.select(
        "location",
        F.col("_r.room_id").alias("room_id"),
        F.col("_r.seats").alias("seats"),
        F.col("_r.retired_year").alias("retired_year"),
        F.col("_r.building").alias("building"),
    )


def sections_exceeding_room_seats(parsed: DataFrame, rooms: DataFrame) -> DataFrame:
    """Lines (profile fit) whose capacity exceeds the seats of their room."""
    kept = clean_schedule(parsed, "fit").select(
        "file_name", "line_no", "location", "capacity", "enrolled"
    )
    room = room_per_location(rooms).filter(F.col("seats").isNotNull())
    joined = kept.join(room.select("location", "room_id", "seats"), "location", "inner")
    return joined.filter(F.col("capacity") > F.col("seats")).select(
        "file_name", "line_no", "location", "room_id", "seats", "capacity", "enrolled"
    )


def unscheduled_rooms_by_year(parsed: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rooms in service in a year that no line kept by profile capacity used.

    Years are the distinct years of the kept lines; the in-service grid is a
    join of the room list with that small year list on the service
    condition, and used rooms are removed with an anti-join on
    (year, location)."""
    kept = clean_schedule(parsed, "capacity").select("year", "location")
    used = kept.groupBy("year", "location").agg(F.count(F.lit(1)).alias("_n")).select("year", "location")
    years = used.select("year").distinct()
    inventory = rooms.select("room_id", "location", "seats", "retired_year")
    in_service = F.col("retired_year").isNull() | (F.col("retired_year") >= F.col("year"))
    grid = years.join(inventory, in_service, "inner")
    return grid.join(used, ["year", "location"], "left_anti").select(
        "year", "room_id", "location", "seats"
    )


def room_of_each_location(parsed: DataFrame, rooms: DataFrame) -> DataFrame:
    """The inventory room each location text means: ``location, lines, match, room_id``.

    ``match`` is 'exact', 'alike' (equal but for case and blanks) or 'none'. Of
    several rooms the greatest room_id counts. Only lines with all 11 fields
    are read, as a location may sit elsewhere in others.
    """
    texts = parsed.filter(F.col("n_fields") == 11).groupBy("location").agg(F.count(F.lit(1)).alias("lines"))
    exact = rooms.groupBy("location").agg(F.max("room_id").alias("_exact"))
    alike = rooms.groupBy(place_of("location").alias("_place")).agg(F.max("room_id").alias("_alike"))
    found = texts.join(exact, "location", "left").withColumn("_place", place_of("location")).join(alike, "_place", "left")
    match = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_alike").isNotNull(), "alike").otherwise("none")
    return found.select("location", "lines", match.alias("match"), F.coalesce("_exact", "_alike").alias("room_id"))


UNDERUSED_SLACK = 15
HOUR = ["year", "term", "time_slot"]
NO_LIMIT = 2**31 - 1


def _room_uses(parsed_with_value: DataFrame, slack: int) -> DataFrame:
    """One row per section, hour and place, with the line that asks for a move, if any."""
    enrolled, capacity = F.col("enrolled"), F.col("capacity").cast("long")
    reason = F.when(enrolled > capacity, "overfilled").when(capacity - enrolled > slack, "underused")
    number = F.substring_index("value", ",", 1)
    wants = kept_expr("fit") & ~rule_exprs()["unknown_slot"] & (enrolled > 0) & reason.isNotNull()
    line = F.struct("enrolled", "file_name", "line_no", "capacity", "semester", "time_slot", "location",
                    reason.alias("reason"))
    return (
        parsed_with_value.filter("year IS NOT NULL AND location IS NOT NULL AND time_slot IS NOT NULL")
        .groupBy(
            "year", F.lower(term_of("semester")).alias("term"), "time_slot", place_of("location").alias("place"),
            F.when(number != "", number).otherwise(F.concat_ws(":", "file_name", "line_no")).alias("section"),
        )
        .agg(F.max(F.when(wants, line)).alias("line"))
    )


def match_rooms(needs: list, rooms: list) -> list[tuple]:
    """Seat as many sections as possible, each in a room of its own.

    ``needs`` holds (least, most, sections): so many sections take a room of
    ``least`` to ``most`` seats. Going through the rooms by size, each goes to
    the fitting section whose ``most`` is smallest, as that one runs out of
    rooms first; no other choice seats more.
    """
    needs, waiting, placed = sorted(needs, reverse=True), [], []
    for seats, room_id, location in sorted(rooms):
        while needs and needs[-1][0] <= seats:
            least, most, sections = needs.pop()
            heappush(waiting, [most, least, sections, 0])
        while waiting and waiting[0][0] < seats:
            heappop(waiting)
        if waiting:
            need = waiting[0]
            need[3] += 1
            placed.append((need[1], need[0], need[3], seats, room_id, location))
            if need[3] == need[2]:
                heappop(waiting)
    return placed


def room_reassignment_plan(parsed_with_value: DataFrame, rooms: DataFrame, slack: int = UNDERUSED_SLACK) -> DataFrame:
    """Proposed room moves that raise seat utilization.

    Over-filled sections (enrolled > capacity) move to a room that holds them,
    under-used ones (more than ``slack`` empty seats) to a smaller room that
    still does. A room is free if it is in service that year and no line at
    all names it in that term and time slot, however the line spells it. Moves
    stay within the hall. A section moves once, even if several lines list it;
    a room takes one section; and within a hall, term and slot no plan could
    move more sections. Sections without students or a known slot stay.

    Sections of equal needs are counted before rooms are matched, so a matching
    task sees the distinct needs and rooms of one hall and hour, not its lines.
    The uses of rooms are stored first, so the lines are read once.

    Output: file_name, line_no, section, semester, time_slot, hall, reason,
    from_location, to_location, to_room_id, enrolled, capacity, seats,
    utilization_before, utilization_after.
    """
    spark = parsed_with_value.sparkSession
    folder = fresh_dir(spark, "room-uses")
    _room_uses(parsed_with_value, slack).write.parquet(folder)
    uses = spark.read.parquet(folder)

    once = uses.filter("line IS NOT NULL").groupBy("year", "term", "section").agg(F.max("line").alias("line"))
    movers = once.select(
        "year", "term", "section", "line.*", hall_of(place_of("line.location")).alias("_hall"),
        F.col("line.enrolled").alias("least"),
        F.when(F.col("line.reason") == "underused", F.col("line.capacity") - 1).otherwise(NO_LIMIT).alias("most"),
    )
    group = [*HOUR, "_hall"]
    needs = (
        movers.groupBy(*group, "least", "most").agg(F.count(F.lit(1)).alias("sections"))
        .groupBy(*group).agg(F.collect_list(F.struct("least", "most", "sections")).alias("needs"))
    )
    inventory = room_per_location(rooms).filter("seats IS NOT NULL").select(
        "seats", "room_id", F.col("location").alias("to_location"), "retired_year",
        place_of("location").alias("place"), hall_of(place_of("location")).alias("_hall"),
    )
    free = (
        needs.select(group).join(inventory, "_hall")
        .filter("retired_year IS NULL OR retired_year >= year")
        .join(uses.select(*HOUR, "place"), [*HOUR, "place"], "left_anti")
        .groupBy(*group).agg(F.collect_list(F.struct("seats", "room_id", "to_location")).alias("rooms"))
    )
    matched = F.udf(
        match_rooms,
        "array<struct<least:int,most:int,nth:int,seats:int,to_room_id:bigint,to_location:string>>",
    )
    places = needs.join(free, group).select(*group, F.inline(matched("needs", "rooms")))
    equal_needs = Window.partitionBy(*group, "least", "most").orderBy("section")
    moves = movers.withColumn("nth", F.row_number().over(equal_needs)).join(places, [*group, "least", "most", "nth"])
    return moves.select(
        "file_name", "line_no", "section", "semester", "time_slot", hall_of("to_location").alias("hall"), "reason",
        F.col("location").alias("from_location"), "to_location", "to_room_id", "enrolled", "capacity", "seats",
        ratio_pct("enrolled", "capacity").alias("utilization_before"),
        ratio_pct("enrolled", "seats").alias("utilization_after"),
    )
