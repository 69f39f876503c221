"""The registration change feed: section states as events.

The feed is at-least-once and out of order: redeliveries repeat a whole
row, late events arrive days after they happened. Every report first
collapses copies by ``event_id`` and orders a section's events by
(event_time, event_id), never by arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatplan.functions.columns import hall_of, year_of

STATE_COLUMNS = ["semester", "dept", "location", "time_slot", "enrolled", "capacity", "status"]
EVENT_COLUMNS = [
    "event_id", "class_nbr", *STATE_COLUMNS, "op", "event_time", "arrival_time",
]
CURRENT_COLUMNS = [
    "class_nbr", *STATE_COLUMNS, "last_event_id", "last_event_time", "events",
]


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event_id; copies of an event are identical rows."""
    return feed.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])


def _latest_struct() -> Column:
    return F.struct(
        F.col("event_time"), F.col("event_id"), F.col("op"), *[F.col(c) for c in STATE_COLUMNS]
    )


def section_states(feed: DataFrame) -> DataFrame:
    """Per class_nbr: its latest event (deletes included) and event count.

    Copies collapse in a first aggregate keyed by (class_nbr, event_id), which
    also spreads a busy section over many tasks; the second aggregate by
    class_nbr combines partial results map-side."""
    per_event = feed.groupBy("class_nbr", "event_id").agg(F.max(_latest_struct()).alias("_e"))
    per_section = per_event.groupBy("class_nbr").agg(
        F.max("_e").alias("_last"), F.count(F.lit(1)).alias("events")
    )
    return per_section.select(
        "class_nbr",
        *[F.col(f"_last.{c}").alias(c) for c in STATE_COLUMNS],
        F.col("_last.op").alias("op"),
        F.col("_last.event_id").alias("last_event_id"),
        F.col("_last.event_time").alias("last_event_time"),
        "events",
    )


def feed_current_sections(feed: DataFrame) -> DataFrame:
    """Current state of every section whose latest event is an upsert."""
    states = section_states(feed)
    return states.filter(F.col("op") == "upsert").select(*CURRENT_COLUMNS)


STATE_OF_SPAN = ["event_id", "class_nbr", "op", "status", "enrolled", "capacity", "location", "valid_from"]


def _with_spans(states: DataFrame) -> DataFrame:
    """Ends each state where the section's next one starts.

    The next event is found in two levels so a busy section is not one task:
    within (class_nbr, event day) by a window, and across days from a small
    per-day table of each section's first event."""
    days = states.withColumn("_day", F.to_date("valid_from"))
    order = F.struct("valid_from", "event_id")
    in_day = Window.partitionBy("class_nbr", "_day").orderBy("valid_from", "event_id")
    local = days.withColumn("_next", F.lead(order).over(in_day))
    firsts = days.groupBy("class_nbr", "_day").agg(F.min(order).alias("_first"))
    by_day = Window.partitionBy("class_nbr").orderBy("_day")
    carry = firsts.select("class_nbr", "_day", F.lead("_first").over(by_day).alias("_next_day"))
    nxt = F.coalesce(F.col("_next"), F.col("_next_day"))
    return local.join(carry, ["class_nbr", "_day"], "left").select(
        *STATE_OF_SPAN, nxt["valid_from"].alias("valid_to"), nxt.isNull().alias("is_current")
    )


def feed_section_history(feed: DataFrame) -> DataFrame:
    """Each distinct event with the span it was valid: valid_to is the next
    event's time for the section, null for the last."""
    return _with_spans(distinct_events(feed).withColumnRenamed("event_time", "valid_from").select(STATE_OF_SPAN))


def extended_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """``history`` with the feed's new events, as if built from all events at once.

    Events it already holds change nothing. Spans are worked out anew only for
    sections with new events, so late events split the span they fall in."""
    events = distinct_events(feed).withColumnRenamed("event_time", "valid_from").select(STATE_OF_SPAN)
    new = events.join(history.select("event_id"), "event_id", "left_anti")
    touched = new.select("class_nbr").distinct()
    reopened = history.join(touched, "class_nbr", "left_semi").select(STATE_OF_SPAN)
    unchanged = history.join(touched, "class_nbr", "left_anti")
    return unchanged.unionByName(_with_spans(reopened.unionByName(new))).select(history.columns)


def feed_late_events(feed: DataFrame, allowed_delay: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Distinct events that arrived more than ``allowed_delay`` after they happened."""
    limit_us = int(allowed_delay.total_seconds() * 1_000_000)
    delay = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    events = distinct_events(feed).withColumn("delay_us", delay)
    return events.filter(F.col("delay_us") > limit_us).select(
        "event_id", "class_nbr", "semester", "event_time", "arrival_time", "delay_us"
    )


def utc_date(time: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def registration_activity_by_day(feed: DataFrame) -> DataFrame:
    """Per semester and UTC event date: distinct events and distinct sections.

    Both distinct counts come from one pre-aggregation to (semester, date,
    class_nbr, event_id) and then to (semester, date, class_nbr)."""
    base = feed.select("semester", utc_date("event_time").alias("event_date"), "class_nbr", "event_id")
    per_event = base.groupBy("semester", "event_date", "class_nbr", "event_id").agg(F.count(F.lit(1)).alias("_c"))
    per_section = per_event.groupBy("semester", "event_date", "class_nbr").agg(
        F.count(F.lit(1)).alias("_events")
    )
    return per_section.groupBy("semester", "event_date").agg(
        F.sum("_events").alias("events"), F.count(F.lit(1)).alias("sections")
    )


def invalid_reason() -> Column:
    op = F.col("op")
    upsert = op == "upsert"
    return (
        F.when(~F.coalesce(op.isin("upsert", "delete"), F.lit(False)), F.lit("bad_op"))
        .when(upsert & (F.col("enrolled").isNull() | F.col("capacity").isNull()), F.lit("missing_count"))
        .when(
            F.coalesce(F.col("enrolled") < 0, F.lit(False)) | F.coalesce(F.col("capacity") < 0, F.lit(False)),
            F.lit("negative_count"),
        )
        .when(F.col("arrival_time") < F.col("event_time"), F.lit("arrived_before_event"))
    )


def feed_event_validation(feed: DataFrame) -> DataFrame:
    """Distinct events that cannot describe a valid section state, with the
    first reason that applies."""
    events = distinct_events(feed).withColumn("reason", invalid_reason())
    return events.filter(F.col("reason").isNotNull()).select("event_id", "class_nbr", "op", "reason")


def feed_hall_year_enrollment(current: DataFrame) -> DataFrame:
    """Live sections, students and seats per hall and year from current
    section states; sections without a location are left out."""
    located = current.filter(F.col("location").isNotNull()).select(
        hall_of("location").alias("hall"), year_of("semester").alias("year"), "enrolled", "capacity"
    )
    return located.groupBy("hall", "year").agg(
        F.count(F.lit(1)).alias("sections"),
        F.coalesce(F.sum(F.col("enrolled").cast("long")), F.lit(0).cast("long")).alias("enrolled"),
        F.coalesce(F.sum(F.col("capacity").cast("long")), F.lit(0).cast("long")).alias("capacity"),
    )


def feed_schedule_reconciliation(current: DataFrame, parsed_with_value: DataFrame) -> DataFrame:
    """Each section's current feed state next to what the exports say.

    Schedule lines are keyed by their first field (the class number), joined
    to the section's current state on class_nbr, and summarised per section:
    all lines, lines in the feed's semester, lines in that semester at the
    feed's location, and the largest enrollment among those.

    Output: class_nbr, semester, location, enrolled, capacity, schedule_lines,
    same_semester_lines, same_location_lines, schedule_enrolled, status in
    'not_in_schedule', 'semester_differs', 'location_differs', 'enrolled_differs',
    'consistent'.
    """
    lines = parsed_with_value.select(
        F.substring_index("value", ",", 1).try_cast("long").alias("class_nbr"),
        F.col("semester").alias("_sem"),
        F.col("location").alias("_loc"),
        F.col("enrolled").alias("_enr"),
    ).filter(F.col("class_nbr").isNotNull() & F.col("_sem").isNotNull())
    # Repeats and meetings of a section collapse before the shuffle: one row
    # per (section, semester, location) with its line count and top enrollment.
    per_place = lines.groupBy("class_nbr", "_sem", "_loc").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_enr").alias("_enr")
    )
    feed = current.select("class_nbr", "semester", "location", "enrolled", "capacity")
    joined = feed.join(per_place, "class_nbr", "left")
    same_sem = F.col("_sem") == F.col("semester")
    same_loc = same_sem & F.col("_loc").eqNullSafe(F.col("location"))
    summary = joined.groupBy("class_nbr", "semester", "location", "enrolled", "capacity").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("schedule_lines"),
        F.coalesce(F.sum(F.when(same_sem, F.col("_n"))), F.lit(0)).cast("long").alias("same_semester_lines"),
        F.coalesce(F.sum(F.when(same_loc, F.col("_n"))), F.lit(0)).cast("long").alias("same_location_lines"),
        F.max(F.when(same_loc, F.col("_enr"))).alias("schedule_enrolled"),
    )
    status = (
        F.when(F.col("schedule_lines") == 0, F.lit("not_in_schedule"))
        .when(F.col("same_semester_lines") == 0, F.lit("semester_differs"))
        .when(F.col("same_location_lines") == 0, F.lit("location_differs"))
        .when(~F.col("schedule_enrolled").eqNullSafe(F.col("enrolled")), F.lit("enrolled_differs"))
        .otherwise(F.lit("consistent"))
    )
    return summary.withColumn("status", status)


def feed_capacity_changes(feed: DataFrame) -> DataFrame:
    """How often and by how much each section's capacity changed.

    Compares the capacities of a section's upserts in event order. Deletes and
    events without a capacity are passed over; a change that is undone later
    counts both times."""
    order = Window.partitionBy("class_nbr").orderBy("event_time", "event_id")
    at = F.struct("event_time", "event_id")
    steps = distinct_events(feed).filter((F.col("op") == "upsert") & F.col("capacity").isNotNull()).select(
        "class_nbr", "capacity", at.alias("at"),
        F.coalesce(F.col("capacity").cast("long") - F.lag("capacity").over(order), F.lit(0)).alias("step"),
    )
    return steps.groupBy("class_nbr").agg(
        F.count_if(F.col("step") != 0).alias("changes"),
        F.sum(F.greatest("step", F.lit(0))).alias("seats_added"),
        F.sum(F.greatest(-F.col("step"), F.lit(0))).alias("seats_removed"),
        F.min_by("capacity", "at").alias("first_capacity"),
        F.max_by("capacity", "at").alias("last_capacity"),
    )


def registration_pace_by_day(feed: DataFrame) -> DataFrame:
    """Sections, students and seats that stand registered at the end of each day of a semester.

    One row per semester and UTC date on which an event of that semester
    happened. A section stands at its latest event of the date or earlier, by
    event_time and event_id, and counts for that event's semester if it is an
    upsert; a null count adds nothing.

    Each section's last event of a day changes its standing: what the day before
    it counted for its semester goes, and what it now counts for comes. The
    running sum of these changes is the standing, so no day is compared with
    all sections.
    """
    daily = feed.groupBy("class_nbr", utc_date("event_time").alias("event_date")).agg(
        F.max(F.struct("event_time", "event_id", "op", "semester", "enrolled", "capacity")).alias("last"),
        F.collect_set("semester").alias("semesters"),  # of one section's events of one day
    )
    before = F.lag("last").over(Window.partitionBy("class_nbr").orderBy("event_date"))
    count = lambda state, name: F.coalesce(state[name].cast("long"), F.lit(0).cast("long"))

    def change(state: Column, sign: int) -> Column:
        return F.when(state["op"] == "upsert", F.struct(
            state["semester"].alias("semester"), F.lit(sign).cast("long").alias("sections"),
            (sign * count(state, "enrolled")).alias("enrolled"), (sign * count(state, "capacity")).alias("capacity"),
            F.lit(False).alias("happened")))

    zero = F.lit(0).cast("long")
    seen = F.transform("semesters", lambda s: F.struct(
        s.alias("semester"), zero.alias("sections"), zero.alias("enrolled"), zero.alias("capacity"),
        F.lit(True).alias("happened")))
    sums = ["sections", "enrolled", "capacity"]
    changes = daily.withColumn("before", before).select("event_date", F.inline(F.concat(
        seen, F.array_compact(F.array(change(F.col("last"), 1), change(F.col("before"), -1))))))
    per_day = changes.groupBy("semester", "event_date").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("happened").alias("happened"))
    so_far = Window.partitionBy("semester").orderBy("event_date")
    return per_day.select("semester", "event_date", *[F.sum(c).over(so_far).alias(c) for c in sums], "happened").filter(
        "happened").drop("happened")
