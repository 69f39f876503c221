"""The timetable reports and the enrollment prediction against brute force and their own laws.

All lines, rooms and events here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seatplan.operators import feed, prediction, timetable
from seatplan.operators.parsing import parse_schedule_lines
from seatplan.plans.reports import extremes_report_lines
from seatplan.sources.reports import read_typed_report, write_report

LINES = "value string, file_name string, line_no long"
ROOMS = "room_id long, location string, seats int, retired_year int, building string"


def schedule(spark, rows):
    lines = [(f"{nbr},101LEC,T,Fall {year},CSE,{place},{days},{slot},X,{enrolled},{capacity}", "f", i)
             for i, (nbr, year, place, days, slot, enrolled, capacity) in enumerate(rows, start=1)]
    return parse_schedule_lines(spark.createDataFrame(lines, LINES), keep_value=True)


def most_seated(needs, seats):
    """The size of a largest matching, by augmenting paths."""
    taken = {}

    def place(section, tried):
        for room, size in enumerate(seats):
            if size >= needs[section] and room not in tried:
                tried.add(room)
                if room not in taken or place(taken[room], tried):
                    taken[room] = section
                    return True
        return False
    return sum(place(section, set()) for section in range(len(needs)))


def test_shortage_equals_a_largest_matching(spark):
    rng = random.Random(4)
    rows, wanted = [], defaultdict(dict)
    seats = [rng.choice([5, 10, 20, 40]) for _ in range(8)]
    for n in range(400):
        days, slot = rng.choice(["M", "TR", "MWF", "", "ARR", "FF"]), f"{rng.randint(1, 9)}:00PM"
        enrolled, nbr = rng.choice([0, -1, 3, 5, 6, 12, 40, 41]), rng.randint(1, 300)
        rows += [(nbr, 2015, "Ashgrove 1", days, slot, enrolled, 30)] * rng.choice([1, 1, 2])
        if days not in ("", "ARR"):
            for day in set(days):
                wanted[day, slot][nbr] = max(enrolled, wanted[day, slot].get(nbr, 0))
    rooms = spark.createDataFrame(
        [(i, f"Birch {i}", s, None, "Birch") for i, s in enumerate(seats)]
        + [(90, "Birch 0", seats[0], 2015, ""), (91, "Birch 90", 99, 2014, ""), (92, "Birch 91", None, None, "")], ROOMS)
    got = {(r.day, r.time_slot): (r.sections, r.rooms, r.unseated)
           for r in timetable.seating_shortage_by_hour(schedule(spark, rows), rooms).collect()}
    want = {}
    for hour, sections in wanted.items():
        needs = [n for n in sections.values() if n > 0]
        if needs:
            want[hour] = len(needs), len(seats), len(needs) - most_seated(needs, seats)
    assert got == want and len({u for _, _, u in got.values()}) > 3


def test_repeated_lines_change_no_timetable(spark, built_dir):
    lines = spark.read.parquet(f"{built_dir}/section_lines.parquet")
    rooms = spark.read.parquet(f"{built_dir}/rooms.parquet")
    for report in (timetable.room_use_by_week_hour, timetable.seating_shortage_by_hour):
        once, twice = (sorted(map(tuple, report(parse_schedule_lines(rows, keep_value=True), rooms).collect()))
                       for rows in (lines, lines.union(lines)))
        assert once and once == twice


def test_pace_follows_a_section_to_another_semester(spark):
    events = [  # event_id, class_nbr, semester, enrolled, capacity, op, day
        (1, 1, "A", 5, 9, "upsert", 1), (2, 1, "B", 6, None, "upsert", 3), (3, 2, "A", 1, 2, "upsert", 3),
        (4, 2, "A", None, None, "delete", 4), (5, 1, "B", 8, 9, "upsert", 3), (5, 1, "B", 8, 9, "upsert", 3),
        (6, 3, "A", 7, 7, "upsert", 0)]
    rows = [(i, n, s, e, c, op, f"2020-01-0{d + 1} 10:00:00") for i, n, s, e, c, op, d in events]
    table = spark.createDataFrame(rows, "event_id long, class_nbr long, semester string, enrolled int, capacity int, op string, t string")
    pace = feed.registration_pace_by_day(table.withColumn("event_time", F.to_timestamp("t")))
    got = {(r.semester, r.event_date.day - 1): (r.sections, r.enrolled, r.capacity) for r in pace.collect()}
    assert got == {("A", 0): (1, 7, 7), ("A", 1): (2, 12, 16), ("A", 3): (2, 8, 9), ("A", 4): (1, 7, 7), ("B", 3): (1, 8, 9)}


def test_last_day_of_a_semester_equals_the_current_sections(spark, tables_root):
    events = spark.read.parquet(f"{tables_root}/sf0.001/enrollment_feed.parquet")
    moved = events.groupBy("class_nbr").agg(F.count_distinct("semester").alias("n")).where("n > 1")
    events = events.join(moved, "class_nbr", "left_anti")
    last = feed.registration_pace_by_day(events).groupBy("semester").agg(
        F.max_by(F.struct("sections", "enrolled", "capacity"), "event_date").alias("x")).select("semester", "x.*")
    now = feed.feed_current_sections(events).groupBy("semester").agg(
        F.count("*").alias("sections"), F.coalesce(F.sum("enrolled"), F.lit(0)), F.coalesce(F.sum("capacity"), F.lit(0)))
    got = {r[0]: tuple(r[1:]) for r in last.collect() if any(r[1:])}
    assert got == {r[0]: tuple(r[1:]) for r in now.collect()} and got


def test_prediction_is_no_worse_than_the_simple_rule_and_blind_to_the_answer(spark, tables_root):
    lines = spark.read.parquet(f"{tables_root}/sf0.01/section_lines.parquet")
    parsed = parse_schedule_lines(lines)
    rows = prediction.section_enrollment_prediction(parsed).cache()
    assert rows.select("year").distinct().count() == 1 and rows.filter("predicted IS NULL OR NOT predicted >= 0").count() == 0
    kept = prediction._lines(parsed)
    newest = rows.first().year
    enrolled, capacity = kept.filter(F.col("year") < newest).agg(F.sum("enrolled"), F.sum("capacity")).first()
    own, rule = rows.agg(F.avg(F.abs(F.col("predicted") - F.col("enrolled"))),
                         F.avg(F.abs(F.col("capacity") * F.lit(enrolled / capacity) - F.col("enrolled")))).first()
    assert own <= 1.02 * rule
    changed = parsed.withColumn("enrolled", F.when(F.col("year") == newest, F.col("line_no").cast("int")).otherwise(F.col("enrolled")))
    key = ["file_name", "line_no", "predicted"]
    again = prediction.section_enrollment_prediction(changed)
    assert rows.select(key).join(again.select(key), key, "left_anti").count() == 0


@pytest.mark.parametrize("years", [[], [2015]])
def test_no_prediction_without_earlier_years(spark, years):
    rows = [(1, y, "Ashgrove 1", "M", "9:00AM", 5, 10) for y in years]
    assert prediction.section_enrollment_prediction(schedule(spark, rows)).count() == 0


def test_reports_keep_nulls_in_place(spark, tmp_path):
    rows = spark.createDataFrame([("a", None, 7), (None, 1, None)], "k string, x int, y int")
    write_report(rows, F.col("k"), [F.col("x"), F.col("y")], str(tmp_path / "r"))
    back = read_typed_report(spark, str(tmp_path / "r"), [("k", "string")], [("x", "int"), ("y", "int")])
    assert sorted(map(tuple, back.collect())) == [("", 1, None), ("a", None, 7)]
    running = spark.createDataFrame([("H_1 - H_2", None, 0.0, "", 0.0, "")],
                                    "pair_label string, delta double, max_increase double, max_increase_at string, "
                                    "max_decrease double, max_decrease_at string")
    lines = [r.line for r in extremes_report_lines(running, "hall_utilization").orderBy("seq").collect()]
    assert lines[0] == "H_1 - H_2\t"
