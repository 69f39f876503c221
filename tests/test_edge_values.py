"""Values at the edge of what a report accepts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from seatplan import queries as q
from seatplan.functions.columns import strict_int
from seatplan.operators import trends
from seatplan.operators.bookings import instructor_load_by_term
from seatplan.operators.feed import feed_section_history, registration_activity_by_day
from seatplan.operators.parsing import parse_schedule_lines
from seatplan.plans.history import extend_section_history
from seatplan.plans.jobs import schedule_suite_run
from seatplan.sources import storage
from seatplan.sources.reports import read_typed_report
from seatplan.sources.tables import read_exports
from seatplan.streaming.schedule import streaming_enrollment_by_year


def test_integers_are_strict(spark):
    rows = spark.createDataFrame([("40",), ("40\r",), ("40\n",), ("+40",), (" 40",)], "v string")
    assert [r[0] for r in rows.select(strict_int("v")).collect()] == [40, None, None, 40, None]


def test_typed_report_keeps_the_blank_hall(spark, tmp_path):
    lines = ["\t12", "Elm\t7", "\tMax increase : 3 for  Elm"]  # made-up report
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(str(tmp_path / "r"))
    got = read_typed_report(spark, str(tmp_path / "r"), [("hall", "string")], [("seats", "long")]).collect()
    assert sorted(map(tuple, got)) == [("", 12), ("Elm", 7)]


def test_forecast_and_gaps_at_the_largest_year(spark):
    last = 2**31 - 1
    rows = spark.createDataFrame([("A", last - 1, 1), ("A", last, 2), ("B", -last, 1), ("B", last, 2)],
                                 "dept string, year int, enrolled int")
    got = {r.dept: r for r in trends.linear_forecast(rows, "dept", "enrolled").collect()}
    assert got["A"].forecast_year is None and abs(got["A"].forecast - 3) < 1e-3
    gaps = trends.year_gaps(rows, "dept").collect()
    assert [(r.dept, r.missing_years) for r in gaps] == [("B", None)]


def test_activity_days_are_utc_in_any_session(spark):
    feed = spark.sql("SELECT 'Fall 2015' AS semester, timestamp_micros(1420077600000000) AS event_time, "
                     "1L AS class_nbr, 1L AS event_id")  # 2015-01-01 02:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert str(registration_activity_by_day(feed).first().event_date) == "2015-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_instructor_load_counts_a_section_once(spark):
    line = "1,250LEC,Logic,Fall 2015,CSE,Elm 1,{},9:00AM,Ada,30,40"
    lines = spark.createDataFrame([(line.format(d), "f", i) for i, d in enumerate(["MWF", "MWF", "TR"])],
                                  "value string, file_name string, line_no long")
    got = instructor_load_by_term(parse_schedule_lines(lines, keep_value=True)).first()
    assert (got.sections, got.lines, got.enrolled, got.capacity) == (1, 3, 30, 40)


def test_an_export_file_may_arrive_in_parts(spark, tmp_path):
    line = "1,250LEC,Logic,Fall 2015,CSE,Elm 1,MWF,9:00AM,Ada,10,40"
    lines = spark.createDataFrame([(line, "exports/a.csv", i) for i in range(100)],
                                  "value string, file_name string, line_no long")
    folder = str(tmp_path / "in")
    run = lambda: streaming_enrollment_by_year(
        spark, folder, str(tmp_path / "out"), str(tmp_path / "state"), max_files_per_trigger=1).first().enrolled
    lines.filter("line_no % 3 = 0").coalesce(1).write.parquet(folder)
    lines.filter("line_no % 3 != 0").coalesce(1).write.mode("append").parquet(folder)
    assert run() == 1000
    lines.filter(F.col("line_no") < 50).coalesce(1).write.mode("append").parquet(folder)
    assert run() == 1000


def test_rejected_rows_are_stored(spark, built_dir):
    for report in (q.rejected_schedule_lines, q.feed_event_validation):
        files = report(spark, built_dir).inputFiles()
        assert files and all(os.path.exists(f.removeprefix("file:").replace("///", "/")) for f in files)


def test_history_extended_in_steps_equals_history_built_at_once(spark, tables_root, tmp_path):
    feed = spark.read.parquet(os.path.join(tables_root, "sf0.001", "enrollment_feed.parquet"))
    table = str(tmp_path / "history")
    for part in ("event_id % 3 = 0", "event_id % 3 < 2", "true", "true"):  # late, repeated and no new events
        got = extend_section_history(feed.filter(part), table)
    want = feed_section_history(feed)
    assert got.columns == want.columns and got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_the_newest_version_counts_when_the_clock_is_set_back(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    for now, rows in ((2000.0, 1), (1000.0, 2), (1000.0, 3)):
        monkeypatch.setattr(storage.time, "time", lambda: now)
        storage.write_version(spark.range(rows), table)
        assert storage.read_current(spark, table).count() == rows


def test_suite_reads_text_exports_and_prints_single_precision(spark, tmp_path):
    lines = ["1,250LEC,Logic,Fall 2015,CSE,Elm 1,MWF,9:00AM,Ada,30,50", "", "2,251LEC,Sets,Fall 2016,CSE,Elm 1,MWF,9:00AM,Ada,9,40"]
    for i, line in enumerate(lines):
        (tmp_path / "in" / str(i)).mkdir(parents=True)
        (tmp_path / "in" / str(i) / "a.csv").write_text(line + "\n")
    root = str(tmp_path / "out")
    reports = schedule_suite_run(spark, read_exports(spark, str(tmp_path / "in")), root, float32=True)
    assert reports.count() == 15
    by_year = spark.read.text(f"{root}/reports/utilization_by_hall_year").collect()
    assert by_year[0][0] == "Elm_2015\t60.000004"
