"""Every report as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder with one Parquet file per table (``section_lines``,
``enrollment_feed``, ``rooms``). Each function reads what it needs and
returns a DataFrame. Most are lazy; the jobs, streams, quarantined lines and
events, the section history and the room moves store tables first and so run Spark at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatplan.operators import cleaning, enrollment, quality, space, utilization
from seatplan.operators.parsing import PARSED_COLUMNS, parse_schedule_lines
from seatplan.session import fresh_dir
from seatplan.sources.tables import read_exports, read_section_lines


def parsed_schedule(spark: SparkSession, tables_dir: str, keep_value: bool = False) -> DataFrame:
    return parse_schedule_lines(read_section_lines(spark, tables_dir), keep_value=keep_value)


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.totals_by_hall_semester(parsed_schedule(spark, tables_dir))


# Parsing and cleaning


def quarantined(rows: DataFrame, name: str) -> DataFrame:
    """For rejects and tables that others read: stores ``rows`` in a new folder under the shared folder and reads them back."""
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def parse_schedule_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_schedule(spark, tables_dir).select(*PARSED_COLUMNS)


def clean_schedule_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_schedule_rows(parsed_schedule(spark, tables_dir))


def rejected_schedule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rejected lines to a new quarantine folder and returns them as read back."""
    rejected = cleaning.rejected_schedule_lines(parsed_schedule(spark, tables_dir, keep_value=True))
    return quarantined(rejected, "rejected-lines")


def schedule_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.schedule_line_audit(parsed_schedule(spark, tables_dir))


def repeated_schedule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_schedule_lines(read_section_lines(spark, tables_dir))


def repair_schedule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the lines that reports lose, repaired ones apart from those beyond repair, and returns the former."""
    from seatplan.operators import repair

    folder = fresh_dir(spark, "reread-lines")
    reread = repair.reread_lines(parsed_schedule(spark, tables_dir, keep_value=True))
    reread.write.partitionBy("repaired").parquet(folder)
    return spark.read.schema(reread.schema).parquet(folder).filter("repaired").select(*repair.REPAIRED_COLUMNS)


def section_master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the sections' distinct meetings and, from these, one row per section."""
    from seatplan.operators import sections

    meetings = sections.section_meetings(parsed_schedule(spark, tables_dir, keep_value=True))
    return quarantined(sections.section_master(quarantined(meetings, "section-meetings")), "sections")


def section_seat_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.section_seat_gaps(parsed_schedule(spark, tables_dir))


# Enrollment


def enrollment_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.enrollment_by_year(parsed_schedule(spark, tables_dir))


def enrollment_by_dept_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.enrollment_by_dept_year(parsed_schedule(spark, tables_dir))


def enrollment_by_term_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.enrollment_by_term_year(parsed_schedule(spark, tables_dir))


def enrollment_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.enrollment_yoy(parsed_schedule(spark, tables_dir))


def dept_enrollment_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.dept_enrollment_yoy(parsed_schedule(spark, tables_dir))


def enrollment_running_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.enrollment_running_extremes(parsed_schedule(spark, tables_dir))


def enrollment_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.enrollment_extremes(parsed_schedule(spark, tables_dir))


def dept_enrollment_running_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.dept_enrollment_running_extremes(parsed_schedule(spark, tables_dir))


def dept_enrollment_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.dept_enrollment_extremes(parsed_schedule(spark, tables_dir))


def dept_largest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.dept_largest_changes(parsed_schedule(spark, tables_dir))


def dept_enrollment_top_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.dept_enrollment_top_changes(parsed_schedule(spark, tables_dir))


def dept_year_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.dept_year_gaps(parsed_schedule(spark, tables_dir))


def dept_enrollment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.dept_enrollment_forecast(parsed_schedule(spark, tables_dir))


def dept_enrollment_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment.dept_enrollment_share_by_year(parsed_schedule(spark, tables_dir))


# Space


def capacity_by_hall_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.capacity_by_hall_year(parsed_schedule(spark, tables_dir))


def enrollment_by_hall_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.enrollment_by_hall_slot(parsed_schedule(spark, tables_dir))


def idle_hall_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.idle_hall_slots(parsed_schedule(spark, tables_dir))


def idle_halls_by_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.idle_halls_by_slot(parsed_schedule(spark, tables_dir))


def hall_slot_enrollment_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.hall_slot_enrollment_by_year(parsed_schedule(spark, tables_dir))


def idle_hall_slots_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.idle_hall_slots_by_year(parsed_schedule(spark, tables_dir))


def underused_sections_by_hall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.underused_sections_by_hall(parsed_schedule(spark, tables_dir))


def overfilled_sections_by_hall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.overfilled_sections_by_hall(parsed_schedule(spark, tables_dir))


def hall_capacity_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.hall_capacity_yoy(parsed_schedule(spark, tables_dir))


def hall_capacity_running_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.hall_capacity_running_extremes(parsed_schedule(spark, tables_dir))


def hall_capacity_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.hall_capacity_extremes(parsed_schedule(spark, tables_dir))


def hall_active_year_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.hall_active_year_runs(parsed_schedule(spark, tables_dir))


def hall_space_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space.hall_space_summary(parsed_schedule(spark, tables_dir))


# Utilization


def totals_by_hall_semester(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir)


def utilization_by_hall_semester(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.utilization_by_hall_semester(_totals(spark, tables_dir))


def utilization_by_hall_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.utilization_by_hall_year(_totals(spark, tables_dir))


def utilization_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.utilization_by_year(_totals(spark, tables_dir))


def utilization_by_hall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.utilization_by_hall(_totals(spark, tables_dir))


def utilization_by_hall_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.utilization_by_hall_slot(parsed_schedule(spark, tables_dir))


def cumulative_utilization_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.cumulative_utilization_by_year(_totals(spark, tables_dir))


def cumulative_utilization_by_hall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.cumulative_utilization_by_hall(_totals(spark, tables_dir))


def utilization_reports_single_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.single_precision_reports(_totals(spark, tables_dir))


def hall_utilization_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.hall_utilization_yoy(_totals(spark, tables_dir))


def hall_utilization_running_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.hall_utilization_running_extremes(_totals(spark, tables_dir))


def hall_utilization_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.hall_utilization_extremes(_totals(spark, tables_dir))


def hall_utilization_top_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.hall_utilization_top_changes(_totals(spark, tables_dir))


def hall_utilization_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utilization.hall_utilization_forecast(_totals(spark, tables_dir))


# Approximate summaries


def approx_distinct_sections_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_sections_by_year(
        parse_schedule_lines(read_section_lines(spark, tables_dir), keep_value=True)
    )


def approx_fill_rate_quantiles_by_hall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_fill_rate_quantiles_by_hall(parsed_schedule(spark, tables_dir))


# Report text and order


def extremes_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.plans.reports import extremes_report_lines as render

    parsed = parsed_schedule(spark, tables_dir)
    parts = [
        render(enrollment.enrollment_running_extremes(parsed), "enrollment"),
        render(enrollment.dept_enrollment_running_extremes(parsed), "dept"),
        render(space.hall_capacity_running_extremes(parsed), "hall_capacity"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def report_key_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.plans.reports import report_key_order as order

    return order(enrollment.enrollment_by_dept_year(parsed_schedule(spark, tables_dir)))


def write_report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.plans.jobs import write_report_roundtrip as roundtrip
    from seatplan.session import fresh_dir

    dept_year = enrollment.enrollment_by_dept_year(parsed_schedule(spark, tables_dir))
    return roundtrip(spark, dept_year, fresh_dir(spark, "dept-year-report"))


# Whole jobs


def _run_job(spark: SparkSession, tables_dir: str, job_name: str) -> DataFrame:
    from seatplan.plans import jobs
    from seatplan.session import fresh_dir

    job = getattr(jobs, job_name)
    run = job(spark, read_exports(spark, tables_dir), fresh_dir(spark, job_name))
    return run.result


def enrollment_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_job(spark, tables_dir, "enrollment_trend_job")


def dept_enrollment_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_job(spark, tables_dir, "dept_enrollment_trend_job")


def hall_capacity_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_job(spark, tables_dir, "hall_capacity_trend_job")


def idle_halls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_job(spark, tables_dir, "idle_halls_job")


def utilization_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_job(spark, tables_dir, "utilization_reports_job")


def underused_sections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_job(spark, tables_dir, "underused_sections_job")


def overfilled_sections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_job(spark, tables_dir, "overfilled_sections_job")


def schedule_suite_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.plans.jobs import schedule_suite_run as suite
    from seatplan.session import fresh_dir

    return suite(spark, read_exports(spark, tables_dir), fresh_dir(spark, "schedule-suite"))


def load_clean_schedule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.plans.table import load_clean_schedule_table as load
    from seatplan.session import fresh_dir

    root = fresh_dir(spark, "schedule-table")
    return load(spark, read_section_lines(spark, tables_dir), f"{root}/schedule", f"{root}/quarantine")


# Rooms


def sections_exceeding_room_seats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import rooms
    from seatplan.sources.tables import read_rooms

    return rooms.sections_exceeding_room_seats(parsed_schedule(spark, tables_dir), read_rooms(spark, tables_dir))


def unscheduled_rooms_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import rooms
    from seatplan.sources.tables import read_rooms

    return rooms.unscheduled_rooms_by_year(parsed_schedule(spark, tables_dir), read_rooms(spark, tables_dir))


def room_reassignment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import rooms
    from seatplan.sources.tables import read_rooms

    lines = parsed_schedule(spark, tables_dir, keep_value=True)
    return rooms.room_reassignment_plan(lines, read_rooms(spark, tables_dir))


def room_of_each_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import rooms
    from seatplan.sources.tables import read_rooms

    return rooms.room_of_each_location(parsed_schedule(spark, tables_dir), read_rooms(spark, tables_dir))


# Registration feed


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.sources.tables import read_enrollment_feed

    return read_enrollment_feed(spark, tables_dir)


def feed_current_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import feed

    return feed.feed_current_sections(_feed(spark, tables_dir))


def feed_section_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.plans.history import extend_section_history

    return extend_section_history(_feed(spark, tables_dir), fresh_dir(spark, "section-history"))


def feed_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import feed

    return feed.feed_late_events(_feed(spark, tables_dir))


def registration_activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import feed

    return feed.registration_activity_by_day(_feed(spark, tables_dir))


def feed_event_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import feed

    return quarantined(feed.feed_event_validation(_feed(spark, tables_dir)), "invalid-events")


def feed_capacity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import feed

    return feed.feed_capacity_changes(_feed(spark, tables_dir))


def feed_schedule_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import feed

    current = feed.feed_current_sections(_feed(spark, tables_dir))
    return feed.feed_schedule_reconciliation(current, parsed_schedule(spark, tables_dir, keep_value=True))


def registration_pace_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import feed

    return feed.registration_pace_by_day(_feed(spark, tables_dir))


def final_enrollment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import pace_forecast

    return pace_forecast.final_enrollment_forecast(_feed(spark, tables_dir))


# The week's timetable and expected enrollment


def section_enrollment_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import prediction

    return prediction.section_enrollment_prediction(parsed_schedule(spark, tables_dir))


def room_use_by_week_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import timetable
    from seatplan.sources.tables import read_rooms

    lines = parsed_schedule(spark, tables_dir, keep_value=True)
    return timetable.room_use_by_week_hour(lines, read_rooms(spark, tables_dir))


def seating_shortage_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import timetable
    from seatplan.sources.tables import read_rooms

    lines = parsed_schedule(spark, tables_dir, keep_value=True)
    return timetable.seating_shortage_by_hour(lines, read_rooms(spark, tables_dir))


def rooms_needed_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import timetable
    from seatplan.sources.tables import read_rooms

    lines = parsed_schedule(spark, tables_dir, keep_value=True)
    return timetable.rooms_needed_by_size(lines, read_rooms(spark, tables_dir))


def room_seat_fill_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import timetable
    from seatplan.sources.tables import read_rooms

    lines = parsed_schedule(spark, tables_dir, keep_value=True)
    return timetable.room_seat_fill_by_term(lines, read_rooms(spark, tables_dir))


# Bookings and teaching load


def room_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import bookings

    return bookings.room_double_bookings(parsed_schedule(spark, tables_dir, keep_value=True))


def instructor_load_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import bookings

    return bookings.instructor_load_by_term(parsed_schedule(spark, tables_dir, keep_value=True))


# Courses and meeting days


def catalog_level_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import course_mix

    return course_mix.catalog_level_enrollment(parsed_schedule(spark, tables_dir, keep_value=True))


def days_pattern_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import course_mix

    return course_mix.days_pattern_utilization(parsed_schedule(spark, tables_dir, keep_value=True))


def section_consolidation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import course_mix

    return course_mix.section_consolidation_plan(parsed_schedule(spark, tables_dir, keep_value=True))


def space_dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    from seatplan.operators import course_mix

    cube = course_mix.space_dashboard_cube(parsed_schedule(spark, tables_dir, keep_value=True))
    return quarantined(cube, "space-dashboard")
