"""Repaired lines, delivered files and the enrollment forecast. All lines and events here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seatplan.operators import pace_forecast, repair, sections
from seatplan.operators.parsing import parse_schedule_lines
from seatplan.plans.refresh import corrected_exports_refresh, refresh_utilization
from seatplan.sources.deliveries import deliver, delivered_lines

LINES = "value string, file_name string, line_no long"


def fields_of(line):
    """Fields read character by character."""
    out, at = [], 0
    while at <= len(line):
        end = None
        if line[at:at + 1] == '"':
            end = next((i for i in range(at + 1, len(line)) if line[i] == '"' and line[i + 1:i + 2] in (",", "")), None)
        if end is not None:
            out.append(line[at + 1:end].replace('""', '"'))
            at = end + 2
        else:
            stop = line.find(",", at)
            stop = len(line) if stop < 0 else stop
            out.append(line[at:stop])
            at = stop + 1
    return out


def test_fields_equal_a_reading_by_character(spark):
    rng = random.Random(2)
    titles = ["".join(rng.choice('",a  ') for _ in range(rng.randint(0, 9))) for _ in range(600)]
    rows = [(f"1,2,{t},2015  FALL x,CSE,Birch 7,M,9:00AM,Staff, 5,9 ,note,", "f", i) for i, t in enumerate(titles)]
    got = {r.line_no: r for r in repair.reread_lines(
        parse_schedule_lines(spark.createDataFrame(rows, LINES), keep_value=True)).collect()}
    assert len(got) == len(rows)
    for value, _, i in rows:
        fields = [f.strip("  ") for f in fields_of(value)]
        whole = len(fields) > 10 and fields[3] == "2015  FALL x" and fields[9:11] == ["5", "9"]
        assert got[i].repaired == whole, value
        if whole:
            assert (got[i].title, got[i].term, got[i].year, got[i].enrolled, got[i].capacity) == (fields[2], "fall", 2015, 5, 9)
    assert {r.repaired for r in got.values()} == {True, False}


def test_usable_and_lost_lines_add_up_and_repeats_only_count(spark, built_dir):
    lines = spark.read.parquet(f"{built_dir}/section_lines.parquet")
    once, twice = (sections.section_master(sections.section_meetings(parse_schedule_lines(rows, keep_value=True)))
                   for rows in (lines, lines.union(lines)))
    lost = repair.reread_lines(parse_schedule_lines(lines, keep_value=True)).count()
    assert once.agg(F.sum("lines")).first()[0] + lost == lines.count()
    rest = once.drop("lines").columns
    assert sorted(map(str, once.select(rest).collect())) == sorted(map(str, twice.select(rest).collect()))


def _line(nbr, enrolled):
    return f"{nbr},1,T,Fall 2015,CSE,Birch {nbr},M,9:00AM,X,{enrolled},50"


def test_a_delivery_replaces_its_own_files_only(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, LINES)
    files = lambda *names: spark.createDataFrame([(n,) for n in names], "file_name string")
    first = frame([(_line(1, 5), "a", 1), (_line(2, 6), "a", 2), (_line(3, 7), "b", 1), (_line(4, 8), "c", 1)])
    exports, report = str(tmp_path / "exports"), str(tmp_path / "report")
    assert delivered_lines(spark, exports).count() == 0
    deliver(first, files("a", "b", "c"), exports)
    refresh_utilization(spark, exports, report)

    again = frame([(_line(1, 9), "a", 1)])  # a is corrected and b is now empty
    changed = corrected_exports_refresh(again, files("a", "b"), exports, report).collect()
    assert [tuple(r) for r in changed] == [("Birch", 2015, 26, 200, 17, 100)]
    held = sorted(map(tuple, delivered_lines(spark, exports).select("file_name", "value").collect()))
    assert held == [("a", _line(1, 9)), ("c", _line(4, 8))]
    assert corrected_exports_refresh(again, files("a", "b"), exports, report).count() == 0

    (tmp_path / "exports" / "version=999999999999999-stopped").mkdir()  # a delivery that never finished
    assert delivered_lines(spark, exports).count() == 2
    with pytest.raises(PySparkException):
        deliver(first, files("a"), exports)
    assert delivered_lines(spark, exports).count() == 2


def test_forecast_beats_plain_growth_and_does_not_look_ahead(spark, tables_root):
    events = spark.read.parquet(f"{tables_root}/sf0.1/enrollment_feed.parquet")
    at_cut_off = pace_forecast.sections_at_cut_off(events).cache()
    newest = at_cut_off.agg(F.max("year")).first()[0]
    known = at_cut_off.filter((F.col("year") == newest) & F.expr("enrolled_then IS NOT NULL AND final IS NOT NULL"))
    model = pace_forecast.learn_gains(at_cut_off.filter(F.col("year") < newest))
    own, rule = pace_forecast.forecast(known, model).agg(
        *[F.avg(F.abs(F.col(c) - F.col("final"))) for c in ("predicted", "rule")]).first()
    assert own < 0.8 * rule

    end = events.groupBy("semester").agg(F.max("event_time").alias("end"))
    late = F.col("semester").contains(str(newest)) & (F.col("event_time") > F.col("end") - F.expr("INTERVAL 60 DAYS"))
    changed = events.join(end, "semester").withColumn("enrolled", F.when(late, 1).otherwise(F.col("enrolled"))).drop("end")
    before, after = (sorted(map(tuple, pace_forecast.final_enrollment_forecast(e).collect())) for e in (events, changed))
    assert before == after and before and all(r[3] >= 0 for r in before)


def test_no_forecast_without_earlier_years(spark):
    row = spark.sql("SELECT 1L event_id, 1L class_nbr, 'Fall 2015' semester, 5 enrolled, 9 capacity, 'upsert' op, "
                    "timestamp'2015-01-01' event_time")
    early = row.withColumn("event_id", F.lit(0)).withColumn("event_time", F.expr("event_time - INTERVAL 90 DAYS"))
    assert pace_forecast.final_enrollment_forecast(row.union(early)).count() == 0
    assert pace_forecast.final_enrollment_forecast(row.limit(0)).count() == 0
