"""Single-step transforms on rows the tests build, odd rows included."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from built_tables import section_lines
from seatplan.operators import steps
from seatplan.operators.cleaning import rejected_schedule_lines
from seatplan.operators.parsing import parse_schedule_lines


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame(section_lines(), "value string, file_name string, line_no long")
    return parse_schedule_lines(lines, keep_value=True).cache()


def test_read_schedule_from_text_equals_parquet(spark, built_dir, tmp_path):
    folder = str(tmp_path / "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as out:
        for value, _, _ in section_lines():
            out.write(value + "\n")
    from_text = steps.read_schedule(spark, folder).drop("file_name", "line_no")
    from_table = steps.read_schedule(spark, os.path.join(built_dir, "section_lines.parquet"), parquet=True)
    a = sorted(map(repr, from_text.collect()))
    b = sorted(map(repr, from_table.drop("file_name", "line_no").collect()))
    assert a == b


def test_drop_rules_one_at_a_time(parsed):
    rows = parsed.collect()
    cases = {
        steps.drop_overlong: lambda r: r["n_fields"] <= 11,
        steps.drop_placeholder_capacity: lambda r: r["capacity_raw"] not in ("0", "1"),
        steps.drop_excluded_year: lambda r: r["semester"] is None or "2017" not in r["semester"],
        steps.drop_unknown_location: lambda r: r["location"] is None or "Unknown" not in r["location"],
        steps.drop_arranged_location: lambda r: r["location"] is None or "Arr Arr" not in r["location"],
        steps.drop_early_slot: lambda r: r["time_slot"] is None or "Before 8:00AM" not in r["time_slot"],
        steps.drop_unknown_slot: lambda r: r["time_slot"] is None or "Unknown" not in r["time_slot"],
        steps.drop_late_slot: lambda r: r["time_slot"] is None or "10:00PM and Later" not in r["time_slot"],
    }
    for step, keep in cases.items():
        got = sorted((r["file_name"], r["line_no"]) for r in parsed.transform(step).collect())
        want = sorted((r["file_name"], r["line_no"]) for r in rows if keep(r))
        assert got == want, step.__name__
        assert len(want) < len(rows), step.__name__


def test_projections(parsed):
    out = (
        parsed.drop("year", "hall", "enrolled", "capacity")
        .transform(steps.with_year)
        .transform(steps.with_hall)
        .transform(steps.with_measures)
        .transform(steps.with_seat_gap)
    )
    for r, p in zip(out.orderBy("file_name", "line_no").collect(),
                    parsed.orderBy("file_name", "line_no").collect()):
        assert (r["year"], r["hall"], r["enrolled"], r["capacity"]) == (
            p["year"], p["hall"], p["enrolled"], p["capacity"])
        if r["enrolled"] is not None and r["capacity"] is not None:
            assert r["empty_seats"] == r["capacity"] - r["enrolled"]
            assert r["excess_students"] == r["enrolled"] - r["capacity"]
        else:
            assert r["empty_seats"] is None


def test_utilization_in_single_precision(spark):
    pairs = [(30, 50), (1, 3), (2, 3), (7, 9), (123456, 654321), (5, 0), (0, 0), (-5, 0), (0, 7), (2147483000, 2147483600)]
    df = spark.createDataFrame(pairs, "enrolled long, capacity long")
    got = df.select(
        steps.utilization_pct(float32=True).alias("f32"), steps.utilization_pct().alias("f64")
    ).collect()
    for (e, c), r in zip(pairs, got):
        if c == 0:  # what single-precision division prints without seats
            assert str(r["f32"]) == {5: "inf", 0: "nan", -5: "-inf"}[e] and r["f64"] is None
            continue
        single = np.float32(np.float32(e) / np.float32(c)) * np.float32(100)
        assert r["f32"] == float(str(single))
        assert r["f64"] == pytest.approx(100.0 * e / c, rel=1e-12)
    assert got[0]["f32"] == 60.000004


def test_pair_label_and_report_order(spark):
    df = spark.createDataFrame(
        [("CS", 2014), ("CSE", 2014), ("Oak", 2014), ("Oak2", 2014)], "dept string, from_year int"
    ).withColumn("to_year", F.col("from_year") + 1)
    labels = {r["dept"]: r["pair_label"] for r in steps.with_pair_label(df, "dept", "_").collect()}
    assert labels["CS"] == "CS_2014 - CS_2015"
    assert steps.with_pair_label(df).first()["pair_label"] == "2014 - 2015"
    under = [r["report_key"] for r in steps.report_order(df, ["dept", "from_year"]).collect()]
    assert under == sorted(under, key=lambda k: k.encode("utf-8"))
    assert under.index("CSE_2014") < under.index("CS_2014")
    colons = [r["report_key"] for r in steps.report_order(df, ["dept", "from_year"], "::").collect()]
    assert colons.index("Oak2::2014") < colons.index("Oak::2014")


@pytest.mark.parametrize("profile", ["enrollment", "dept", "capacity", "slot", "utilization", "fit"])
def test_rejected_rows_match_rejected_lines(parsed, profile):
    got = sorted((r["file_name"], r["line_no"], r["reject_reason"])
                 for r in steps.rejected_rows(parsed, profile).collect())
    want = sorted((r["file_name"], r["line_no"], r["reason"])
                  for r in rejected_schedule_lines(parsed).filter(F.col("profile") == profile).collect())
    assert got == want and got


def test_utilization_report_in_single_precision(parsed):
    from seatplan.operators import utilization as u

    totals = u.totals_by_hall_semester(parsed)
    rows = u.utilization_by_hall_year(totals, float32=True).collect()
    assert rows
    for r in rows:
        if r["capacity"] == 0:
            assert str(r["utilization_pct"]) == ("nan" if r["enrolled"] == 0 else "inf" if r["enrolled"] > 0 else "-inf")
            continue
        single = np.float32(np.float32(r["enrolled"]) / np.float32(r["capacity"])) * np.float32(100)
        assert r["utilization_pct"] == float(str(single))


def test_typed_report_round_trip(spark, parsed, tmp_path):
    from seatplan.operators import enrollment, utilization
    from seatplan.sources.reports import read_typed_report, write_report

    hall_year = utilization.utilization_by_hall_year(utilization.totals_by_hall_semester(parsed))
    path = str(tmp_path / "hall-year")
    key = F.concat(F.col("hall"), F.lit("::"), F.col("year").cast("string"))
    write_report(hall_year, key, [F.col("enrolled"), F.col("capacity")], path)
    back = read_typed_report(spark, path, [("hall", "string"), ("year", "int")],
                             [("enrolled", "bigint"), ("capacity", "bigint")], sep="::")
    want = sorted(map(tuple, hall_year.select("hall", "year", "enrolled", "capacity").collect()))
    assert sorted(map(tuple, back.collect())) == want and want
    by_year = enrollment.enrollment_by_year(parsed)
    path = str(tmp_path / "year")
    write_report(by_year, F.col("year").cast("string"), [F.col("enrolled")], path)
    back = read_typed_report(spark, path, [("year", "int")], [("enrolled", "bigint")])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, by_year.collect()))


def test_utilization_reports_are_the_single_reports(parsed):
    from seatplan.operators import utilization as u

    reports = u.utilization_reports(parsed)
    totals = u.totals_by_hall_semester(parsed)
    assert sorted(map(repr, reports["utilization_by_hall_year"].collect())) == sorted(
        map(repr, u.utilization_by_hall_year(totals).collect()))
    assert len(reports) == 5
