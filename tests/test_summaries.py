"""Reports without a fixed SQL answer, checked against exact brute force.

Approximate summaries must stay within their stated error of the exact
values; rendered report text must equal a plain-Python rendering of the
rows it comes from; proposed room moves must be possible and leave no room
free that a section could use; the reconciliation must equal a per-section
recount.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import defaultdict

import pandas as pd
import pytest

from compare import duck
from seatplan import queries as q
from seatplan.operators import course_mix
from seatplan.operators.parsing import parse_schedule_lines
from seatplan.operators.rooms import match_rooms
from seatplan.sources.tables import read_section_lines
from seatplan.sqlref import over_schedule_views as kept_sql
from seatplan.sqlref import reference_sql


@pytest.fixture(params=["sf0.001", "odd", "built"])
def tables(request, tables_root, built_dir):
    return built_dir if request.param == "built" else os.path.join(tables_root, request.param)


def test_approx_distinct_sections_within_five_percent(spark, tables):
    got = q.approx_distinct_sections_by_year(spark, tables).toPandas().set_index("year")
    exact = duck(tables).execute(kept_sql(
        "SELECT year, count(*) AS lines, count(DISTINCT split_part(value, ',', 1)) AS sections "
        "FROM kept WHERE profile = 'enrollment' GROUP BY year"
    )).df().set_index("year")
    assert sorted(got.index) == sorted(exact.index)
    for year, row in exact.iterrows():
        assert got.loc[year, "lines"] == row["lines"]
        assert abs(got.loc[year, "sections"] - row["sections"]) <= 0.05 * row["sections"]


def _rank_ok(fills: list[float], value: float, q_: float) -> bool:
    n = len(fills)
    want = math.ceil(q_ * n)
    lo = sum(1 for f in fills if f < value) + 1
    hi = sum(1 for f in fills if f <= value)
    return hi >= lo and lo <= want + 0.01 * n and hi >= want - 0.01 * n


def test_approx_fill_rate_quantiles_within_rank_error(spark, tables):
    got = q.approx_fill_rate_quantiles_by_hall(spark, tables).toPandas().set_index("hall")
    fills = duck(tables).execute(kept_sql(
        "SELECT hall, CAST(enrolled AS DOUBLE) / capacity AS fill "
        "FROM kept WHERE profile = 'fit' AND capacity > 0"
    )).df()
    by_hall = fills.groupby("hall")["fill"].apply(list)
    assert sorted(got.index) == sorted(by_hall.index)
    for hall, values in by_hall.items():
        assert got.loc[hall, "lines"] == len(values)
        assert _rank_ok(values, got.loc[hall, "p50"], 0.5), (hall, got.loc[hall, "p50"])
        assert _rank_ok(values, got.loc[hall, "p90"], 0.9), (hall, got.loc[hall, "p90"])


def _render(rows: list[dict], report: str) -> list[tuple]:
    joiner = " for  " if report == "dept" else " for the year "
    out = []
    ordered = sorted(rows, key=lambda r: r["pair_label"].encode("utf-8"))
    seq = 0
    for r in ordered:
        texts = [
            f"{r['pair_label']}\t{r['delta']}",
            f"\tMax increase : {r['max_increase']}{joiner}{r['max_increase_at']}",
            f"\tMax decrease : {r['max_decrease']}{joiner}{r['max_decrease_at']}",
        ]
        for i, text in enumerate(texts, start=1):
            seq += 1
            out.append((report, r["pair_label"], i, seq, text))
    return out


def test_extremes_report_lines_render_their_rows(spark, tables):
    sources = {
        "enrollment": q.enrollment_running_extremes,
        "dept": q.dept_enrollment_running_extremes,
        "hall_capacity": q.hall_capacity_running_extremes,
    }
    want = []
    for report, fn in sources.items():
        want += _render([r.asDict() for r in fn(spark, tables).collect()], report)
    got = [tuple(r) for r in q.extremes_report_lines(spark, tables).collect()]
    assert sorted(got) == sorted(want)


def test_feed_reconciliation_matches_recount(spark, tables):
    got = q.feed_schedule_reconciliation(spark, tables).toPandas().set_index("class_nbr")
    con = duck(tables)
    current = con.execute(reference_sql("feed_current_sections")).df().set_index("class_nbr")
    lines = con.execute(kept_sql(
        "SELECT TRY_CAST(split_part(value, ',', 1) AS BIGINT) AS class_nbr, semester, location, "
        "enrolled FROM parsed"
    )).df()
    lines = lines[lines["class_nbr"].notna()]
    assert sorted(got.index) == sorted(current.index)
    for nbr, cur in current.iterrows():
        mine = lines[(lines["class_nbr"] == nbr) & lines["semester"].notna()]
        same_sem = mine[mine["semester"] == cur["semester"]]
        if pd.isna(cur["location"]):
            same_loc = same_sem[same_sem["location"].isna()]
        else:
            same_loc = same_sem[same_sem["location"] == cur["location"]]
        enrolled = same_loc["enrolled"].dropna()
        top = None if enrolled.empty else int(enrolled.max())
        cur_enr = None if pd.isna(cur["enrolled"]) else int(cur["enrolled"])
        if mine.empty:
            status = "not_in_schedule"
        elif same_sem.empty:
            status = "semester_differs"
        elif same_loc.empty:
            status = "location_differs"
        elif top != cur_enr:
            status = "enrolled_differs"
        else:
            status = "consistent"
        row = got.loc[nbr]
        assert row["schedule_lines"] == len(mine), nbr
        assert row["same_semester_lines"] == len(same_sem), nbr
        assert row["same_location_lines"] == len(same_loc), nbr
        assert (None if pd.isna(row["schedule_enrolled"]) else int(row["schedule_enrolled"])) == top, nbr
        assert row["status"] == status, nbr


def _place(text: str) -> str:
    return re.sub("[ \t\n\x0b\f\r\u00a0]+", " ", text).strip(" ").lower()


def test_room_moves_are_possible_and_complete(spark, tables):
    """No section moves twice, no room is taken twice or in use, and no fitting room stays free."""
    moves = q.room_reassignment_plan(spark, tables).toPandas()
    con = duck(tables)
    lines = con.execute(kept_sql(
        "SELECT split_part(value, ',', 1) AS section, o.* FROM outcomes o WHERE profile = 'fit' "
        "AND year IS NOT NULL AND location IS NOT NULL AND time_slot IS NOT NULL"
    )).df()
    lines["term"] = lines["semester"].map(lambda s: re.split("[ \t\n\x0b\f\r]+", s)[0].lower())
    lines["place"] = lines["location"].map(_place)
    taken = set(zip(lines["year"], lines["term"], lines["time_slot"], lines["place"]))
    where = lines.set_index(["file_name", "line_no"])[["year", "term"]]
    where = where[~where.index.duplicated()]
    moves = moves.join(where, on=["file_name", "line_no"])

    assert not moves.duplicated(["year", "term", "section"]).any()
    assert not moves.duplicated(["year", "term", "time_slot", "to_room_id"]).any()
    new = set(zip(moves["year"], moves["term"], moves["time_slot"], moves["to_location"].map(_place)))
    assert not new & taken
    assert not moves["time_slot"].str.contains("Unknown").any()
    assert (moves["seats"] >= moves["enrolled"]).all()
    under = moves["reason"] == "underused"
    assert (moves["seats"] < moves["capacity"])[under].all() and (moves["enrolled"] > moves["capacity"])[~under].all()

    rooms = con.execute("SELECT * FROM rooms").df()
    rooms = rooms.loc[rooms.groupby("location")["room_id"].idxmax()].dropna(subset=["seats"])
    by_hall = defaultdict(list)
    for r in rooms.itertuples():
        by_hall[_place(r.location).split(" ")[0]].append((_place(r.location), r.seats, r.retired_year))
    moved = set(zip(moves["year"], moves["term"], moves["section"]))
    want = lines[(lines["outcome"] == "kept") & ~lines["time_slot"].str.contains("Unknown") & (lines["enrolled"] > 0)
                 & ((lines["enrolled"] > lines["capacity"]) | (lines["capacity"] - lines["enrolled"] > 15))]
    want = want.sort_values(["enrolled", "file_name", "line_no"]).groupby(["year", "term", "section"]).tail(1)
    blocked = taken | new
    for m in want.itertuples():
        if m.section and (m.year, m.term, m.section) not in moved:
            for place, seats, retired in by_hall[m.place.split(" ")[0]]:
                free = (m.year, m.term, m.time_slot, place) not in blocked
                in_service = pd.isna(retired) or retired >= m.year
                fits = seats >= m.enrolled and (m.enrolled > m.capacity or seats < m.capacity)
                assert not (free and in_service and fits), (m, place)


def test_matching_seats_as_many_sections_as_any_plan():
    rng = random.Random(7)
    for _ in range(300):
        rooms = [(rng.randint(1, 9), i, str(i)) for i in range(rng.randint(0, 5))]
        spans = {(a, a + rng.randint(0, 5)) for a in (rng.randint(1, 9) for _ in range(3))}
        needs = [(a, b, rng.randint(1, 2)) for a, b in spans]
        each = [(a, b) for a, b, n in needs for _ in range(n)]

        def best(i: int, left: frozenset) -> int:
            if i == len(each):
                return 0
            fits = [r for r in left if each[i][0] <= r[0] <= each[i][1]]
            return max([best(i + 1, left), *(1 + best(i + 1, left - {r}) for r in fits)])

        placed = match_rooms(needs, rooms)
        assert len(placed) == len({p[4] for p in placed}) == best(0, frozenset(rooms))


def test_hall_summary_reads_the_lines_once(spark, tables):
    plan = q.hall_space_summary(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_suite_writes_what_the_single_jobs_write(spark, tables, tmp_path):
    from seatplan.plans import jobs
    from seatplan.sources.tables import read_section_lines

    lines = read_section_lines(spark, tables)
    suite_root = str(tmp_path / "suite")
    jobs.schedule_suite_run(spark, lines, suite_root)
    for job in jobs.ALL_JOBS:
        alone = str(tmp_path / job.__name__)
        run = job(spark, lines, alone)
        for name in run.reports:
            got = spark.read.text(f"{suite_root}/reports/{name}").collect()
            want = spark.read.text(f"{alone}/reports/{name}").collect()
            assert [r[0] for r in got] == [r[0] for r in want], name
        for audit in os.listdir(f"{alone}/audit"):
            got = spark.read.text(f"{suite_root}/audit/{audit}").collect()
            want = spark.read.text(f"{alone}/audit/{audit}").collect()
            assert sorted(r[0] for r in got) == sorted(r[0] for r in want), audit
    with pytest.raises(Exception):
        jobs.schedule_suite_run(spark, lines, suite_root)


def test_double_bookings_read_the_lines_once(spark, built_dir):
    plan = q.room_double_bookings(spark, built_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_dashboard_cube_gives_each_task_a_bounded_number_of_lines(spark, built_dir, monkeypatch):
    lines = parse_schedule_lines(read_section_lines(spark, built_dir), keep_value=True)
    whole = course_mix.space_dashboard_cube(lines)
    monkeypatch.setattr(course_mix, "LINES_PER_TASK", 5)
    spread = course_mix.space_dashboard_cube(lines)
    tasks = 1 + lines.count() // 5
    assert tasks > spark.sparkContext.defaultParallelism
    plan = spread._jdf.queryExecution().executedPlan().toString()
    # One shuffle brings a section's lines together before they are counted sixteen times.
    assert re.search(rf"hashpartitioning\(class_nbr#\d+, semester#\d+, {tasks}\)", plan)
    assert plan.count("Exchange") == 2
    assert sorted(map(repr, spread.collect())) == sorted(map(repr, whole.collect()))
