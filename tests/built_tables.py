"""Small registrar tables built by the tests, rich in odd rows.

Every value here is made up for the tests. The rows cover what the reports
must survive: headers, empty and cut-off lines, quoted commas, trailing
notes, placeholder locations, slots and capacities, padded and signed
numbers, semester variants, no-break spaces, exact repeats, a hall that
holds most lines, gap years, redelivered and late feed events, deletes,
shared event times and rooms listed twice.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "Class Nbr,Catalog,Title,Semester,Dept,Location,Days,Time,Instructor,Enrolled,Capacity"


def _line(nbr, sem, dept, loc, slot, enr, cap, title="Intro", instr="Staff"):
    return f"{nbr},101LEC,{title},{sem},{dept},{loc},MWF,{slot},{instr},{enr},{cap}"


def section_lines() -> list[tuple[str, str, int]]:
    rows: list[tuple[str, str, int]] = []

    def add(file_name: str, lines: list[str]) -> None:
        for i, v in enumerate(lines, start=1):
            rows.append((v, file_name, i))

    # A steady hall with several years, including a gap year and 2017.
    for year in (1931, 2001, 2002, 2004, 2015, 2016, 2017, 2018):
        lines = [HEADER] if year % 2 == 0 else []
        for k in range(6):
            enr = (year % 50) + 7 * k
            lines.append(_line(1000 + k, f"Fall {year}", "CSE", "Ashgrove 104", "9:00AM", enr, 60))
            lines.append(_line(2000 + k, f"Spring {year}", "cse ", "Ashgrove 2", "11:00AM", enr // 2, 30))
        lines.append(_line(3000, f"Fall {year}", "MTH", "Birch 7", "9:00AM", 5 + year % 7, 12))
        lines.append("")
        add(f"exports/{year}_fall/sched-000-0.csv", lines)

    odd = [
        # Overlong: quoted comma and trailing note.
        _line(4000, "Fall 2015", "CSE", "Ashgrove 104", "9:00AM", 30, 40, title='"Data, Ideas"'),
        _line(4001, "Fall 2015", "CSE", "Ashgrove 104", "9:00AM", 30, 40) + ",see notes",
        # Trailing empty fields vanish.
        _line(4002, "Fall 2015", "CSE", "Ashgrove 104", "1:00PM", 30, 40) + ",,",
        # Cut after seven fields.
        "4003,101LEC,Intro,Fall 2015,CSE,Ashgrove 104,MWF",
        # Placeholder locations and slots.
        _line(4004, "Fall 2015", "CSE", "Unknown", "9:00AM", 10, 20),
        _line(4005, "Fall 2015", "CSE", "Arr Arr", "9:00AM", 10, 20),
        _line(4006, "Fall 2015", "CSE", "TBA", "9:00AM", 10, 20),
        _line(4007, "Fall 2015", "CSE", "Online Unknown", "9:00AM", 10, 20),
        _line(4008, "Fall 2015", "CSE", "Ashgrove 104", "Unknown", 10, 20),
        _line(4009, "Fall 2015", "CSE", "Ashgrove 104", "Before 8:00AM", 10, 20),
        _line(4010, "Fall 2015", "CSE", "Ashgrove 104", "10:00PM and Later", 10, 20),
        # Capacity placeholders and junk.
        _line(4011, "Fall 2015", "CSE", "Birch 7", "3:00PM", 0, 0),
        _line(4012, "Fall 2015", "CSE", "Birch 7", "3:00PM", 1, 1),
        _line(4013, "Fall 2015", "CSE", "Birch 7", "3:00PM", 2, "00"),
        _line(4014, "Fall 2015", "CSE", "Birch 7", "3:00PM", 2, -5),
        _line(4015, "Fall 2015", "CSE", "Birch 7", "3:00PM", 2, "+40"),
        _line(4016, "Fall 2015", "CSE", "Birch 7", "3:00PM", 2, " 40"),
        _line(4017, "Fall 2015", "CSE", "Birch 7", "3:00PM", 2, "TBA"),
        # Enrolled junk, over-filled and cancelled sections.
        _line(4018, "Fall 2015", "CSE", "Birch 7", "5:00PM", "", 25),
        _line(4019, "Fall 2015", "CSE", "Birch 7", "5:00PM", " 25", 25),
        _line(4020, "Fall 2015", "CSE", "Birch 7", "5:00PM", "N/A", 25),
        _line(4021, "Fall 2015", "ECO", "Birch 7", "5:00PM", 90, 25),
        _line(4022, "Fall 2015", "ECO", "Birch 8", "7:00PM", 0, 25),
        # Semester variants.
        _line(4023, "Fall  2015", "ECO", "Birch 7", "9:00AM", 11, 20),
        _line(4024, "fall 2015", "ECO", "Birch 7", "9:00AM", 11, 20),
        _line(4025, "Fall", "ECO", "Birch 7", "9:00AM", 11, 20),
        _line(4026, "2015 Fall", "ECO", "Birch 7", "9:00AM", 11, 20),
        _line(4027, "Fall 2015 Session B", "ECO", "Birch 7", "9:00AM", 11, 20),
        # Location variants.
        _line(4028, "Fall 2015", "ECO", " Birch 7", "9:00AM", 11, 20),
        _line(4029, "Fall 2015", "ECO", "birch 7", "9:00AM", 11, 20),
        _line(4030, "Fall 2015", "ECO", "Birch 7", "9:00AM", 11, 20),
        _line(4031, "Fall 2015", "ECO", "Birch_East 7", "9:00AM", 11, 20),
        _line(4032, "Fall 2015", "ECO", "Vélinhaus 3", "9:00AM", 11, 20),
        # A very large value that still fits an int, and one that does not.
        _line(4033, "Fall 2015", "ECO", "Birch 7", "1:00PM", 2147483000, 2147483600),
        _line(4034, "Fall 2015", "ECO", "Birch 7", "1:00PM", 5, 99999999999),
        # Multi-meeting section: same class number on two lines.
        _line(4035, "Fall 2015", "ECO", "Birch 7", "1:00PM", 5, 10),
        _line(4035, "Fall 2015", "ECO", "Birch 7", "3:00PM", 5, 10),
        "",
        HEADER,
    ]
    add("exports/2015_fall/odd-0.csv", odd)
    # Exact repeats of earlier lines in another file, and a late row.
    add("exports/2016_fall/re-export.csv", [odd[0], odd[20], odd[38], _line(5000, "Fall 2015", "CSE", "Ashgrove 104", "9:00AM", 3, 50)])
    return rows


def enrollment_feed() -> list[dict]:
    base = datetime(2015, 8, 1, tzinfo=timezone.utc)
    events: list[dict] = []

    def ev(eid, nbr, day, arrive_day=None, op="upsert", enrolled=10, capacity=30,
           location="Ashgrove 104", semester="Fall 2015", dept="CSE", slot="9:00AM", status="open"):
        t = base + timedelta(days=day)
        events.append(dict(
            event_id=eid, class_nbr=nbr, semester=semester, dept=dept, location=location,
            time_slot=slot, enrolled=enrolled, capacity=capacity, status=status, op=op,
            event_time=t, arrival_time=base + timedelta(days=arrive_day if arrive_day is not None else day, hours=1),
        ))

    ev(1, 1000, 0, enrolled=5)
    ev(2, 1000, 1, enrolled=9)
    ev(2, 1000, 1, enrolled=9)  # redelivered
    ev(3, 1000, 3, arrive_day=20, enrolled=7)  # late, but the latest by event time
    ev(4, 1001, 2, enrolled=None, capacity=None, location=None, slot=None, dept=None)
    ev(5, 1002, 1, enrolled=20)
    ev(6, 1002, 4, op="delete", enrolled=None)
    ev(7, 1002, 2, arrive_day=30, enrolled=25)  # older than the delete, arrives after it
    ev(8, 1003, 5, enrolled=40, capacity=35, status="closed")
    ev(9, 1003, 5, enrolled=41, capacity=35, status="waitlist")  # same event time
    ev(10, 4035, 3, enrolled=5, location="Birch 7", semester="Fall 2015")
    ev(11, 9999, 3, enrolled=1, location="Birch 8", semester="Spring 2016", status="cancelled")
    ev(12, 3000, 6, enrolled=6, location="Birch 7", semester="Fall 2014")
    return events


def rooms() -> list[dict]:
    out = []
    rid = 1
    for hall, labels, seats in (
        ("Ashgrove", ["104", "2", "105", "Annex 2"], [60, 30, 120, None]),
        ("Birch", ["7", "8", "9", "B6"], [12, 25, 80, 40]),
    ):
        for label, s in zip(labels, seats):
            out.append(dict(room_id=rid, location=f"{hall} {label}", building=hall, room=label,
                            seats=s, room_type="Classroom", retired_year=None))
            rid += 1
    # Renumbered room: listed again under a newer id with other seats.
    out.append(dict(room_id=rid, location="Birch 9", building="Birch", room="9", seats=90,
                    room_type=None, retired_year=None))
    out.append(dict(room_id=rid + 1, location="Birch 10", building="Birch", room="10", seats=70,
                    room_type="Studio", retired_year=2010))
    return out


def write_tables(folder: str) -> str:
    """Writes the three tables as ``<name>.parquet`` under ``folder``."""
    lines = section_lines()
    pq.write_table(pa.table({
        "value": pa.array([r[0] for r in lines], pa.string()),
        "file_name": pa.array([r[1] for r in lines], pa.string()),
        "line_no": pa.array([r[2] for r in lines], pa.int64()),
    }), os.path.join(folder, "section_lines.parquet"))
    feed_schema = pa.schema([
        ("event_id", pa.int64()), ("class_nbr", pa.int64()), ("semester", pa.string()),
        ("dept", pa.string()), ("location", pa.string()), ("time_slot", pa.string()),
        ("enrolled", pa.int32()), ("capacity", pa.int32()), ("status", pa.string()),
        ("op", pa.string()), ("event_time", pa.timestamp("us", tz="UTC")),
        ("arrival_time", pa.timestamp("us", tz="UTC")),
    ])
    pq.write_table(pa.Table.from_pylist(enrollment_feed(), schema=feed_schema),
                   os.path.join(folder, "enrollment_feed.parquet"))
    room_schema = pa.schema([
        ("room_id", pa.int64()), ("location", pa.string()), ("building", pa.string()),
        ("room", pa.string()), ("seats", pa.int32()), ("room_type", pa.string()),
        ("retired_year", pa.int32()),
    ])
    pq.write_table(pa.Table.from_pylist(rooms(), schema=room_schema),
                   os.path.join(folder, "rooms.parquet"))
    return folder
