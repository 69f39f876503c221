"""Streaming jobs end in the same rows as their batch reports.

Files arrive in two waves with a restart between them, and one file of the
first wave is offered again under a new name, so every test also checks
that a line or event counts exactly once across restarts and replays.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from seatplan import queries as q
from seatplan.operators import feed as feed_ops
from seatplan.sources import storage
from seatplan.sources.tables import read_enrollment_feed, read_section_lines
from seatplan.streaming import alerts
from seatplan.streaming import feed as feed_stream
from seatplan.streaming import schedule as schedule_stream


def same_rows(a, b):
    ca, ra = rows_of(a)
    cb, rb = rows_of(b)
    assert ca == cb
    assert sorted(map(repr, ra)) == sorted(map(repr, rb))


@pytest.fixture(params=["built", "sf0.001"])
def tables(request, tables_root, built_dir):
    return built_dir if request.param == "built" else os.path.join(tables_root, request.param)


def stage_exports(spark, tables, folder, run):
    lines = read_section_lines(spark, tables)
    early = F.col("file_name") < F.lit("exports/2010")
    lines.filter(early).repartition(2, "file_name").write.parquet(folder)
    run()
    lines.filter(~early).repartition(2, "file_name").write.mode("append").parquet(folder)
    first = lines.agg(F.min("file_name")).first()[0]
    lines.filter(F.col("file_name") == first).write.mode("append").parquet(folder)
    return run()


@pytest.mark.parametrize(
    "stream, batch",
    [
        (schedule_stream.streaming_enrollment_by_year, q.enrollment_by_year),
        (schedule_stream.streaming_idle_hall_slots, q.idle_hall_slots),
        (schedule_stream.streaming_hall_year_utilization, q.utilization_by_hall_year),
    ],
)
def test_streaming_totals_match_batch(spark, tables, tmp_path, stream, batch):
    root = str(tmp_path)

    def run():
        return stream(spark, f"{root}/exports", f"{root}/out", f"{root}/checkpoint", max_files_per_trigger=1)

    result = stage_exports(spark, tables, f"{root}/exports", run)
    same_rows(result, batch(spark, tables))


def test_incremental_ingest_matches_batch_table(spark, tables, tmp_path):
    root = str(tmp_path)

    def run():
        return schedule_stream.ingest_schedule(
            spark, f"{root}/exports", f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint",
            max_files_per_trigger=1,
        )

    result = stage_exports(spark, tables, f"{root}/exports", run)
    same_rows(result, q.load_clean_schedule_table(spark, tables))


def test_feed_upserts_match_batch_current_state(spark, tables, tmp_path):
    root = str(tmp_path)
    events = read_enrollment_feed(spark, tables)
    cut = events.agg(F.percentile_approx("arrival_time", 0.5)).first()[0]
    early = events.filter(F.col("arrival_time") <= F.lit(cut))

    def run():
        return feed_stream.upsert_sections(
            spark, f"{root}/feed", f"{root}/sections", f"{root}/checkpoint",
            totals_table=f"{root}/totals", max_files_per_trigger=1,
        )

    early.repartitionByRange(2, "arrival_time").write.parquet(f"{root}/feed")
    run()
    events.filter(F.col("arrival_time") > F.lit(cut)).repartitionByRange(2, "arrival_time") \
        .write.mode("append").parquet(f"{root}/feed")
    early.write.mode("append").parquet(f"{root}/feed")
    result = run()
    batch = q.feed_current_sections(spark, tables)
    same_rows(result, batch)
    live = feed_ops.feed_hall_year_enrollment(batch)
    same_rows(storage.read_current(spark, f"{root}/totals").select(*live.columns), live)


def test_alerts_name_the_first_full_event_however_it_arrives(spark, tables, tmp_path):
    root = str(tmp_path)
    events = read_enrollment_feed(spark, tables)

    def run():
        return alerts.full_section_alerts(spark, f"{root}/feed", f"{root}/alerts", f"{root}/checkpoint", max_files_per_trigger=1)

    # The newest events arrive first, so every later batch corrects earlier alerts.
    events.orderBy(F.col("event_time").desc()).limit(events.count() // 2).coalesce(1).write.parquet(f"{root}/feed")
    run()
    events.coalesce(1).write.mode("append").parquet(f"{root}/feed")
    result = run()
    first, count = {}, {}
    for e in {r.event_id: r for r in events.collect()}.values():
        if e.op == "upsert" and (e.capacity or 0) > 0 and e.enrolled is not None and e.enrolled >= e.capacity:
            count[e.class_nbr] = count.get(e.class_nbr, 0) + 1
            first[e.class_nbr] = min(first.get(e.class_nbr, e), e, key=lambda r: (r.event_time, r.event_id))
    want = [(n, e.event_id, e.event_time, e.semester, e.dept, e.enrolled, e.capacity, count[n]) for n, e in first.items()]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(want, key=str) and want


def test_change_tables_write_what_changed_and_read_the_newest(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = lambda *pairs: spark.createDataFrame(pairs, "k long, v string")
    batches = [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, "d"), (3, None)]]
    for i, batch in enumerate(batches):
        storage.write_changes(rows(*batch), table, i, "k", snapshot_every=3)
    storage.write_changes(rows(*batches[3]), table, 3, "k", snapshot_every=3)  # a batch that is tried again
    assert len([n for n in os.listdir(table) if n.startswith("snapshot=")]) == 1
    assert sorted(map(tuple, storage.read_latest(spark, table, "k", rows((1, "")).schema).collect())) == [(1, "d"), (2, "b"), (3, None)]
    changed = [spark.read.parquet(f).count() for f in storage.batch_versions(spark, table)]
    assert changed == [2, 1, 1, 2]


def test_added_rows_are_found_in_few_folders_however_many_batches_ran(spark, tmp_path):
    table = str(tmp_path / "t")
    for i in range(8):
        storage.add_rows(spark.createDataFrame([(i,)], "k long"), table, i, snapshot_every=3)
    storage.add_rows(spark.createDataFrame([(5,)], "k long"), table, 5, snapshot_every=3)  # a batch that is tried again
    for i in range(1, 9):
        folders = storage.added_before(spark, table, i)
        assert len(folders) <= 3
        assert sorted(r.k for r in spark.read.parquet(*folders).collect()) == list(range(i))
    assert storage.added_before(spark, table, 0) == []


def test_running_totals_start_from_the_newest_whole_batch(spark, tmp_path):
    table = str(tmp_path / "t")
    for i in range(4):
        storage.write_version(spark.range(1), table, version_id=storage.batch_version_id(i))
    stopped = storage.current_version(spark, table, before=3)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert storage.current_version(spark, table, before=3) == storage.batch_versions(spark, table)[1]
    assert storage.current_version(spark, table, before=0) is None
    assert storage.batch_versions(spark, table, after=1) == [storage.current_version(spark, table)]


def test_ingest_writes_few_files_per_year(spark, tmp_path):
    root, years = str(tmp_path), 30
    value = F.format_string("%d,100LEC,Title,Fall %d,CSE,Hall 1,MWF,9:00AM,Name,20,30", "id", F.col("id") % years + 1980)
    lines = spark.range(3000).select(value.alias("value"), F.lit("exports/a.csv").alias("file_name"), F.col("id").alias("line_no"))
    lines.write.parquet(f"{root}/exports")
    table = schedule_stream.ingest_schedule(spark, f"{root}/exports", f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint")
    assert table.count() == 3000
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert years <= len(table.inputFiles()) <= years + tasks
