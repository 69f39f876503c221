"""Structured Streaming over export folders.

Export files land in a folder as Parquet files of raw lines (``value,
file_name, line_no``), in any order; one export file may be spread over several
Parquet files. The file source remembers which Parquet files it has read in
the query's checkpoint. A line offered again inside a new Parquet file must not
count twice, so each micro-batch keeps only lines that no earlier batch took
in, checked against a ledger kept beside the checkpoint. The ledger holds runs
of line numbers, one row for an export file that arrived whole, and the stream
keeps no per-line state.

Every micro-batch writes its output as a version numbered by the batch, and
reads of earlier batches only ever look at lower numbers, so a batch that is
retried after a failure writes the same rows again and nothing counts twice.
Each function runs the stream until the files present are processed
(``availableNow``) and returns the durable result. Run it again later, with
the same checkpoint folder, to take in files that arrived since.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatplan.functions.columns import ratio_pct
from seatplan.operators.cleaning import clean_schedule, rejected_schedule_lines
from seatplan.operators.parsing import parse_schedule_lines
from seatplan.plans.table import TABLE_COLUMNS, TABLE_SCHEMA, flagged_schedule
from seatplan.sources import storage
from seatplan.sources.tables import SECTION_LINES_SCHEMA

LINE_KEY = ["file_name", "line_no"]


def export_stream(spark: SparkSession, export_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines of the Parquet files in ``export_dir``, as a stream."""
    reader = spark.readStream.schema(SECTION_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(export_dir)


def _ledger(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/export-lines"


def _runs(lines: DataFrame) -> DataFrame:
    """Unbroken runs of line numbers per export file: one row for a file that arrived whole."""
    order = Window.partitionBy("file_name").orderBy("line_no")
    return (lines.select("file_name", "line_no", (F.col("line_no") - F.row_number().over(order)).alias("run"))
            .groupBy("file_name", "run")
            .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
            .drop("run"))


def fresh_lines(spark: SparkSession, batch: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """The batch's lines that no earlier batch took in, each line once.

    An export file may arrive in several parts, so lines are tracked, not file
    names; the ledger holds them as runs of line numbers. The result is
    persisted; the caller releases it."""
    lines = batch.dropDuplicates(LINE_KEY)
    earlier = storage.added_before(spark, ledger, batch_id)
    if earlier:
        taken = spark.read.parquet(*earlier)
        lines = lines.join(taken, (lines["file_name"] == taken["file_name"])
                           & lines["line_no"].between(taken["first_line"], taken["last_line"]), "left_anti")
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    storage.add_rows(_runs(lines), ledger, batch_id)
    return lines


def _run(lines: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    query = (
        lines.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, table: str, schema) -> DataFrame:
    """All batches of a table written one version per batch."""
    folders = storage.batch_versions(spark, table)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders)


def ingest_schedule(
    spark: SparkSession,
    export_dir: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Appends newly arrived export lines, parsed and flagged per profile,
    to the schedule table (one version per batch, partitioned by year), and
    their rejected lines to the quarantine; returns the whole table as
    committed so far."""
    ledger = _ledger(checkpoint)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_lines(spark, batch, ledger, batch_id)
        try:
            version = storage.batch_version_id(batch_id)
            # In order of year, a task writes the files of a few years, not of all.
            parsed = flagged_schedule(fresh).repartitionByRange("year", *LINE_KEY)
            storage.write_version(parsed, table, ["year"], version)
            rejected = rejected_schedule_lines(parse_schedule_lines(fresh, keep_value=True))
            storage.write_version(rejected.repartitionByRange("profile", *LINE_KEY), quarantine, ["profile"], version)
        finally:
            fresh.unpersist()

    _run(export_stream(spark, export_dir, max_files_per_trigger), checkpoint, on_batch)
    return read_batches(spark, table, TABLE_SCHEMA).select(*TABLE_COLUMNS)


def _maintain(
    spark: SparkSession,
    export_dir: str,
    out_table: str,
    checkpoint: str,
    profile: str,
    keys: Sequence[str],
    measures: Sequence[str],
    publish: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps sums of ``measures`` by ``keys`` over lines kept by ``profile``.

    Each batch adds its own sums to the totals of the batch before it and
    writes the result as that batch's version of the totals (beside the
    checkpoint), then writes the published view as a new version of
    ``out_table``. The totals have one row per key, however many lines
    arrive."""
    ledger = _ledger(checkpoint)
    totals_table = f"{checkpoint.rstrip('/')}/totals"

    def sums(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(F.col(m).cast("long")).alias(m) for m in measures])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_lines(spark, batch, ledger, batch_id)
        added = sums(clean_schedule(parse_schedule_lines(fresh), profile))
        earlier = storage.current_version(spark, totals_table, before=batch_id)
        merged = sums(spark.read.parquet(earlier).unionByName(added)) if earlier else added
        version = storage.batch_version_id(batch_id)
        folder = storage.write_version(merged, totals_table, version_id=version)
        fresh.unpersist()
        storage.write_version(publish(spark.read.parquet(folder)), out_table, version_id=version)

    _run(export_stream(spark, export_dir, max_files_per_trigger), checkpoint, on_batch)
    return storage.read_current(spark, out_table)


def streaming_enrollment_by_year(
    spark: SparkSession, export_dir: str, out_table: str, checkpoint: str, **kw
) -> DataFrame:
    """Yearly enrollment (profile enrollment), kept current as files arrive."""
    return _maintain(
        spark, export_dir, out_table, checkpoint, "enrollment", ["year"], ["enrolled"],
        lambda totals: totals.select("year", "enrolled"),
        **kw,
    )


def streaming_idle_hall_slots(
    spark: SparkSession, export_dir: str, out_table: str, checkpoint: str, **kw
) -> DataFrame:
    """Hall-slot pairs whose total enrollment (profile slot) is still zero."""
    return _maintain(
        spark, export_dir, out_table, checkpoint, "slot", ["hall", "time_slot"], ["enrolled"],
        lambda totals: totals.filter(F.col("enrolled") == 0).select("hall", "time_slot"),
        **kw,
    )


def streaming_hall_year_utilization(
    spark: SparkSession, export_dir: str, out_table: str, checkpoint: str, **kw
) -> DataFrame:
    """Utilization per hall and year (profile utilization) from running sums."""
    return _maintain(
        spark, export_dir, out_table, checkpoint, "utilization", ["hall", "year"], ["enrolled", "capacity"],
        lambda totals: totals.select(
            "hall", "year", "enrolled", "capacity", ratio_pct("enrolled", "capacity").alias("utilization_pct")
        ),
        **kw,
    )
