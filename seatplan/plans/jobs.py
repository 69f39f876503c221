"""Whole jobs: raw export lines in, text reports out.

Each job scans the raw lines once. The scan feeds one aggregate grouped by
the line's outcome under the job's cleaning profile and the report keys;
that small aggregate is persisted and every report of the job, plus the
count of unusable lines, is derived from it. Reports are written as
key-tab-value text to new folders (a job never overwrites), and the typed
rows each job returns are written as Parquet and read back, so callers get
a result that no longer depends on the cached aggregate.

Layout under a job's output root:

    reports/<report>/   text reports, one folder per report
    tables/<report>/    the same rows as typed Parquet
    audit/<job>/        lines per outcome under the job's profile
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatplan.operators import trends
from seatplan.operators.cleaning import outcome_expr
from seatplan.operators.parsing import parse_schedule_lines
from seatplan.plans.reports import extremes_report_lines
from seatplan.sources.reports import write_lines, write_report


@dataclass
class JobRun:
    """What a job produced: its returned rows, report folders and the number
    of lines per outcome under its profile (unusable lines are counted,
    never fatal)."""

    result: DataFrame | None = None
    reports: dict[str, str] = field(default_factory=dict)
    outcomes: dict[str, int] = field(default_factory=dict)


class _Job:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.run = JobRun()

    def report(self, name: str, df: DataFrame, key: Column, values: Sequence[Column],
               order: Sequence[Column] | None = None) -> None:
        path = f"{self.root}/reports/{name}"
        out = df.orderBy(*order) if order else df
        write_report(out, key, values, path)
        self.run.reports[name] = path

    def lines(self, name: str, lines: DataFrame) -> None:
        path = f"{self.root}/reports/{name}"
        write_lines(lines.orderBy("seq"), "line", path)
        self.run.reports[name] = path

    def table(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/tables/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def audit(self, outcome_counts: DataFrame) -> None:
        rows = outcome_counts.collect()  # at most seven outcomes
        self.run.outcomes = {r["outcome"]: int(r["lines"]) for r in rows}
        path = f"{self.root}/audit/{self.name}"
        write_report(outcome_counts, F.col("outcome"), [F.col("lines")], path)


def _classified_rows(parsed: DataFrame, profile: str, keys: Sequence[str], measures: Sequence[str]) -> list[Column]:
    """Per line: outcome under the profile, and keys and measures blanked on
    unusable lines so those collapse into one row per outcome."""
    outcome = outcome_expr(profile)
    kept = outcome == F.lit("kept")
    return [
        outcome.alias("outcome"),
        *[F.when(kept, F.col(k)).alias(k) for k in keys],
        *[F.when(kept, F.col(m).cast("long")).alias(m) for m in measures],
    ]


def _classified(parsed: DataFrame, profile: str, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One pass: lines grouped by outcome and report keys, with measure sums
    and line counts."""
    projected = parsed.select(*_classified_rows(parsed, profile, keys, measures))
    agg = projected.groupBy("outcome", *keys).agg(
        *[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).alias("_lines")
    )
    return agg.persist(StorageLevel.MEMORY_AND_DISK)


def _section_rows(condition: Column) -> list[Column]:
    outcome = outcome_expr("fit")
    hit = (outcome == F.lit("kept")) & condition
    return [outcome.alias("outcome"), hit.alias("_hit"), F.when(hit, F.col("hall")).alias("hall")]


# Profile, report keys and summed measures of each trend-style job.
TREND_SPECS: dict[str, tuple[str, list[str], list[str]]] = {
    "enrollment_trend": ("enrollment", ["year"], ["enrolled"]),
    "dept_enrollment_trend": ("dept", ["dept", "year"], ["enrolled"]),
    "hall_capacity_trend": ("capacity", ["hall", "year"], ["capacity"]),
    "idle_halls": ("slot", ["hall", "time_slot"], ["enrolled"]),
    "utilization_reports": ("utilization", ["hall", "semester"], ["enrolled", "capacity"]),
}

KEY_TYPES = {"year": "int", "dept": "string", "hall": "string", "time_slot": "string", "semester": "string"}


def _aggregate_for(name: str, lines: DataFrame, shared: DataFrame | None) -> tuple[DataFrame, bool]:
    """The job's classified aggregate: its slice of a shared one when given,
    else its own (persisted; the second value says the job must release it)."""
    profile, keys, measures = TREND_SPECS[name]
    if shared is None:
        return _classified(parse_schedule_lines(lines), profile, keys, measures), True
    mine = shared.filter(F.col("job") == name)
    return mine.select(
        "outcome",
        *[F.col(f"_k{i}").cast(KEY_TYPES[k]).alias(k) for i, k in enumerate(keys)],
        *[F.col(f"_m{i}").alias(m) for i, m in enumerate(measures)],
        "_lines",
    ), False


def suite_aggregate(lines: DataFrame, section_conditions: dict[str, Column]) -> DataFrame:
    """Every job's classified aggregate from one scan and one shuffle.

    Each line is parsed once and tagged once per job with that job's outcome,
    keys and measures in a shared shape (``job, outcome, _k0, _k1, _m0, _m1``);
    the grouping then runs with partial aggregation on every partition, so
    the shuffle carries aggregates, not lines. Persisted; the caller releases
    it.
    """
    parsed = parse_schedule_lines(lines)
    tags = []
    for name, (profile, keys, measures) in TREND_SPECS.items():
        cols = _classified_rows(parsed, profile, keys, measures)
        ks = cols[1:1 + len(keys)]
        ms = cols[1 + len(keys):]
        tags.append(F.struct(
            F.lit(name).alias("job"), cols[0].alias("outcome"),
            *[(ks[i].cast("string") if i < len(ks) else F.lit(None).cast("string")).alias(f"_k{i}") for i in range(2)],
            *[(ms[i] if i < len(ms) else F.lit(None).cast("long")).alias(f"_m{i}") for i in range(2)],
        ))
    for name, condition in section_conditions.items():
        outcome, hit, hall = _section_rows(condition)
        tags.append(F.struct(
            F.lit(name).alias("job"), outcome.alias("outcome"), hall.alias("_k0"),
            hit.cast("string").alias("_k1"), F.lit(None).cast("long").alias("_m0"),
            F.lit(None).cast("long").alias("_m1"),
        ))
    tagged = parsed.select(F.inline(F.array(*tags)))
    agg = tagged.groupBy("job", "outcome", "_k0", "_k1").agg(
        F.sum("_m0").alias("_m0"), F.sum("_m1").alias("_m1"), F.count(F.lit(1)).alias("_lines")
    )
    return agg.persist(StorageLevel.MEMORY_AND_DISK)


def _split(agg: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    totals = agg.filter(F.col("outcome") == "kept").select(*keys, *measures)
    counts = agg.groupBy("outcome").agg(F.sum("_lines").alias("lines"))
    return totals, counts


def _key(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def enrollment_trend_job(spark: SparkSession, lines: DataFrame, root: str,
                         shared: DataFrame | None = None) -> JobRun:
    """Yearly totals and their year-to-year changes with running extremes."""
    job = _Job(spark, root, "enrollment_trend")
    agg, own = _aggregate_for("enrollment_trend", lines, shared)
    try:
        totals, counts = _split(agg, ["year"], ["enrolled"])
        job.audit(counts)
        job.report("enrollment_by_year", totals, F.col("year"), [F.col("enrolled")], [F.col("year").cast("string")])
        running = trends.running_extremes(
            trends.year_over_year(totals, None, "enrolled"), at="from_year", seed_at=0
        )
        result = job.table("enrollment_running_extremes", running)
        job.lines("enrollment_running_extremes", extremes_report_lines(result, "enrollment"))
        job.run.result = result
    finally:
        if own:
            agg.unpersist()
    return job.run


def dept_enrollment_trend_job(spark: SparkSession, lines: DataFrame, root: str,
                              shared: DataFrame | None = None) -> JobRun:
    """Department-year totals and their changes with running extremes."""
    job = _Job(spark, root, "dept_enrollment_trend")
    keys = ["dept", "year"]
    agg, own = _aggregate_for("dept_enrollment_trend", lines, shared)
    try:
        totals, counts = _split(agg, keys, ["enrolled"])
        job.audit(counts)
        key = _key(F.col("dept"), "_", F.col("year"))
        job.report("enrollment_by_dept_year", totals, key, [F.col("enrolled")], [key])
        deltas = trends.year_over_year(totals, "dept", "enrolled", sep="_")
        running = trends.running_extremes(deltas.select("dept", "from_year", "pair_label", "delta"))
        result = job.table("dept_enrollment_running_extremes", running)
        job.lines("dept_enrollment_running_extremes", extremes_report_lines(result, "dept"))
        job.run.result = result
    finally:
        if own:
            agg.unpersist()
    return job.run


def hall_capacity_trend_job(spark: SparkSession, lines: DataFrame, root: str,
                            shared: DataFrame | None = None) -> JobRun:
    """Seats offered per hall and year and their changes with running extremes."""
    job = _Job(spark, root, "hall_capacity_trend")
    keys = ["hall", "year"]
    agg, own = _aggregate_for("hall_capacity_trend", lines, shared)
    try:
        totals, counts = _split(agg, keys, ["capacity"])
        job.audit(counts)
        key = _key(F.col("hall"), "::", F.col("year"))
        job.report("capacity_by_hall_year", totals, key, [F.col("capacity")], [key])
        deltas = trends.year_over_year(totals, "hall", "capacity", sep="::")
        running = trends.running_extremes(deltas.select("hall", "from_year", "pair_label", "delta"))
        result = job.table("hall_capacity_running_extremes", running)
        job.lines("hall_capacity_running_extremes", extremes_report_lines(result, "hall_capacity"))
        job.run.result = result
    finally:
        if own:
            agg.unpersist()
    return job.run


def idle_halls_job(spark: SparkSession, lines: DataFrame, root: str,
                   shared: DataFrame | None = None) -> JobRun:
    """Enrollment per hall and slot, then the number of idle halls per slot."""
    job = _Job(spark, root, "idle_halls")
    keys = ["hall", "time_slot"]
    agg, own = _aggregate_for("idle_halls", lines, shared)
    try:
        totals, counts = _split(agg, keys, ["enrolled"])
        job.audit(counts)
        key = _key(F.col("hall"), "_", F.col("time_slot"))
        job.report("enrollment_by_hall_slot", totals, key, [F.col("enrolled")], [key])
        idle = (
            totals.filter(F.col("enrolled") == 0)
            .groupBy("time_slot")
            .agg(F.count(F.lit(1)).alias("idle_halls"))
        )
        result = job.table("idle_halls_by_slot", idle)
        job.report("idle_halls_by_slot", result, F.col("time_slot"), [F.col("idle_halls")], [F.col("time_slot")])
        job.run.result = result
    finally:
        if own:
            agg.unpersist()
    return job.run


def utilization_reports_job(spark: SparkSession, lines: DataFrame, root: str,
                            shared: DataFrame | None = None, float32: bool = False) -> JobRun:
    """One scan to hall-semester totals, then four utilization reports and
    the hall utilization changes with running extremes. ``float32`` rounds
    ratios in single precision, to compare with older printed reports."""
    from seatplan.operators import utilization as u

    job = _Job(spark, root, "utilization_reports")
    keys = ["hall", "semester"]
    measures = ["enrolled", "capacity"]
    agg, own = _aggregate_for("utilization_reports", lines, shared)
    try:
        totals, counts = _split(agg, keys, measures)
        job.audit(counts)
        key = _key(F.col("hall"), "_", F.col("semester"))
        job.report("totals_by_hall_semester", totals, key, [F.col("enrolled"), F.col("capacity")], [key])
        by_year = u.cumulative_utilization_by_year(totals, float32)
        job.report("cumulative_utilization_by_year", by_year, F.col("year"),
                   [F.col("utilization_pct")], [F.col("year").cast("string")])
        by_hall = u.cumulative_utilization_by_hall(totals, float32)
        job.report("cumulative_utilization_by_hall", by_hall, F.col("hall"),
                   [F.col("utilization_pct")], [F.col("hall")])
        hall_year = u.utilization_by_hall_year(totals, float32)
        hy_key = _key(F.col("hall"), "_", F.col("year"))
        job.report("utilization_by_hall_year", hall_year, hy_key, [F.col("utilization_pct")], [hy_key])
        running = u.hall_utilization_running_extremes(totals, float32)
        result = job.table("hall_utilization_running_extremes", running)
        job.lines("hall_utilization_running_extremes", extremes_report_lines(result, "hall_utilization"))
        job.run.result = result
    finally:
        if own:
            agg.unpersist()
    return job.run


def _sections_job(spark: SparkSession, lines: DataFrame, root: str, name: str, report: str,
                  condition: Column, shared: DataFrame | None = None) -> JobRun:
    job = _Job(spark, root, name)
    if shared is None:
        parsed = parse_schedule_lines(lines)
        agg = (
            parsed.select(*_section_rows(condition))
            .groupBy("outcome", "_hit", "hall")
            .agg(F.count(F.lit(1)).alias("_lines"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        own = True
    else:
        agg = shared.filter(F.col("job") == name).select(
            "outcome", (F.col("_k1") == "true").alias("_hit"), F.col("_k0").alias("hall"), "_lines"
        )
        own = False
    try:
        job.audit(agg.groupBy("outcome").agg(F.sum("_lines").alias("lines")))
        per_hall = agg.filter(F.col("_hit")).select("hall", F.col("_lines").alias("sections"))
        result = job.table(report, per_hall)
        job.report(report, result, F.col("hall"), [F.col("sections")], [F.col("hall")])
        job.run.result = result
    finally:
        if own:
            agg.unpersist()
    return job.run


def underused_condition(slack: int = 15) -> Column:
    return F.col("capacity").cast("long") - F.col("enrolled").cast("long") > slack


def overfilled_condition(slack: int = 0) -> Column:
    return F.col("enrolled").cast("long") - F.col("capacity").cast("long") > slack


def underused_sections_job(spark: SparkSession, lines: DataFrame, root: str, slack: int = 15,
                           shared: DataFrame | None = None) -> JobRun:
    """Sections per hall with more than ``slack`` empty seats."""
    return _sections_job(spark, lines, root, "underused_sections", "underused_sections_by_hall",
                         underused_condition(slack), shared)


def overfilled_sections_job(spark: SparkSession, lines: DataFrame, root: str, slack: int = 0,
                            shared: DataFrame | None = None) -> JobRun:
    """Sections per hall enrolled more than ``slack`` beyond capacity."""
    return _sections_job(spark, lines, root, "overfilled_sections", "overfilled_sections_by_hall",
                         overfilled_condition(slack), shared)


ALL_JOBS = (
    enrollment_trend_job,
    dept_enrollment_trend_job,
    hall_capacity_trend_job,
    idle_halls_job,
    utilization_reports_job,
    underused_sections_job,
    overfilled_sections_job,
)


def schedule_suite_run(spark: SparkSession, lines: DataFrame, root: str, float32: bool = False) -> DataFrame:
    """Runs the seven jobs over one set of lines into one output root and
    returns ``report, rows`` for the fifteen reports. A failing job raises,
    failing the run; existing report folders are never overwritten.

    The raw lines are scanned and parsed once for all seven jobs: one shared
    aggregate holds every job's classified totals (see ``suite_aggregate``).
    ``float32`` is passed on to the utilization reports.
    """
    options = {utilization_reports_job: {"float32": float32}}
    shared = suite_aggregate(lines, {
        "underused_sections": underused_condition(),
        "overfilled_sections": overfilled_condition(),
    })
    try:
        runs = [job(spark, lines, root, shared=shared, **options.get(job, {})) for job in ALL_JOBS]
    finally:
        shared.unpersist()
    counts = []
    for run in runs:
        for name in run.reports:
            typed = f"{root.rstrip('/')}/tables/{name}"
            counts.append((name, typed))
    rows = []
    for name, typed in counts:
        if _has_table(spark, typed):
            n = spark.read.parquet(typed).count()
        else:
            n = spark.read.text(f"{root.rstrip('/')}/reports/{name}").count()
        rows.append((name, int(n)))
    return spark.createDataFrame(rows, "report string, rows bigint")


def _has_table(spark: SparkSession, path: str) -> bool:
    from seatplan.sources.storage import exists

    return exists(spark, path)


def write_report_roundtrip(spark: SparkSession, dept_year: DataFrame, folder: str) -> DataFrame:
    """Writes department-year totals as '<dept>_<year>' TAB enrolled lines to a
    new folder and reads them back as typed rows."""
    from seatplan.sources.reports import read_dept_year_report

    key = _key(F.col("dept"), "_", F.col("year"))
    write_report(dept_year, key, [F.col("enrolled")], folder)
    return read_dept_year_report(spark, folder)
