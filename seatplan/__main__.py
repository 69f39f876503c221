"""Command line: run the schedule suite or write one report.

    python -m seatplan list
    python -m seatplan suite  TABLES_DIR OUT_ROOT [--float32]
    python -m seatplan report NAME TABLES_DIR OUT_DIR
    python -m seatplan load   TEXT_DIR TABLES_DIR

Run it under ``spark-submit`` to use a cluster; the session comes from the
submit configuration. ``TABLES_DIR`` holds ``section_lines.parquet`` and,
for the feed and room reports, ``enrollment_feed.parquet`` and
``rooms.parquet``; the suite also takes a folder of text exports. With
``--float32`` its ratios are rounded in single precision. Outputs are written to new folders only.
``load`` stores a folder of text exports as the ``section_lines`` table of ``TABLES_DIR``, in place
of what was loaded before.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from seatplan import queries


def report_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "tables_dir"]:
            names.append(name.removesuffix("_query"))
    return sorted(names)


def _report(name: str):
    return getattr(queries, f"{name}_query", None) or getattr(queries, name)


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in ("list", "suite", "report", "load"):
        print(__doc__)
        return 2
    if argv[0] == "list":
        print("\n".join(report_names()))
        return 0
    spark = SparkSession.builder.appName("seatplan").getOrCreate()
    if argv[0] == "suite":
        from seatplan.plans.jobs import schedule_suite_run
        from seatplan.sources.tables import read_exports

        tables_dir, root = argv[1], argv[2]
        schedule_suite_run(spark, read_exports(spark, tables_dir), root, "--float32" in argv).show(20, False)
        return 0
    if argv[0] == "load":
        from seatplan.sources.tables import table_path
        from seatplan.sources.text_exports import load_text_exports

        print(load_text_exports(spark, argv[1], table_path(argv[2], "section_lines")).count(), "lines")
        return 0
    name, tables_dir, out = argv[1], argv[2], argv[3]
    if name not in report_names():
        print(f"unknown report {name!r}; see 'python -m seatplan list'")
        return 2
    _report(name)(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
