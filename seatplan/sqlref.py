"""Reference SQL for the reports, written independently of the Spark code.

Each ``<report>.sql`` beside the report's module states the report's result
in plain SQL (valid in DuckDB) over tables registered under their own names
(``section_lines``, ``enrollment_feed``, ``rooms``). Schedule reports share
one preamble, ``schedule_preamble.sql``, which parses and classifies lines
and defines the views ``parsed``, ``outcomes`` and ``kept``. The tests run
both sides over the same rows and compare them.
"""

from __future__ import annotations

from importlib import resources

PREAMBLE = "schedule_preamble"
_DIRS = ("operators", "plans")


def _read(name: str) -> str | None:
    for d in _DIRS:
        path = resources.files(f"seatplan.{d}").joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def available() -> list[str]:
    names = []
    for d in _DIRS:
        for p in resources.files(f"seatplan.{d}").iterdir():
            if p.name.endswith(".sql") and p.name != f"{PREAMBLE}.sql":
                names.append(p.name[:-4])
    return sorted(names)


def reference_sql(name: str) -> str:
    """Full SQL text of a report. Bodies that start with ``,`` or ``SELECT``
    continue the shared preamble's ``WITH`` list; others stand alone."""
    body = _read(name)
    if body is None:
        raise KeyError(name)
    stripped = body.lstrip()
    if stripped.startswith("--uses-preamble"):
        stripped = stripped.split("\n", 1)[1].lstrip()
        preamble = _read(PREAMBLE)
        if stripped.startswith(","):
            return preamble.rstrip() + "\n" + stripped
        return preamble.rstrip() + "\n" + stripped
    return body


def over_schedule_views(select: str) -> str:
    """``select`` run after the shared preamble, so it may read the views
    ``parsed``, ``outcomes`` and ``kept``."""
    return _read(PREAMBLE).rstrip() + "\n" + select
