"""The reports' text format: one line per row, a key, a tab, then the values
joined by commas. Summary lines have an empty key and so start with a tab.

Text reports are for people and older tools; keep Parquet copies for data
that will be read again, since a key whose names contain the separator
cannot always be split back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def report_line(key: Column, values: Sequence[Column]) -> Column:
    """A null is written as an empty text, so that what follows it keeps its place."""
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    return F.concat_ws("\t", text(key), F.concat_ws(",", *[text(v) for v in values]))


def write_report(df: DataFrame, key: Column, values: Sequence[Column], path: str) -> None:
    """Writes key-tab-value lines to a new folder; fails if it exists."""
    df.select(report_line(key, values).alias("value")).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, line: str | Column, path: str) -> None:
    """Writes one prepared text column as lines to a new folder."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Reads key-tab-value lines as ``key, value`` text columns."""
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("key"),
        F.expr("substring(value, length(substring_index(value, '\t', 1)) + 2)").alias("value"),
    )


def split_key_last(key: str | Column, sep: str) -> tuple[Column, Column]:
    """Splits a joined key at the last ``sep``: (entity, rest)."""
    k = F.col(key) if isinstance(key, str) else key
    pattern = "^(.*)" + _quote(sep) + "(.*)$"
    return F.regexp_extract(k, pattern, 1), F.regexp_extract(k, pattern, 2)


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def read_dept_year_report(spark: SparkSession, path: str) -> DataFrame:
    """Reads a '<dept>_<year>' TAB '<enrolled>' report back as typed columns."""
    raw = read_report(spark, path)
    dept, year = split_key_last("key", "_")
    return raw.select(
        dept.alias("dept"),
        year.try_cast("int").alias("year"),
        F.col("value").try_cast("long").alias("enrolled"),
    )


def read_typed_report(
    spark: SparkSession,
    path: str,
    keys: Sequence[tuple[str, str]],
    values: Sequence[tuple[str, str]],
    sep: str = "_",
) -> DataFrame:
    """Loads a saved report as typed columns for further analysis.

    ``keys`` and ``values`` are (name, Spark type) pairs. One key takes the
    whole key text; two keys split it at the last ``sep`` (so an entity name
    may itself contain ``sep``). Values are split at commas. Text that does
    not convert gives null. Summary lines are skipped; they are known by
    their text, as a blank entity has an empty key too.
    """
    if len(keys) not in (1, 2):
        raise ValueError("a report key holds one or two fields")
    summary = (F.col("key") == "") & F.col("value").rlike("^Max (increase|decrease) : ")
    raw = read_report(spark, path).filter(~F.coalesce(summary, F.lit(False)))
    if len(keys) == 1:
        key_cols = [F.col("key")]
    else:
        key_cols = list(split_key_last("key", sep))
    parts = F.split(F.col("value"), ",", -1)
    return raw.select(
        *[c.try_cast(t).alias(n) for c, (n, t) in zip(key_cols, keys)],
        *[F.get(parts, i).try_cast(t).alias(n) for i, (n, t) in enumerate(values)],
    )
