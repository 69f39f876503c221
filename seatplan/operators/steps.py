"""Single-step table transforms for composing one's own reports.

Each function takes a DataFrame and returns a DataFrame with columns added
or rows dropped, built only from Spark's built-in expressions, so they chain
with ``DataFrame.transform`` and stay inside whole-stage code generation::

    s = read_schedule(spark, "exports/")
    fit = s.transform(drop_overlong).transform(drop_placeholder_capacity)

The ready-made reports use the same rules through cleaning profiles
(``seatplan.operators.cleaning``), which apply a whole rule set in one
filter; these are the same rules one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatplan.functions.columns import (
    entity_year_key,
    hall_of,
    pair_label,
    ratio_pct,
    strict_int,
    year_of,
)
from seatplan.operators import cleaning
from seatplan.operators.parsing import CAPACITY, ENROLLED, parse_schedule_lines, split_fields

# Scans


def read_schedule(spark: SparkSession, path: str, parquet: bool = False) -> DataFrame:
    """The parsed schedule table from a file or folder of export lines.

    Plain comma-separated text by default (no header, no quoting); with
    ``parquet`` a table of ``value, file_name, line_no`` rows. Returns the
    columns of ``parse_schedule_lines``.
    """
    from seatplan.sources.tables import SECTION_LINES_SCHEMA, read_export_text

    if parquet:
        lines = spark.read.schema(SECTION_LINES_SCHEMA).parquet(path)
    else:
        lines = read_export_text(spark, path)
    return parse_schedule_lines(lines)


def rejected_rows(parsed_with_value: DataFrame, profile: str) -> DataFrame:
    """Lines a profile rejects as malformed, with ``reject_reason`` (overlong,
    short, bad_year, bad_enrolled, bad_capacity). Lines dropped by a rule
    are not malformed and are not listed."""
    reason = cleaning.outcome_expr(profile)
    return (
        parsed_with_value.withColumn("reject_reason", reason)
        .filter(F.col("reject_reason").isin(*cleaning.REJECT_REASONS))
    )


# Projections


def with_year(df: DataFrame) -> DataFrame:
    """Adds ``year``: the semester's second whitespace token as an integer."""
    return df.withColumn("year", year_of("semester"))


def with_hall(df: DataFrame) -> DataFrame:
    """Adds ``hall``: the location's first whitespace token."""
    return df.withColumn("hall", hall_of("location"))


def with_measures(df: DataFrame, fields: str = "value") -> DataFrame:
    """Adds ``enrolled`` and ``capacity`` parsed strictly from the raw line in
    ``fields``: a sign and leading zeros pass; blanks and junk give null."""
    f = split_fields(fields)
    return df.withColumn("enrolled", strict_int(F.get(f, ENROLLED))).withColumn(
        "capacity", strict_int(F.get(f, CAPACITY))
    )


def with_seat_gap(df: DataFrame) -> DataFrame:
    """Adds ``empty_seats`` (capacity - enrolled) and ``excess_students``
    (enrolled - capacity), both signed 64-bit."""
    e = F.col("enrolled").cast("long")
    c = F.col("capacity").cast("long")
    return df.withColumn("empty_seats", c - e).withColumn("excess_students", e - c)


def utilization_pct(enrolled: str | Column = "enrolled", capacity: str | Column = "capacity",
                    float32: bool = False) -> Column:
    """100 * enrolled / capacity; null when capacity is 0, but see below.

    With ``float32`` the ratio and the product are rounded to 32-bit floats
    and the result is the double written by the float's shortest decimal
    form, so 30 of 50 seats give 60.000004, matching reports computed in
    single precision. (Division and multiplication of floats carried out in
    double precision and rounded once to float equal the float operations.)
    Such reports also print what floats make of no seats: NaN without students,
    else infinity.
    """
    if not float32:
        return ratio_pct(enrolled, capacity)
    e = F.col(enrolled) if isinstance(enrolled, str) else enrolled
    c = F.col(capacity) if isinstance(capacity, str) else capacity
    one = F.lit(1.0).cast("float")
    # Float arithmetic (times one) keeps each rounded float from being folded
    # into a direct cast to double by the optimizer.
    ef = (e.cast("float") * one).cast("double")
    cf = (c.cast("float") * one).cast("double")
    none = F.when(e == 0, float("nan")).when(e > 0, float("inf")).when(e < 0, float("-inf"))
    quotient = F.when(c == 0, none).otherwise(F.try_divide(ef, cf)).cast("float")
    product = quotient * F.lit(100.0).cast("float")
    return product.cast("string").cast("double")


def with_utilization(totals: DataFrame, float32: bool = False) -> DataFrame:
    """Adds ``utilization_pct`` from summed ``enrolled`` and ``capacity``."""
    return totals.withColumn("utilization_pct", utilization_pct(float32=float32))


def with_pair_label(df: DataFrame, entity: str | None = None, sep: str = "_",
                    from_year: str = "from_year", to_year: str = "to_year") -> DataFrame:
    """Adds ``pair_label`` naming a year pair: '2014 - 2015' without an
    entity, '<entity><sep>2014 - <entity><sep>2015' with one."""
    return df.withColumn(
        "pair_label",
        pair_label(entity_year_key(entity, from_year, sep), entity_year_key(entity, to_year, sep)),
    )


# Filters: each drops the rows its rule fires on.


def _drop(df: DataFrame, rule: str) -> DataFrame:
    return df.filter(~cleaning.rule_exprs()[rule])


def drop_overlong(df: DataFrame, width: int = cleaning.MAX_FIELDS) -> DataFrame:
    """Drops lines with more than ``width`` fields."""
    return df.filter(F.col("n_fields") <= width)


def drop_placeholder_capacity(df: DataFrame) -> DataFrame:
    """Drops lines whose capacity text is exactly '0' or '1'."""
    return _drop(df, "placeholder_capacity")


def drop_excluded_year(df: DataFrame, year: str = cleaning.EXCLUDED_YEAR) -> DataFrame:
    """Drops lines whose semester text contains ``year``."""
    return df.filter(~cleaning.rule_exprs(year)["excluded_year"])


def drop_unknown_location(df: DataFrame) -> DataFrame:
    return _drop(df, "unknown_location")


def drop_arranged_location(df: DataFrame) -> DataFrame:
    return _drop(df, "arranged_location")


def drop_early_slot(df: DataFrame) -> DataFrame:
    return _drop(df, "early_slot")


def drop_unknown_slot(df: DataFrame) -> DataFrame:
    return _drop(df, "unknown_slot")


def drop_late_slot(df: DataFrame) -> DataFrame:
    return _drop(df, "late_slot")


# Order


def report_order(df: DataFrame, keys: Sequence[str], sep: str = "_") -> DataFrame:
    """Adds ``report_key`` (the keys joined by ``sep``) and sorts by it in
    UTF-8 byte order, the order the text reports list their rows in. The
    sort is a distributed range-partitioned sort."""
    key = F.concat_ws(sep, *[F.col(k).cast("string") for k in keys])
    return df.withColumn("report_key", key).orderBy("report_key")
