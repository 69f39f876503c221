"""Rendering and ordering of the text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.operators import trends


def _text(c: str):
    return F.col(c).cast("string")


# How each change report names the pair that set an extreme.
AT_WORDING = {
    "enrollment": " for the year ",
    "dept": " for  ",
    "hall_capacity": " for the year ",
    "hall_utilization": " for  ",
}


def extremes_report_lines(running: DataFrame, report: str) -> DataFrame:
    """Three text lines per year pair: the delta, then the largest rise and
    the largest fall so far, as the change reports print them.

    ``seq`` numbers the report's lines from 1 in pair-label byte order, then
    line number; the pair's rank comes from a distributed running count. A
    pair without a delta, as one side has no seats, is listed with an empty one.
    """
    wording = AT_WORDING[report]
    ranked = trends.byte_order_position(
        running.select("pair_label", "delta", "max_increase", "max_increase_at",
                       "max_decrease", "max_decrease_at"),
        "pair_label",
        name="_rank",
    )
    lines = F.array(
        F.struct(F.lit(1).alias("line_no"), F.concat(_text("pair_label"), F.lit("\t"), F.coalesce(_text("delta"), F.lit(""))).alias("line")),
        F.struct(
            F.lit(2).alias("line_no"),
            F.concat(F.lit("\tMax increase : "), _text("max_increase"), F.lit(wording), _text("max_increase_at")).alias("line"),
        ),
        F.struct(
            F.lit(3).alias("line_no"),
            F.concat(F.lit("\tMax decrease : "), _text("max_decrease"), F.lit(wording), _text("max_decrease_at")).alias("line"),
        ),
    )
    out = ranked.select("pair_label", "_rank", F.inline(lines))
    return out.select(
        F.lit(report).alias("report"),
        "pair_label",
        "line_no",
        ((F.col("_rank") - 1) * 3 + F.col("line_no")).cast("long").alias("seq"),
        "line",
    )


def report_key_order(dept_year: DataFrame) -> DataFrame:
    """Position of each '<dept>_<year>' key in ascending UTF-8 byte order,
    the order in which the department report lists its rows."""
    keyed = dept_year.select(
        "dept", "year", F.concat(F.col("dept"), F.lit("_"), F.col("year").cast("string")).alias("report_key")
    )
    return trends.byte_order_position(keyed, "report_key").select(
        "dept", "year", "report_key", "position"
    )
