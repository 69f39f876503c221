"""Expected enrollment per section, learned from earlier years.

A section's seats are known before its students are, so what is learned is the
share of seats that fill: the median over all lines, and how far the medians of
single departments, halls, time slots and terms lie from it. Medians are learned
rather than means, as they keep the mean error in students small. A group
counts the less the fewer lines it has. Lines come from profile fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.functions.columns import term_of
from seatplan.operators.cleaning import clean_schedule
from seatplan.session import fresh_dir

GROUPS = ("dept", "hall", "time_slot", "term")
STEADY = 200  # lines at which a group's own median counts half
LEAST = 20


def _lines(parsed: DataFrame) -> DataFrame:
    return clean_schedule(parsed, "fit").filter("year IS NOT NULL").withColumn("term", F.lower(term_of("semester")))


def fill_rates(lines: DataFrame) -> DataFrame:
    """The model: ``group, name, lines, fill, enrolled, capacity``, with a row 'all' for all lines.

    One scan feeds all groups; medians come from mergeable summaries.
    """
    groups = [F.struct(F.lit("all").alias("group"), F.lit(None).cast("string").alias("name"))]
    groups += [F.struct(F.lit(g).alias("group"), F.col(g).alias("name")) for g in GROUPS]
    enrolled, capacity = F.col("enrolled").cast("long"), F.col("capacity").cast("long")
    rates = lines.filter("capacity > 0").select("enrolled", "capacity", F.inline(F.array(*groups))).groupBy("group", "name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(enrolled / capacity, 0.5, 1000).alias("fill"),
        F.sum(enrolled).alias("enrolled"), F.sum(capacity).alias("capacity"))
    return rates.filter((F.col("group") == "all") | (F.col("lines") >= LEAST))


def predict(lines: DataFrame, model: DataFrame) -> DataFrame:
    """``lines`` with ``predicted``, the expected students, and ``rule``, seats times the overall share."""
    whole = model.filter("group = 'all'").first()
    fill, rule = (whole.fill, whole.enrolled / whole.capacity) if whole else (0.0, 0.0)
    share = F.lit(float(fill))
    for g in GROUPS:
        own = model.filter(F.col("group") == g).select(
            F.col("name").alias(g), ((F.col("fill") - fill) * F.col("lines") / (F.col("lines") + STEADY)).alias(f"_{g}"))
        lines = lines.join(own, g, "left")
        share = share + F.coalesce(f"_{g}", F.lit(0.0))
    seats = F.greatest(F.col("capacity").cast("double"), F.lit(0.0))
    return lines.withColumns({"predicted": seats * F.greatest(share, F.lit(0.0)), "rule": F.col("capacity") * F.lit(float(rule))})


def section_enrollment_prediction(parsed: DataFrame) -> DataFrame:
    """Each line of the newest year with its students as predicted from earlier years.

    The model is stored, with its mean error and that of the simple rule
    (seats times the overall share of filled seats) beside it, and read back.
    No rows if there is no earlier year.
    """
    spark, lines = parsed.sparkSession, _lines(parsed)
    newest = lines.agg(F.max("year")).first()[0]
    folder = fresh_dir(spark, "enrollment-model")
    fill_rates(lines.filter(F.col("year") < newest)).write.parquet(f"{folder}/fill-rates")
    model = spark.read.parquet(f"{folder}/fill-rates")
    earlier = newest is not None and not lines.filter(F.col("year") < newest).isEmpty()
    predicted = predict(lines.filter((F.col("year") == newest) & F.lit(earlier)), model)
    predicted.agg(*[F.avg(F.abs(F.col(c) - F.col("enrolled"))).alias(f"{c}_error") for c in ("predicted", "rule")]) \
        .write.parquet(f"{folder}/errors")
    return predicted.select("file_name", "line_no", "year", "capacity", "enrolled", "predicted")
