"""Final enrollment per section, forecast while registration is still open.

What students do in the last weeks depends on how full a section is by then:
half-empty ones go on filling, full ones stay. So the share of its seats that a
section still gains is learned for each tenth of its seats filled so far, as the
median over earlier years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatplan.functions.columns import year_of
from seatplan.session import fresh_dir

CUT_OFF_HOURS = 60 * 24
LEAST = 20  # sections from which a tenth has its own median


def sections_at_cut_off(feed: DataFrame, hours: int = CUT_OFF_HOURS) -> DataFrame:
    """Each section's students ``hours`` before its semester's last event, and its final ones.

    ``class_nbr, semester, year, enrolled_then, capacity_then, final``; all but
    the first three are null where the section did not exist at the time.
    Repeated events change nothing.
    """
    ends = feed.groupBy("semester").agg(F.max("event_time").alias("_end"))
    alive = lambda c: F.when(F.col("op") != "delete", F.col(c)).alias(c)
    state = F.struct("event_time", "event_id", alive("enrolled"), alive("capacity"))
    before = F.unix_micros("event_time") <= F.unix_micros("_end") - F.lit(hours * 3_600_000_000)
    states = feed.withColumn("year", year_of("semester")).filter("year IS NOT NULL").join(ends, "semester").groupBy(
        "class_nbr", "semester", "year").agg(F.max(F.when(before, state)).alias("then"), F.max(state).alias("last"))
    return states.select("class_nbr", "semester", "year", F.col("then.enrolled").alias("enrolled_then"),
                         F.col("then.capacity").alias("capacity_then"), F.col("last.enrolled").alias("final"))


def _tenth() -> Column:
    """Tenths of the seats that were filled at the cut-off, at most 10; null without seats."""
    filled = F.floor(10 * F.col("enrolled_then").cast("long") / F.col("capacity_then"))
    return F.when(F.col("capacity_then") > 0, F.greatest(F.least(filled, F.lit(10)), F.lit(0)).cast("int"))


def learn_gains(sections: DataFrame) -> DataFrame:
    """The model: per tenth its number of ``sections``, median ``gain`` in shares of the seats, and summed students.

    The row without a tenth is for sections without seats.
    """
    both = sections.filter("enrolled_then IS NOT NULL AND final IS NOT NULL").withColumn("tenth", _tenth())
    gain = F.when(F.col("tenth").isNotNull(), (F.col("final").cast("double") - F.col("enrolled_then")) / F.col("capacity_then"))
    # Counted by thousandths first, so the medians are exact for these and of bounded size.
    counted = both.groupBy("tenth", F.round(gain, 3).alias("gain")).agg(
        F.count(F.lit(1)).alias("sections"), *[F.sum(F.col(c).cast("long")).alias(c) for c in ("enrolled_then", "final")])
    return counted.groupBy("tenth").agg(
        F.percentile("gain", 0.5, F.col("sections")).alias("gain"),
        *[F.sum(c).alias(c) for c in ("sections", "enrolled_then", "final")])


def forecast(sections: DataFrame, model: DataFrame) -> DataFrame:
    """``sections`` with ``predicted`` and ``rule``, the students so far times their overall growth in earlier years."""
    rows = model.collect()  # eleven tenths and one more at most
    then, final = (sum(r[c] or 0 for r in rows) for c in ("enrolled_then", "final"))
    gain = F.lit(None).cast("double")
    for r in rows:
        if r.tenth is not None and r.sections >= LEAST:
            gain = F.when(_tenth() == r.tenth, F.lit(r.gain)).otherwise(gain)
    rule = F.col("enrolled_then") * F.lit(max(final / then, 0.0) if then > 0 else 1.0)
    own = F.col("enrolled_then") + gain * F.col("capacity_then")
    return sections.withColumns({"rule": rule, "predicted": F.greatest(F.coalesce(own, rule), F.lit(0.0))})


def final_enrollment_forecast(feed: DataFrame) -> DataFrame:
    """The newest year's sections with their students at the cut-off and the final number expected.

    The model is stored and read back, with its mean error and that of the
    simple rule beside it. No rows if there is no earlier year.
    """
    spark, folder = feed.sparkSession, fresh_dir(feed.sparkSession, "pace-model")
    sections_at_cut_off(feed).write.parquet(f"{folder}/sections")
    sections = spark.read.parquet(f"{folder}/sections")
    first, newest = sections.agg(F.min("year"), F.max("year")).first()
    learn_gains(sections.filter(F.col("year") < newest)).write.parquet(f"{folder}/gains")
    open_ = sections.filter((F.col("year") == newest) & F.lit(first != newest) & F.col("enrolled_then").isNotNull())
    forecasts = forecast(open_, spark.read.parquet(f"{folder}/gains"))
    forecasts.filter("final IS NOT NULL").agg(*[F.avg(F.abs(F.col(c) - F.col("final"))).alias(f"{c}_error")
                                                for c in ("predicted", "rule")]).write.parquet(f"{folder}/errors")
    return forecasts.select("class_nbr", "semester", "enrolled_then", "predicted")
