"""Year-over-year changes, running extremes, running sums and trend fits.

These work on aggregated series (one row per entity and year), never on raw
lines, and none of them funnels a whole table through one task:

- ``year_over_year`` is an equi-join of the series with itself shifted by
  one year, partitioned by entity and year.
- ``running_extremes`` and ``running_sums`` are prefix scans over a global
  order. They run as a two-level scan: rows are bucketed by an
  order-preserving key, each bucket is scanned in parallel, and a small
  table of per-bucket carries (its size is bounded by the bucket key's
  domain, not by the data) is scanned once and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatplan.functions.columns import entity_year_key, pair_label, utf8_prefix

# Two UTF-8 bytes of the order key bound the carry table at 65,536 rows.
PREFIX_BYTES = 2


def year_over_year(
    series: DataFrame,
    entity: str | None,
    value: str,
    sep: str = "_",
    year: str = "year",
) -> DataFrame:
    """Change of ``value`` between consecutive years of each entity.

    One row per (entity, y) with both y and y + 1 present:
    ``entity?, from_year, to_year, pair_label, delta``. A missing year gives
    no pair on either side; zero deltas are kept. ``pair_label`` is
    '<entity><sep><y> - <entity><sep><y+1>' or '<y> - <y+1>'.

    ``series`` holds one row per entity and year. Each row takes part in two
    pairs, as the earlier and as the later year, so it is read once and not
    joined with itself.
    """
    keys = [entity] if entity else []
    y = F.col(year).cast("long")
    sides = series.filter(F.col(year).isNotNull()).select(*keys, F.inline(F.array(
        F.struct(y.alias("_from"), F.lit(False).alias("_later"), F.col(value).alias("_value")),
        F.struct((y - 1).alias("_from"), F.lit(True).alias("_later"), F.col(value).alias("_value")),
    )))
    pairs = sides.groupBy(*keys, "_from").agg(
        F.count(F.lit(1)).alias("_sides"),
        (F.max(F.when(F.col("_later"), F.col("_value"))) - F.max(F.when(~F.col("_later"), F.col("_value")))).alias("delta"),
    ).filter("_sides = 2")
    year_type = series.schema[year].dataType
    return pairs.select(
        *keys,
        F.col("_from").cast(year_type).alias("from_year"),
        (F.col("_from") + 1).cast(year_type).alias("to_year"),
        "delta",
    ).select(
        *keys,
        "from_year",
        "to_year",
        pair_label(
            entity_year_key(entity, "from_year", sep), entity_year_key(entity, "to_year", sep)
        ).alias("pair_label"),
        "delta",
    )


def _extreme_structs(delta: str, order: str, at: str) -> tuple[Column, Column]:
    """Candidates whose minimum is the largest rise and the largest fall.

    Ordering structs by (key, order) makes the earliest row win ties. A delta
    that is no number is neither rise nor fall; Spark sorts it above all others.
    """
    rise = F.when(
        (F.col(delta) > 0) & ~F.isnan(delta),
        F.struct((-F.col(delta)).alias("k"), F.col(order).alias("o"), F.col(at).alias("at")),
    )
    fall = F.when(
        F.col(delta) < 0,
        F.struct(F.col(delta).alias("k"), F.col(order).alias("o"), F.col(at).alias("at")),
    )
    return rise, fall


def _unpack_extremes(rise: Column, fall: Column, seed_at) -> list[Column]:
    return [
        F.coalesce(-rise["k"], F.lit(0)).alias("max_increase"),
        F.coalesce(rise["at"], F.lit(seed_at)).alias("max_increase_at"),
        F.coalesce(fall["k"], F.lit(0)).alias("max_decrease"),
        F.coalesce(fall["at"], F.lit(seed_at)).alias("max_decrease_at"),
    ]


def _least(a: Column, b: Column) -> Column:
    return F.least(a, b)


def running_extremes(
    deltas: DataFrame,
    order: str = "pair_label",
    at: str | None = None,
    seed_at="",
    delta: str = "delta",
    bucket: Column | None = None,
) -> DataFrame:
    """Adds the largest rise and fall seen so far, in ``order`` order.

    ``max_increase`` is the largest positive delta among this and all
    earlier rows (0 if none) and ``max_increase_at`` the ``at`` value of the
    earliest row holding it (``seed_at`` if none); ``max_decrease`` and
    ``max_decrease_at`` likewise for the most negative delta. Null deltas are
    skipped. ``bucket`` must be order-preserving: bucket(a) < bucket(b)
    implies a < b; by default the first two UTF-8 bytes of ``order``.
    """
    at = at or order
    bucket = bucket if bucket is not None else utf8_prefix(order, PREFIX_BYTES)
    rise, fall = _extreme_structs(delta, order, at)
    base = deltas.withColumn("_bucket", bucket)

    # Level 1: scan inside each bucket, in parallel.
    in_bucket = (
        Window.partitionBy("_bucket")
        .orderBy(F.col(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = base.withColumn("_r", F.min(rise).over(in_bucket)).withColumn(
        "_f", F.min(fall).over(in_bucket)
    )

    # Level 2: carry-in from all earlier buckets, over one row per bucket.
    summary = base.groupBy("_bucket").agg(F.min(rise).alias("_br"), F.min(fall).alias("_bf"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_bucket",
        F.min("_br").over(earlier).alias("_cr"),
        F.min("_bf").over(earlier).alias("_cf"),
    )
    joined = local.join(F.broadcast(carry), "_bucket", "left")
    r = _least(F.col("_cr"), F.col("_r"))
    f = _least(F.col("_cf"), F.col("_f"))
    return joined.select(*deltas.columns, *_unpack_extremes(r, f, seed_at))


def extremes(
    deltas: DataFrame,
    order: str = "pair_label",
    at: str | None = None,
    seed_at="",
    delta: str = "delta",
) -> DataFrame:
    """The overall largest rise and fall as one row; no row without pairs.

    A global aggregate with partial aggregation on every partition, so it
    equals the last row of ``running_extremes`` without a running scan.
    """
    at = at or order
    rise, fall = _extreme_structs(delta, order, at)
    agg = deltas.agg(
        F.min(rise).alias("_r"), F.min(fall).alias("_f"), F.count(F.lit(1)).alias("_n")
    )
    return agg.filter(F.col("_n") > 0).select(*_unpack_extremes(F.col("_r"), F.col("_f"), seed_at))


def extremes_by(
    deltas: DataFrame,
    keys: Sequence[str],
    order: str = "pair_label",
    at: str | None = None,
    seed_at="",
    delta: str = "delta",
) -> DataFrame:
    """Largest rise and fall per group, with the group's pair count."""
    at = at or order
    rise, fall = _extreme_structs(delta, order, at)
    agg = deltas.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"), F.min(rise).alias("_r"), F.min(fall).alias("_f")
    )
    return agg.select(*keys, "pairs", *_unpack_extremes(F.col("_r"), F.col("_f"), seed_at))


def running_sums(
    df: DataFrame,
    order: str,
    sums: Sequence[str],
    bucket: Column,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Adds running totals of ``sums`` over ``order`` (rows up to and including
    this one) within each ``partition`` group, as a two-level scan.
    ``order`` must be unique per row within a group and ``bucket``
    order-preserving with a small domain."""
    keys = list(partition)
    base = df.withColumn("_bucket", bucket)
    in_bucket = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.col(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = base.select(
        *df.columns, "_bucket", *[F.sum(s).over(in_bucket).alias(f"_l_{s}") for s in sums]
    )
    summary = base.groupBy(*keys, "_bucket").agg(*[F.sum(s).alias(f"_b_{s}") for s in sums])
    earlier = (
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(
        *keys, "_bucket", *[F.sum(f"_b_{s}").over(earlier).alias(f"_c_{s}") for s in sums]
    )
    # Without partition keys the carry table has one row per bucket, at most
    # 65,536 for a two-byte prefix, so it is broadcast; with keys it grows
    # with the number of groups and the join is left to the planner.
    carry = F.broadcast(carry) if not keys else carry
    joined = local.join(carry, [*keys, "_bucket"], "left")
    return joined.select(
        *[c for c in df.columns if c not in sums],
        *[
            (F.coalesce(F.col(f"_c_{s}"), F.lit(0)) + F.col(f"_l_{s}")).alias(s)
            for s in sums
        ],
    )


def byte_order_position(
    df: DataFrame, key: str, partition: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """1-based rank of ``key`` in ascending UTF-8 byte order within each
    ``partition`` group, for distinct keys; a distributed running count."""
    counted = df.withColumn(name, F.lit(1).cast("long"))
    return running_sums(
        counted, key, [name], utf8_prefix(key, PREFIX_BYTES), partition=partition
    )


def top_changes(
    deltas: DataFrame, k: int, keep: Sequence[str], delta: str = "delta", order: str = "pair_label"
) -> DataFrame:
    """The k largest rises and k largest falls, ranked 1..k per direction.

    Ties break by ``order`` ascending. Each direction is ranked with a
    window over only its own rows, after a per-partition top-k cut made by
    Spark's limit-aware sort.
    """
    rises = deltas.filter(F.col(delta) > 0).withColumn("direction", F.lit("rise"))
    falls = deltas.filter(F.col(delta) < 0).withColumn("direction", F.lit("fall"))
    out = []
    for part, key in ((rises, F.col(delta).desc()), (falls, F.col(delta).asc())):
        top = part.orderBy(key, F.col(order).asc()).limit(k)
        w = Window.partitionBy("direction").orderBy(key, F.col(order).asc())
        out.append(top.withColumn("rank", F.row_number().over(w)))
    both = out[0].unionByName(out[1])
    return both.select("direction", "rank", *keep)


def year_gaps(series: DataFrame, entity: str, year: str = "year") -> DataFrame:
    """Where an entity's yearly series breaks: ``entity, year, next_year,
    missing_years`` for each present year whose successor is absent but a
    later year exists."""
    w = Window.partitionBy(entity).orderBy(year)
    nxt = series.select(entity, year, F.lead(year).over(w).alias("next_year"))
    gaps = nxt.filter(F.col("next_year").cast("long") > F.col(year).cast("long") + 1)
    return gaps.select(
        entity,
        year,
        "next_year",
        (F.col("next_year").cast("long") - F.col(year) - 1).try_cast("int").alias("missing_years"),
    )


def active_year_runs(series: DataFrame, entity: str, value: str, year: str = "year") -> DataFrame:
    """Maximal runs of consecutive years per entity with the run's total.

    Gaps-and-islands: year minus its rank is constant along a run.
    """
    w = Window.partitionBy(entity).orderBy(year)
    tagged = series.withColumn(
        "_island", F.col(year).cast("long") - F.row_number().over(w)
    )
    runs = tagged.groupBy(entity, "_island").agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.sum(value).alias(value),
    )
    return runs.select(
        entity,
        "first_year",
        "last_year",
        (F.col("last_year").cast("long") - F.col("first_year") + 1).try_cast("int").alias("years"),
        value,
    )


def linear_forecast(series: DataFrame, entity: str, value: str, year: str = "year") -> DataFrame:
    """Ordinary least squares of value on year per entity, forecasting the
    year after the entity's last one. Entities with fewer than two points
    are absent. Sums are centred on the entity's mean year to keep the
    normal equations well conditioned. After the largest 32-bit year the
    forecast year is null; the forecast itself is still given."""
    pts = series.filter(F.col(value).isNotNull()).select(
        entity, F.col(year).cast("double").alias("_x"), F.col(value).cast("double").alias("_y"),
        F.col(year).alias("_year"),
    )
    stats = pts.groupBy(entity).agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("_x").alias("_mx"),
        F.avg("_y").alias("_my"),
        F.max("_year").alias("_last"),
        F.covar_pop("_x", "_y").alias("_cxy"),
        F.var_pop("_x").alias("_vx"),
    )
    fit = stats.filter((F.col("years") >= 2) & (F.col("_vx") > 0))
    slope = F.col("_cxy") / F.col("_vx")
    next_year = F.col("_last").cast("long") + 1
    return fit.select(
        entity,
        "years",
        slope.alias("slope"),
        next_year.try_cast("int").alias("forecast_year"),
        (F.col("_my") + slope * (next_year.cast("double") - F.col("_mx"))).alias("forecast"),
    )
