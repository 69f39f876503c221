"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

STEPS = 1_000_000


def fold(key: Column, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, from the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def balanced_sample(rows: DataFrame, label: str, per_label: int, seed: int = 17) -> DataFrame:
    """About ``per_label`` rows at most of each label, chosen by a seeded hash of ``doc_id``.

    Labels with fewer rows keep them all. ``sample_weight`` says how many rows
    each stands for; a model that minds it learns the labels' true ratio,
    however large the table is. Rows without a label are left out.
    """
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, min(STEPS, max(1, per_label * STEPS // count))).otherwise(share)
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(STEPS)) < share
    return rows.where(F.col(label).isNotNull() & chosen).withColumn(
        "sample_weight", F.lit(float(STEPS)) / F.greatest(share, F.lit(1)))
