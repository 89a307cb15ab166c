"""Exact, repeatable sampling, splitting and rebalancing of labelled rows.

Every draw is a seeded hash rank (see ``ranking.hash_ranks``), so sizes are
exact and the chosen rows depend only on the data and the seed. Only class
counts, one row per class, reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.ranking import hash_ranks, largest_remainder_quotas, seeded_hash


def class_sizes(df: DataFrame, label: str = "target") -> dict:
    """Rows per class; one small row per class value."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def sample_exact(df: DataFrame, n: int, seed: int, key: list[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for any partitioning.

    These are the first ``n`` in the order of a seeded hash, so each task passes on ``n`` rows at most.
    """
    return df.withColumn("_h", seeded_hash(seed, *key)).orderBy("_h", *key).limit(n).drop("_h")


def sample_per_class(df: DataFrame, n_per_class: int, seed: int, key: list[str], label: str = "target") -> DataFrame:
    """``min(n_per_class, class size)`` rows of each class, without replacement."""
    classes = [r[0] for r in df.select(label).distinct().collect()]
    parts = [sample_exact(df.where(F.col(label).eqNullSafe(F.lit(c))), n_per_class, seed, key) for c in classes]
    return reduce(DataFrame.unionByName, parts) if parts else df


def _assign_by_quota(ranked: DataFrame, label: str | None, cuts: list[tuple[str, dict]], rest: str) -> DataFrame:
    """Name each row after the first cut whose per-class rank limit it falls under."""
    expr = None
    for name, limits in cuts:
        for cls, limit in limits.items():
            cond = F.col("_rank") < F.lit(limit)
            if label is not None:
                cond = (F.col(label).eqNullSafe(F.lit(cls))) & cond
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(rest) if expr is None else expr.otherwise(F.lit(rest))
    return ranked.withColumn("split", expr).drop("_rank")


def split_random(df: DataFrame, test_share: float, seed: int, key: list[str]) -> DataFrame:
    """Unstratified split: exactly ``ceil(test_share * N)`` rows get ``split = 'test'``."""
    n = df.count()
    n_test = math.ceil(Fraction(str(test_share)) * n)
    ranked = hash_ranks(df, key, seed)
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank")


def split_stratified(
    df: DataFrame, test_share: float, seed: int, key: list[str], label: str = "target"
) -> DataFrame:
    """Stratified split: ``ceil(test_share * N)`` test rows, each class within 1 of its share."""
    sizes = class_sizes(df, label)
    total = math.ceil(Fraction(str(test_share)) * sum(sizes.values()))
    quotas = largest_remainder_quotas(sizes, test_share, total)
    ranked = hash_ranks(df, key, seed, group_cols=[label])
    return _assign_by_quota(ranked, label, [("test", quotas)], "train")


def split_three_way(
    df: DataFrame, seed: int, key: list[str], label: str = "target", held_share: float = 0.3
) -> DataFrame:
    """Stratified train / validation / test split: ``h = ceil(0.3 N)`` held out, ``ceil(h / 2)`` of them test."""
    sizes = class_sizes(df, label)
    held_total = math.ceil(Fraction(str(held_share)) * sum(sizes.values()))
    held = largest_remainder_quotas(sizes, held_share, held_total)
    test_total = math.ceil(Fraction(held_total, 2))
    test = {c: held[c] // 2 for c in held}
    odd = sorted((c for c in held if held[c] % 2 == 1), key=lambda c: (-sizes[c], str(c)))
    for c in odd[: test_total - sum(test.values())]:
        test[c] += 1
    ranked = hash_ranks(df, key, seed, group_cols=[label])
    return _assign_by_quota(ranked, label, [("test", test), ("validation", held)], "train")


def stratified_folds(df: DataFrame, k: int, seed: int, key: list[str], label: str = "target") -> DataFrame:
    """Fold ``0..k-1`` per row; within each class fold sizes differ by at most one."""
    ranked = hash_ranks(df, key, seed, group_cols=[label])
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def oversample(df: DataFrame, seed: int, key: list[str], label: str = "target") -> DataFrame:
    """Keep every row (``copy = 0``) and redraw rows of the smaller class with
    replacement until both classes are equal; a row's redraws get ``copy`` 1, 2, ...

    Draws are generated as a distributed range and matched to minority rows by
    rank, so nothing is collected but the class counts.
    """
    sizes = class_sizes(df, label)
    base = df.withColumn("copy", F.lit(0))
    if len(sizes) < 2:
        return base
    minority = min(sizes, key=lambda c: (sizes[c], str(c)))
    majority_n = max(sizes.values())
    m = sizes[minority]
    deficit = majority_n - m
    if deficit <= 0 or m == 0:
        return base
    spark = df.sparkSession
    draws = spark.range(deficit).withColumn(
        "_rank", F.pmod(seeded_hash(seed + 1, F.col("id")), F.lit(m))
    )
    ranked = hash_ranks(df.filter(F.col(label).eqNullSafe(F.lit(minority))), key, seed)
    drawn = ranked.join(draws, "_rank", "inner")
    numbered = drawn.withColumn(
        "copy",
        F.row_number().over(Window.partitionBy(*key).orderBy("id")).cast("int"),
    ).drop("_rank", "id")
    return base.unionByName(numbered)


def undersample(df: DataFrame, ratio: float, seed: int, key: list[str], label: str = "target") -> DataFrame:
    """Keep the smaller class and ``min(floor(m / ratio), M)`` rows of the larger one."""
    sizes = class_sizes(df, label)
    if len(sizes) < 2:
        return df
    minority = min(sizes, key=lambda c: (sizes[c], str(c)))
    m = sizes[minority]
    keep_major = int(Fraction(m) / Fraction(str(ratio)))
    ranked = hash_ranks(df, key, seed, group_cols=[label])
    is_minor = F.col(label).eqNullSafe(F.lit(minority))
    return ranked.filter(is_minor | (F.col("_rank") < keep_major)).drop("_rank")


def balanced_weights(df: DataFrame, label: str = "target") -> DataFrame:
    """Weight ``N / (2 * N_c)`` per row, so each class carries half the total weight."""
    sizes = class_sizes(df, label)
    n = sum(sizes.values())
    expr = None
    for cls, nc in sizes.items():
        w = F.lit(n / (2 * nc))
        cond = F.col(label).eqNullSafe(F.lit(cls))
        expr = F.when(cond, w) if expr is None else expr.when(cond, w)
    return df.withColumn("weight", expr.cast("double"))
