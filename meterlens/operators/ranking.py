"""Exact ranks and running totals without single-task windows.

A window ordered over a whole class would send that class (94% of clients
for the honest class) to one task. Both operators here split the order into
monotone buckets, count each bucket in a small table, turn those counts into
offsets, and rank or sum only within buckets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets of the hash order used for ranks: 2**10 buckets per group.
RANK_BUCKET_BITS = 10


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of ``cols`` salted with ``seed``; the same for any partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_ranks(
    df: DataFrame,
    key_cols: list[str],
    seed: int,
    group_cols: list[str] | None = None,
    rank_col: str = "_rank",
    bits: int = RANK_BUCKET_BITS,
) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row within its group when
    ordered by a seeded hash of ``key_cols`` (keys break hash ties).

    The result depends only on the data and the seed, never on partitioning.
    Bucket offsets come from a table of at most ``groups * 2**bits`` rows.
    """
    group_cols = list(group_cols or [])
    h = seeded_hash(seed, *key_cols)
    hashed = df.withColumns({"_h": h, "_b": F.shiftright(h, 64 - bits)})
    counts = hashed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*group_cols, "_b").orderBy("_h", *key_cols)
    ranked = hashed.withColumn("_rn", F.row_number().over(within))
    return (
        ranked.join(F.broadcast(offsets), [*group_cols, "_b"], "inner")
        .withColumn(rank_col, F.col("_offset") + F.col("_rn") - 1)
        .drop("_h", "_b", "_rn", "_offset")
    )


def _bucket_of(value: Column, cuts: list[float]) -> Column:
    """Index of the bucket holding ``value``: how many cut points are strictly below it.

    Built as a balanced tree of comparisons, so a row costs log2(len(cuts)) tests.
    """

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value > F.lit(cuts[mid]), tree(mid + 1, hi)).otherwise(tree(lo, mid))

    return tree(0, len(cuts))


def running_totals_from_top(
    df: DataFrame, value: str, measures: list[str], buckets: int = 64
) -> DataFrame:
    """Cumulative sums of ``measures`` over rows whose ``value`` is at least each row's.

    ``df`` must hold one row per distinct ``value``. Adds ``cum_<measure>``.
    Values are split into ranges at approximate quantiles; each range is summed
    on its own, and ranges above it contribute a precomputed offset.
    """
    cuts_row = df.select(
        F.percentile_approx(value, [i / buckets for i in range(1, buckets)], 10000).alias("c")
    ).first()
    cuts = sorted(set(cuts_row["c"] or []))
    b = df.withColumn("_b", _bucket_of(F.col(value), cuts))
    totals = b.groupBy("_b").agg(*[F.sum(m).alias(f"_t_{m}") for m in measures])
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_b", *[F.coalesce(F.sum(f"_t_{m}").over(above), F.lit(0)).alias(f"_o_{m}") for m in measures]
    )
    within = Window.partitionBy("_b").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed = b.withColumns({f"_w_{m}": F.sum(m).over(within) for m in measures})
    return (
        summed.join(F.broadcast(offsets), "_b", "inner")
        .withColumns({f"cum_{m}": F.col(f"_o_{m}") + F.col(f"_w_{m}") for m in measures})
        .drop("_b", *[f"_o_{m}" for m in measures], *[f"_w_{m}" for m in measures])
    )


def running_totals(df: DataFrame, groups: list[str], value: str, measures: list[str], buckets: int = 64) -> DataFrame:
    """Add ``upto_<measure>``: the sums over the rows of the same group whose ``value`` is at most each row's.

    ``df`` must hold one row per group and distinct ``value``, neither NULL. Each group's values are
    cut into ranges that are summed on their own, so a long group is spread over many tasks.
    """
    shares = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*groups).agg(F.percentile_approx(value, shares, 10000).alias("_cuts"))
    ranged = df.join(cuts, groups).withColumn("_b", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    totals = ranged.groupBy(*groups, "_b").agg(*[F.sum(m).alias(f"_t_{m}") for m in measures])
    below = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_b", *[F.coalesce(F.sum(f"_t_{m}").over(below), F.lit(0)).alias(f"_o_{m}") for m in measures])
    within = Window.partitionBy(*groups, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({f"_w_{m}": F.sum(m).over(within) for m in measures}).join(offsets, [*groups, "_b"])
    summed = summed.withColumns({f"upto_{m}": F.col(f"_o_{m}") + F.col(f"_w_{m}") for m in measures})
    return summed.drop("_b", *[f"_o_{m}" for m in measures], *[f"_w_{m}" for m in measures])


def largest_remainder_quotas(sizes: dict, share: float, total: int) -> dict:
    """Split ``total`` over groups in proportion to ``sizes`` (by ``share``) so each
    group gets the floor or ceiling of ``share * size``."""
    frac = Fraction(str(share))
    exact = {g: frac * n for g, n in sizes.items()}
    quota = {g: int(v // 1) for g, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(sizes, key=lambda g: (-(exact[g] - quota[g]), str(g)))
    for g in order[: max(left, 0)]:
        quota[g] += 1
    return quota
