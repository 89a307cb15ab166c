"""Exact quantiles from counts, with no group or value range gathered in one buffer.

Values are counted by group and value, so ties cost one row. The counts are added up by range
first: a range holds the numbers with the same sign and the same leading bits, and a group has few
of them. This shows in which ranges the wanted ranks lie, and only there single values are looked
at. Groups of any size take the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.sources.storage import checkpoint

#: Ranges between a number and its double.
RANGES_PER_OCTAVE = 256
#: Moves the logarithm of the smallest number above zero.
SMALLEST = 1100


def leading_part(value: Column) -> Column:
    """The number of a value's range; it never falls as the value grows. Not a number is the greatest."""
    size = F.floor((F.log2(F.abs(value)) + SMALLEST) * RANGES_PER_OCTAVE)
    return F.when(F.isnan(value), F.lit((1 << 63) - 1)).when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0))


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float]) -> DataFrame:
    """Per group, ``q0..q{k-1}``: the ``probs`` quantiles of the non-NULL values with
    linear interpolation at position ``p * (n - 1)`` of the sorted values.

    Group columns must not be NULL. Groups without values get no row.
    """
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where("_v is not null")
    counts = checkpoint(values.groupBy(*group_cols, "_v").agg(F.count("*").alias("_n")).withColumn("_range", leading_part(F.col("_v"))))

    group = Window.partitionBy(*group_cols)
    upto = F.sum("_in").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranges = counts.groupBy(*group_cols, "_range").agg(F.sum("_n").alias("_in"))
    ranges = ranges.select(*group_cols, "_range", F.sum("_in").over(group).alias("_all"), (upto - F.col("_in")).alias("_before"), upto.alias("_upto"))

    positions = [F.lit(p) * (F.col("_all") - 1) for p in probs]
    ranks = [F.floor(p) for p in positions] + [F.ceil(p) for p in positions]
    holds_one = F.exists(F.array(*ranks), lambda r: (F.col("_before") <= r) & (r < F.col("_upto")))
    near = counts.join(ranges.where(holds_one).drop("_upto"), [*group_cols, "_range"])

    within = Window.partitionBy(*group_cols, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = near.withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
    # The value at a rank is the smallest one up to which there are more values than the rank.
    found = [F.min(F.when(F.col("_upto") > r, F.col("_v"))).alias(f"_r{i}") for i, r in enumerate(ranks)]
    picked = placed.groupBy(*group_cols).agg(F.first("_all").alias("_all"), *found)
    quantiles = []
    for i, position in enumerate(positions):
        low, high = F.col(f"_r{i}"), F.col(f"_r{i + len(probs)}")
        between = low + (position - F.floor(position)) * (high - low)
        quantiles.append(F.when(low == high, low).otherwise(between).alias(f"q{i}"))
    return picked.select(*group_cols, *quantiles)
