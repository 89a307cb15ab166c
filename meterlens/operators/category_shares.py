"""Category codes as numbers: how often rows with the same code had the label before.

Training rows are put in a fixed random order, a hash of their key. A row's code becomes the share
of labelled rows among the earlier rows with that code, so no row ever sees its own label. Rows to
be scored get the share over all training rows.

Defined results: null counts as a code of its own; a code without earlier rows has the share
``prior``, which weighs as much as one row; the key must be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The share expected of a code that no row has shown yet.
PRIOR = 0.05
#: Rows whose running sums are made in one sorted stretch; a frequent code has many stretches.
STRETCH_ROWS = 100_000
ORDER_BITS = 40


def _codes(df: DataFrame, columns: list[str], *keep: str) -> DataFrame:
    """A row for each row of ``df`` and column, with the names in ``keep``, ``column`` and ``code``."""
    codes = [F.struct(F.lit(c).alias("column"), F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias("code")) for c in columns]
    return df.select(*keep, F.inline(F.array(*codes)))


def _replaced(df: DataFrame, shares: DataFrame, columns: list[str], key: str) -> DataFrame:
    """``df`` with its ``columns`` replaced by the ``share`` of each ``key`` and ``column``."""
    wide = shares.groupBy(key).agg(*(F.max(F.when(F.col("column") == c, F.col("share"))).alias(c) for c in columns))
    return df.drop(*columns).join(wide, key)


def earlier_shares(
    train: DataFrame, columns: list[str], key: str, label: str, seed: int, prior: float = PRIOR, stretch_rows: int = STRETCH_ROWS
) -> DataFrame:
    """Training rows with each code replaced by its labelled share among earlier rows."""
    stretches = max(1, train.count() // stretch_rows)
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << ORDER_BITS))
    rows = _codes(train.withColumn("place", place), columns, key, "place", F.coalesce(F.col(label).cast("long"), F.lit(0)).alias("hit"))
    rows = rows.withColumn("stretch", F.shiftright(F.col("place") * stretches, ORDER_BITS))

    group = ["column", "code", "stretch"]
    before = Window.partitionBy("column", "code").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group).agg(F.sum("hit").alias("hits"), F.count("*").alias("n"))
    sums = sums.select(*group, *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("hits", "n")))

    inside = Window.partitionBy(*group).orderBy("place", key).rowsBetween(Window.unboundedPreceding, -1)
    own_hits, own_n = F.coalesce(F.sum("hit").over(inside), F.lit(0)), F.count("hit").over(inside)
    running = rows.withColumns({"own_hits": own_hits, "own_n": own_n}).join(sums, group)
    share = (F.col("hits") + F.col("own_hits") + prior) / (F.col("n") + F.col("own_n") + 1)
    return _replaced(train, running.select(key, "column", share.alias("share")), columns, key)


def total_shares(train: DataFrame, columns: list[str], label: str, prior: float = PRIOR) -> DataFrame:
    """The labelled ``share`` of each ``column`` and ``code`` over all training rows."""
    hits = F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0))
    return _codes(train, columns, label).groupBy("column", "code").agg(((hits + prior) / (F.count("*") + 1)).alias("share"))


def with_shares(df: DataFrame, totals: DataFrame, columns: list[str], key: str, prior: float = PRIOR) -> DataFrame:
    """Rows to be scored with each code replaced by its share in ``totals``."""
    found = _codes(df, columns, key).join(totals, ["column", "code"], "left")
    return _replaced(df, found.select(key, "column", F.coalesce("share", F.lit(prior)).alias("share")), columns, key)
