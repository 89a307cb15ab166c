"""How far the clients to be scored differ from those a model was trained on.

Both tables are counted by column and value in one pass, and everything else follows from these
merged counts, which are far fewer than the rows for codes and flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.operators.ranking import running_totals
from meterlens.plans import features
from meterlens.sources.storage import checkpoint

SIDES = ["train", "scoring"]


def value_counts(train: DataFrame, scoring: DataFrame, columns: list[str]) -> DataFrame:
    """How often each value of each column occurs in both tables: text in ``word``, anything else in ``number``."""
    kinds = {f.name: f.dataType for f in train.schema}

    def listed(df: DataFrame, side: str) -> DataFrame:
        values = []
        for c in columns:
            is_text = isinstance(kinds[c], T.StringType)
            word = F.col(c) if is_text else F.lit(None).cast("string")
            number = F.lit(None).cast("double") if is_text else F.col(c).cast("double")
            values.append(F.struct(F.lit(c).alias("feature"), F.lit(is_text).alias("is_text"), word.alias("word"), number.alias("number")))
        return df.select(F.inline(F.array(*values)), *(F.lit(int(side == s)).alias(s) for s in SIDES))

    both = listed(train, "train").unionByName(listed(scoring, "scoring"))
    return both.groupBy("feature", "is_text", "word", "number").agg(*(F.sum(s).alias(s) for s in SIDES))


def distribution_drift(train: DataFrame, scoring: DataFrame, columns: list[str]) -> DataFrame:
    """Missing values, means and the distance of both distributions for each of ``columns``.

    The distance is half the summed difference of the values' shares for text, and the largest
    difference of the shares up to any value for numbers. NULLs count as missing only.
    """
    counts = checkpoint(value_counts(train, scoring, columns))
    present = F.col("word").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("feature", "is_text").agg(
        *(F.sum(F.when(present, F.col(s)).otherwise(0)).alias(f"n_{s}") for s in SIDES),
        *(F.sum(F.when(~present, F.col(s)).otherwise(0)).alias(f"nulls_{s}") for s in SIDES),
        *(F.sum(F.col("number") * F.col(s)).alias(f"sum_{s}") for s in SIDES),
    )
    # One row for each column.
    totals = checkpoint(totals)

    def gap(prefix: str):
        shares = [F.try_divide(F.col(f"{prefix}{s}"), F.col(f"n_{s}")) for s in SIDES]
        return F.abs(shares[0] - shares[1])

    words = counts.where("word is not null").join(totals, ["feature", "is_text"])
    words = words.groupBy("feature").agg((F.sum(gap("")) / 2).alias("distance"))
    numbers = running_totals(counts.where("number is not null").select("feature", "number", *SIDES), ["feature"], "number", SIDES)
    numbers = numbers.join(totals, "feature").groupBy("feature").agg(F.max(gap("upto_")).alias("distance"))
    return totals.join(words.unionByName(numbers), "feature", "left").select(
        "feature",
        *(F.try_divide(100 * F.col(f"nulls_{s}"), F.col(f"n_{s}")).alias(f"{s}_missing") for s in SIDES),
        *(F.when(~F.col("is_text"), F.try_divide(F.col(f"sum_{s}"), F.col(f"n_{s}"))).alias(f"{s}_mean") for s in SIDES),
        # Shares summed in doubles may end a little above one.
        F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"),
    )


def training_scoring_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the mean profile's columns between labelled and unlabelled clients."""
    train, scoring = (features.client_profile(*features.billing_tables(spark, sf_dir, labelled=side)) for side in (True, False))
    return distribution_drift(train, scoring, [c for c in scoring.columns if c in train.columns and c != "client_id"])


_TEXT = ["disrict", "client_catg", "region", "tarif_type", "counter_code"]
_NUMBERS = ["creation_date", "transactions_count", "counter_statue", "reading_remarque", "counter_coefficient", *features.TIERS, *features.FUEL_FLAGS]


def _column_sql(column: str) -> str:
    is_text = column in _TEXT
    value = column if is_text else f"CAST({column} AS DOUBLE)"
    both = f"(SELECT {value} AS v, 1 AS t FROM train UNION ALL SELECT {value}, 0 FROM scoring)"
    sums = "sum(t) AS a, sum(1 - t) AS b"
    if not is_text:
        sums = "sum(sum(t)) OVER (ORDER BY v) AS a, sum(sum(1 - t)) OVER (ORDER BY v) AS b"
    distance = "sum(abs(a / nullif(n, 0) - b / nullif(m, 0))) / 2" if is_text else "max(abs(a / nullif(n, 0) - b / nullif(m, 0)))"
    mean = "CAST(NULL AS DOUBLE)" if is_text else "avg({0}) FILTER (WHERE t = {1})"
    return f"""
SELECT '{column}' AS feature, 100.0 * nulls_a / nullif(n, 0) AS train_missing, 100.0 * nulls_b / nullif(m, 0) AS scoring_missing,
       train_mean, scoring_mean, (SELECT {distance} FROM (SELECT v, {sums} FROM {both} WHERE v IS NOT NULL GROUP BY v)) AS distance
FROM (SELECT count(v) FILTER (WHERE t = 1) AS n, count(v) FILTER (WHERE t = 0) AS m,
             count(*) FILTER (WHERE v IS NULL AND t = 1) AS nulls_a, count(*) FILTER (WHERE v IS NULL AND t = 0) AS nulls_b,
             {mean.format("v", 1)} AS train_mean, {mean.format("v", 0)} AS scoring_mean FROM {both})
"""


TRAINING_SCORING_DRIFT_SQL = f"""
WITH train AS ({features.CLIENT_FEATURES_MEAN_SQL}), scoring AS ({features.UNLABELLED_CLIENT_FEATURES_SQL})
{" UNION ALL ".join(_column_sql(c) for c in _TEXT + _NUMBERS)}
"""
