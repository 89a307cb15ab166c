"""Feature preparation outside a model pipeline: imputation, scaling, projection,
and one-hot encoding of scoring tables with the training vocabulary.

Fitted statistics (means, deviations, vocabularies) are one small row or list
computed by a distributed aggregate; applying them is a projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import modeling as ml
from meterlens.operators.encoding import add_missing_indicators, align_to, fit_vocabulary, one_hot
from meterlens.plans import features
from meterlens.schemas import ENCODED_CODE_COLUMNS, TIERS
from meterlens.sources.storage import checkpoint
from meterlens.sources.tables import read_table


def impute_with_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULLs by the column mean over all rows; an all-NULL column stays NULL."""
    means = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(means[c])) for c in columns if means[c] is not None})


def impute_zeros(df: DataFrame, columns: list[str]) -> DataFrame:
    """Treat exact zeros as missing: replace them by the mean of the values that are
    neither 0 nor NULL. NULLs stay NULL; a column without such values keeps its zeros."""
    means = df.agg(*[F.avg(F.when(F.col(c) != 0, F.col(c))).alias(c) for c in columns]).first()
    return df.withColumns(
        {c: F.when(F.col(c) == 0, F.lit(means[c])).otherwise(F.col(c)) for c in columns if means[c] is not None}
    )


def standardise(df: DataFrame, columns: list[str]) -> DataFrame:
    """Z-scores with the population deviation; a zero deviation only centres."""
    stats = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
    ).first()
    out = {}
    for c in columns:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        centred = F.col(c).cast("double") - F.lit(m)
        out[c] = centred / F.lit(s) if s else centred
    return df.withColumns(out)


def impute_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Max-change features with NULLs filled by each column's mean."""
    clients, invoices = features.billing_tables(spark, sf_dir)
    cols = [f"{t}_max_change" for t in TIERS]
    # Read for the means and again to fill them in; the invoices are aggregated once.
    profile = checkpoint(features.client_profile(clients, invoices, "max_change").select("client_id", *cols))
    return impute_with_means(profile, cols)


def impute_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean tiers with zeros replaced by the mean of non-zero values."""
    clients, invoices = features.billing_tables(spark, sf_dir)
    profile = features.client_profile(clients, invoices, "mean").select("client_id", *TIERS)
    return impute_zeros(profile, TIERS)


def impute_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Region codes with NULL replaced by the token 'missing'."""
    clients = read_table(spark, sf_dir, "client_train")
    return clients.select("client_id", F.coalesce(F.col("region"), F.lit("missing")).alias("region"))


def _behaviour(spark: SparkSession, sf_dir: str) -> DataFrame:
    clients, invoices = features.billing_tables(spark, sf_dir)
    return features.behaviour(clients, invoices)


def standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Behaviour features standardised to zero mean and unit population deviation."""
    cols = features.BEHAVIOUR_MEASURES
    scaled = standardise(_behaviour(spark, sf_dir), cols)
    return scaled.select("client_id", "target", *[F.col(c).cast("double").alias(c) for c in cols])


def pca_projection(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """First ``k`` principal components of the standardised behaviour features, with the label."""
    cols = features.BEHAVIOUR_MEASURES
    # Read for every statistic below; the invoices are aggregated once.
    rows = checkpoint(_behaviour(spark, sf_dir).select("client_id", "target", *cols))
    scaled = standardise(rows, cols).dropna(subset=cols)
    centred = _centre(scaled, cols)
    assembled = VectorAssembler(inputCols=cols, outputCol="x").transform(centred)
    model = PCA(k=k, inputCol="x", outputCol="pc").fit(assembled)
    projected = model.transform(assembled).withColumn("pc", vector_to_array("pc"))
    return projected.select("client_id", "target", *[F.col("pc")[i].alias(f"pc{i + 1}") for i in range(k)])


def _centre(df: DataFrame, cols: list[str]) -> DataFrame:
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.col(c) - F.lit(means[c]) for c in cols})


def encode_scoring_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The unlabelled clients' mean profile one-hot encoded with the training vocabulary."""
    clients, invoices = features.billing_tables(spark, sf_dir)
    train = features.client_profile(clients, invoices, "mean")
    vocab = fit_vocabulary(train, ENCODED_CODE_COLUMNS)
    s_clients, s_invoices = features.billing_tables(spark, sf_dir, labelled=False)
    return one_hot(features.client_profile(s_clients, s_invoices, "mean"), vocab)


def align_scoring_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Separately encoded training and scoring clients with the same columns, in the scoring order.

    Train-only indicators are false for scoring clients; scoring-only ones are NULL for training
    clients. ``part`` tells the two apart, and scoring clients have no ``target``.
    """
    clients, invoices = features.billing_tables(spark, sf_dir)
    train = features.encoded(features.client_profile(clients, invoices, "mean"))
    s_clients, s_invoices = features.billing_tables(spark, sf_dir, labelled=False)
    scoring = features.encoded(features.client_profile(s_clients, s_invoices, "mean"))
    scoring = add_missing_indicators(train, scoring)
    front = ["client_id", "target"]
    scoring = scoring.withColumn("target", F.lit(None).cast("int"))
    parts = {"train": align_to(train, scoring, front), "scoring": align_to(scoring, scoring, front)}
    train, scoring = (df.withColumn("part", F.lit(part)) for part, df in parts.items())
    return train.unionByName(scoring)


def preprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fitted preprocessing of the mean profile: numeric columns mean-imputed, text columns
    filled and one-hot encoded, one feature array per client."""
    clients, invoices = features.billing_tables(spark, sf_dir)
    profile = features.client_profile(clients, invoices, "mean")
    numeric, text = ml.feature_columns(profile, ["client_id", "target"])
    numeric = ml.present_columns(profile, numeric)
    model = Pipeline(stages=ml.preprocessing(numeric, text, "onehot")).fit(profile)
    return model.transform(profile).select("client_id", "target", vector_to_array("features").alias("features"))


IMPUTE_CATEGORY_SQL = "SELECT client_id, coalesce(region, 'missing') AS region FROM client_train"


def _impute_mean_sql() -> str:
    profile = features.CLIENT_FEATURES_MAX_CHANGE_SQL
    cols = [f"{t}_max_change" for t in TIERS]
    return f"""
WITH p AS ({profile}), m AS (SELECT {", ".join(f"avg({c}) AS {c}" for c in cols)} FROM p)
SELECT p.client_id, {", ".join(f"coalesce(p.{c}, m.{c}) AS {c}" for c in cols)} FROM p, m
"""


def _impute_zero_sql() -> str:
    profile = features.CLIENT_FEATURES_MEAN_SQL
    return f"""
WITH p AS ({profile}), m AS (SELECT {", ".join(f"avg({t}) FILTER (WHERE {t} <> 0) AS {t}" for t in TIERS)} FROM p)
SELECT p.client_id, {", ".join(f"CASE WHEN p.{t} = 0 AND m.{t} IS NOT NULL THEN m.{t} ELSE p.{t} END AS {t}" for t in TIERS)}
FROM p, m
"""


def _standard_scale_sql() -> str:
    cols = features.BEHAVIOUR_MEASURES
    return f"""
WITH b AS ({features.BEHAVIOUR_FEATURES_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in cols)} FROM b)
SELECT b.client_id, b.target, {", ".join(
    f"CASE WHEN s.s_{c} > 0 THEN (b.{c} - s.m_{c}) / s.s_{c} ELSE CAST(b.{c} AS DOUBLE) - s.m_{c} END AS {c}" for c in cols)}
FROM b, s
"""


IMPUTE_MEAN_SQL = _impute_mean_sql()
IMPUTE_ZERO_SQL = _impute_zero_sql()
STANDARD_SCALE_SQL = _standard_scale_sql()
