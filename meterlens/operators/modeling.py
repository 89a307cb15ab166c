"""Spark ML building blocks for the fraud models: preprocessing, estimators,
scoring, and cross-validated search with resampling inside training folds.

Preprocessing is part of every fitted ``PipelineModel``, so scoring reuses the
training vocabulary and means. Each fit is a distributed Spark ML job; a
search submits its fits from a small thread pool so several run at once.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.operators import forests, metrics

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def feature_columns(df: DataFrame, exclude: list[str]) -> tuple[list[str], list[str]]:
    """Numeric (booleans included) and text feature columns, leaving out ``exclude``."""
    numeric, text = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, NUMERIC):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            text.append(f.name)
    return numeric, text


def present_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Columns with at least one non-NULL value (a mean cannot be fitted on the others)."""
    if not columns:
        return []
    row = df.agg(*[F.count(c).alias(c) for c in columns]).first()
    return [c for c in columns if row[c] > 0]


def preprocessing(
    numeric: list[str],
    text: list[str],
    encode: str = "onehot",
) -> list:
    """Stages turning raw columns into one ``features`` vector.

    Numeric columns are cast to double and mean-imputed with training means.
    Text columns get 'missing' for NULL, then are indexed (``encode='index'``,
    kept categorical for trees) or one-hot encoded, unseen values giving
    all-false indicators.
    """
    nums, cats = list(numeric), list(text)
    select = ["*"]
    select += [f"CAST(`{c}` AS DOUBLE) AS `{c}__num`" for c in nums]
    select += [f"coalesce(CAST(`{c}` AS STRING), 'missing') AS `{c}__cat`" for c in cats]
    stages: list = [SQLTransformer(statement=f"SELECT {', '.join(select)} FROM __THIS__")]
    inputs = []
    if nums:
        stages.append(
            Imputer(strategy="mean", inputCols=[f"{c}__num" for c in nums], outputCols=[f"{c}__imp" for c in nums])
        )
        inputs += [f"{c}__imp" for c in nums]
    if cats:
        stages.append(
            StringIndexer(
                inputCols=[f"{c}__cat" for c in cats],
                outputCols=[f"{c}__idx" for c in cats],
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            )
        )
        if encode == "onehot":
            stages.append(
                OneHotEncoder(
                    inputCols=[f"{c}__idx" for c in cats],
                    outputCols=[f"{c}__vec" for c in cats],
                    # The indexer's own last index, for unseen values, is the one dropped.
                    dropLast=True,
                    handleInvalid="error",
                )
            )
            inputs += [f"{c}__vec" for c in cats]
        else:
            inputs += [f"{c}__idx" for c in cats]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages


def logistic(params: dict, n_rows: int, weighted: bool = False) -> LogisticRegression:
    """Logistic regression from a penalty name and an inverse strength ``C``.

    ``regParam = 1 / (C * n)`` on unstandardised features matches an objective
    that sums (rather than averages) the loss; L2 is ``elasticNetParam`` 0 and L1 is 1.
    The convergence tolerance defaults to 1e-4; every L-BFGS iteration is a Spark job.
    """
    mix = {"l2": 0.0, "l1": 1.0, "elasticnet": float(params.get("l1_ratio", 0.5)), "none": 0.0}[params.get("penalty", "l2")]
    reg = 0.0 if params.get("penalty") == "none" else 1.0 / (float(params.get("C", 1.0)) * max(n_rows, 1))
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=int(params.get("max_iter", 200)),
        regParam=reg, elasticNetParam=mix, standardization=False, tol=float(params.get("tol", 1e-4)),
    )
    if weighted:
        lr.setWeightCol("weight")
    return lr


def forest(params: dict, weighted: bool = False, seed: int = 42) -> RandomForestClassifier:
    share = params.get("feature_share", "sqrt")
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", seed=seed,
        numTrees=int(params.get("trees", 50)),
        maxDepth=min(int(params.get("depth", 10)), 30),
        minInstancesPerNode=int(params.get("leaf", 5)),
        featureSubsetStrategy=str(share),
        bootstrap=bool(params.get("bootstrap", True)),
        maxBins=int(params.get("max_bins", 64)),
        # Deep forests grow level by level; a larger statistics budget per pass and cached
        # node ids mean fewer passes over the data.
        maxMemoryInMB=1024,
        cacheNodeIds=True,
    )
    if weighted:
        rf.setWeightCol("weight")
    return rf


def boosted(params: dict, weighted: bool = False, seed: int = 42) -> GBTClassifier:
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", seed=seed, lossType="logistic",
        maxIter=int(params.get("rounds", 100)),
        maxDepth=int(params.get("depth", 5)),
        stepSize=float(params.get("rate", 0.1)),
        subsamplingRate=float(params.get("subsample", 1.0)),
        featureSubsetStrategy=str(params.get("feature_share", "all")),
        minInfoGain=float(params.get("min_gain", 0.0)),
        minInstancesPerNode=int(params.get("leaf", 1)),
        maxBins=int(params.get("max_bins", 64)),
        maxMemoryInMB=1024,
    )
    if weighted:
        gbt.setWeightCol("weight")
    return gbt


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model after its first ``rounds`` rounds, as a fit of that many would give it."""
    whole, make = model._java_obj, SparkContext.getOrCreate()._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    made = make(whole.uid(), whole.trees()[:rounds], whole.treeWeights()[:rounds])
    return model._copyValues(GBTClassificationModel(made), {model.maxIter: rounds})


def sized_for_training(df: DataFrame, rows_per_partition: int = 200_000, rows_per_core: int = 10_000) -> DataFrame:
    """Coalesce a materialised training table to about ``rows_per_partition`` rows per
    partition: iterative learners run several jobs per iteration, and each task of
    a near-empty partition costs scheduling time without doing work. A table with fewer
    partitions than cores gets one for each core, as long as that has ``rows_per_core`` rows."""
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    target = max(1, math.ceil(n / rows_per_partition), min(cores, n // rows_per_core))
    return df.coalesce(target) if df.rdd.getNumPartitions() > target else df


def with_label(df: DataFrame, label: str = "target") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def class_weight_column(df: DataFrame, positive_weight: float | None = None, balanced: bool = False,
                        label: str = "target") -> DataFrame:
    """Add ``weight``: balanced ``n / (2 n_c)``, or ``positive_weight`` for fraud rows and 1 otherwise."""
    if balanced:
        from meterlens.operators.sampling import balanced_weights

        return balanced_weights(df, label)
    w = float(positive_weight or 1.0)
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(w)).otherwise(F.lit(1.0)))


def score(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Fraud probability and an inclusive thresholded label per row."""
    out = model.transform(df).withColumn("probability", vector_to_array("probability")[1])
    return out.withColumn("prediction", (F.col("probability") >= F.lit(threshold)).cast("int"))


def predictions(model: PipelineModel, df: DataFrame, key: str = "client_id", label: str = "target") -> DataFrame:
    return score(model, df).select(key, F.col(label).cast("int").alias(label), "probability", "prediction")


def fraud_f1(pred: DataFrame, label: str = "target") -> float:
    """F1 of the fraud class; 0 when undefined."""
    r = metrics.binary_metrics(metrics.confusion_counts(pred, label, "prediction")).first()
    return float(r["f1"])


def params_text(params: dict) -> str:
    """``name=value`` pairs sorted by name, the key of a search result."""
    return ", ".join(f"{k}={params[k]}" for k in sorted(params))


def grid(space: dict[str, list]) -> list[dict]:
    """Every combination of the listed values."""
    names = sorted(space)
    return [dict(zip(names, values)) for values in itertools.product(*[space[n] for n in names])]


def random_candidates(space: dict[str, list], n_iter: int, seed: int) -> list[dict]:
    """``n_iter`` distinct combinations drawn with a seeded generator (all of them if fewer exist)."""
    names = sorted(space)
    sizes = [len(space[n]) for n in names]
    total = math.prod(sizes)
    rng = random.Random(seed)
    if n_iter >= total:
        return grid(space)
    picked = rng.sample(range(total), n_iter)
    out = []
    for flat in picked:
        combo = {}
        for n, size in zip(reversed(names), reversed(sizes)):
            flat, i = divmod(flat, size)
            combo[n] = space[n][i]
        out.append({n: combo[n] for n in names})
    return out


class Fold(NamedTuple):
    """Prepared training and validation rows of one fold, and the number of training rows."""

    train: DataFrame
    valid: DataFrame
    rows: int


@contextmanager
def prepared_folds(
    data: DataFrame,
    preprocess: Callable[[DataFrame], Pipeline],
    prepare_train: Callable[[DataFrame], DataFrame] | None = None,
    fold_col: str = "fold",
) -> Iterator[dict[int, Fold]]:
    """Training and validation rows of each fold, cached while in use.

    Each fold's training rows go through ``prepare_train`` (resampling, weights)
    on their own, so no copy of a validation row reaches training. The
    preprocessing is fitted once per fold on its training rows.
    """
    cached: list[DataFrame] = []

    def kept(df: DataFrame) -> DataFrame:
        cached.append(df.cache())
        return sized_for_training(df)

    try:
        folds = {}
        for k in sorted(r[0] for r in data.select(fold_col).distinct().collect()):
            train = data.filter(F.col(fold_col) != k)
            train = kept(prepare_train(train) if prepare_train else train)
            fitted = preprocess(train).fit(train)
            valid = kept(fitted.transform(data.filter(F.col(fold_col) == k)))
            folds[k] = Fold(kept(fitted.transform(train)), valid, train.count())
        yield folds
    finally:
        for df in cached:
            df.unpersist()


def _run_fits(data: DataFrame, run: Callable, jobs: list, parallelism: int | None = None) -> list:
    workers = parallelism or min(8, data.sparkSession.sparkContext.defaultParallelism)
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(run, jobs))


def search_rounds(
    data: DataFrame,
    preprocess: Callable[[DataFrame], Pipeline],
    estimator: Callable[[dict], GBTClassifier],
    candidates: list[dict],
    prepare_train: Callable[[DataFrame], DataFrame] | None = None,
) -> dict:
    """The boosting candidate with the smallest mean validation loss, and its best number of rounds.

    A boosted model holds every shorter one, so one fit per fold tries all round counts up to
    the candidate's ``rounds``. The loss is weighted as the estimator's weight column says.
    """
    with prepared_folds(data, preprocess, prepare_train) as folds:

        def losses(job):
            params, k = job
            return estimator(params).fit(folds[k].train).evaluateEachIteration(folds[k].valid)

        found = _run_fits(data, losses, [(p, k) for p in candidates for k in folds])
        per_candidate = [found[i : i + len(folds)] for i in range(0, len(found), len(folds))]
    tried = [
        (sum(after) / len(after), i, rounds)
        for i, by_fold in enumerate(per_candidate)
        for rounds, after in enumerate(zip(*by_fold), 1)
    ]
    _, i, rounds = min(tried)
    return {**candidates[i], "rounds": rounds}


def cross_validate(
    data: DataFrame,
    preprocess: Callable[[DataFrame], Pipeline],
    estimator: Callable[[dict, int], object],
    candidates: list[dict],
    prepare_train: Callable[[DataFrame], DataFrame] | None = None,
    parallelism: int | None = None,
) -> list[dict]:
    """Mean and population deviation of fraud-class F1 over the folds, per candidate.

    ``estimator`` gets a candidate and the number of training rows.
    """
    with prepared_folds(data, preprocess, prepare_train) as folds:

        def run(job):
            params, k = job
            return fraud_f1(score(estimator(params, folds[k].rows).fit(folds[k].train), folds[k].valid))

        scores = _run_fits(data, run, [(p, k) for p in candidates for k in folds], parallelism)
        return ranked(candidates, [scores[i : i + len(folds)] for i in range(0, len(scores), len(folds))])


def search_forests(
    data: DataFrame,
    preprocess: Callable[[DataFrame], Pipeline],
    candidates: list[dict],
    prepare_train: Callable[[DataFrame], DataFrame] | None = None,
    seed: int = 42,
) -> list[dict]:
    """As ``cross_validate`` for forests, with one fit per fold for all candidates that differ in ``trees`` and ``depth`` only."""
    shared: dict[str, list[int]] = {}
    for i, params in enumerate(candidates):
        shared.setdefault(params_text({k: v for k, v in params.items() if k not in ("trees", "depth")}), []).append(i)
    with prepared_folds(data, preprocess, prepare_train) as folds:

        def run(job):
            members, k = job
            own = [candidates[i] for i in members]
            largest = {**own[0], "trees": max(p["trees"] for p in own), "depth": max(p["depth"] for p in own)}
            model = forest(largest, weighted=True, seed=seed).fit(folds[k].train)
            scored = forests.score_sizes(model, folds[k].valid, [(p["trees"], p["depth"]) for p in own])
            return dict(zip(members, forests.fraud_f1_by_size(scored, len(own))))

        found = _run_fits(data, run, [(members, k) for members in shared.values() for k in folds])
    return ranked(candidates, [[f1[i] for f1 in found if i in f1] for i in range(len(candidates))])


def ranked(candidates: list[dict], scores: list[list[float]]) -> list[dict]:
    """Search results from each candidate's scores over the folds."""
    results = []
    for params, own in zip(candidates, scores):
        mean = sum(own) / len(own)
        std = math.sqrt(sum((v - mean) ** 2 for v in own) / len(own))
        results.append({"params": params_text(params), "fold_f1_mean": mean, "fold_f1_std": std, "candidate": params})
    for r in results:
        r["rank"] = _rank(r["fold_f1_mean"], results)
    return results


def _rank(value: float, results: list[dict]) -> int:
    """Competition rank: one plus the number of strictly better means."""
    return 1 + sum(1 for r in results if r["fold_f1_mean"] > value)
