"""Fraud model experiments: split by client, rebalance the training side only,
preprocess, tune by cross-validated fraud-class F1, save, score the hold-out,
and report metrics.

Feature tables are checkpointed to the shared folder once, so the many fits of
a search read a short lineage instead of recomputing the feature job.
"""

from __future__ import annotations

import math
import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import metrics
from meterlens.operators import modeling as ml
from meterlens.operators import sampling
from meterlens.operators.category_shares import earlier_shares, total_shares, with_shares
from meterlens.operators.isolation import fit_isolation_forest, flag_top_share, score_isolation_forest
from meterlens.operators.smote import smote
from meterlens.plans import evaluation, features
from meterlens.sources.storage import checkpoint, folder_key, load_saved, output_path, write_csv, write_parquet

SEED = 42
KEY = "client_id"
# Columns that are bookkeeping, never model inputs.
NON_FEATURES = [KEY, "target", "label", "split", "fold", "weight", "copy"]
# Client code columns written with digits; unencoded models read them as numbers.
DIGIT_CODES = ["disrict", "client_catg", "region", "tarif_type", "counter_code"]
# Logistic grid search: every penalty, inverse strength and class weighting.
LOGISTIC_GRID = {"penalty": ["l1", "l2"], "C": [0.01, 0.1, 1, 10, 100], "class_weight": ["none", "balanced"]}
# The tuned logistic model: also a mix of both penalties.
PENALTY_GRID = {"penalty": ["l1", "l2", "elasticnet"], "C": [0.001, 0.01, 0.1, 1, 10]}
# One fit serves all numbers of trees and all depths, so these have many values and the rest have
# two. Counts double, since the gain of further trees halves; depths go from a few rules to leaves
# of single clients.
FOREST_SPACE = {
    "trees": [20, 40, 80, 160],
    "depth": [4, 5, 6, 7, 8, 9, 10, 11, 12],
    "leaf": [2, 10],
    "feature_share": ["sqrt", "0.5"],
    "bootstrap": [True, False],
}
# Base forest before tuning.
FOREST_BASE = {"trees": 50, "depth": 10, "leaf": 5, "feature_share": "sqrt", "bootstrap": True}
# Deep boosted trees: every number of rounds up to the one given is tried.
DEEP_GRID = {"depth": [5, 7], "rounds": [100], "rate": [0.05]}
# Best published boosted-tree parameters for the max-change profile.
BOOSTED_BEST = {"rounds": 200, "depth": 5, "rate": 0.1, "subsample": 0.8, "feature_share": "all", "min_gain": 0.3}


# ---------------------------------------------------------------- shared steps


def _profile(spark: SparkSession, sf_dir: str, tiers: str = "mean") -> DataFrame:
    clients, invoices = features.billing_tables(spark, sf_dir)
    return features.client_profile(clients, invoices, tiers)


def _split(df: DataFrame, three_way: bool = False) -> DataFrame:
    """Stratified split by client, labelled and checkpointed."""
    out = sampling.split_three_way(df, SEED, [KEY]) if three_way else sampling.split_stratified(df, 0.3, SEED, [KEY])
    return ml.sized_for_training(checkpoint(ml.with_label(out)))


def _max_bins(df: DataFrame, text: list[str]) -> int:
    if not text:
        return 32
    row = df.agg(*[F.count_distinct(c).alias(c) for c in text]).first()
    return max(32, max(row[c] for c in text) + 2)


def _save(model: PipelineModel, spark: SparkSession, name: str) -> str:
    """Save under ``models/<name>/<timestamp>`` and as ``models/<name>/latest``."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    path = output_path(spark, "models", name, stamp)
    model.write().overwrite().save(path)
    model.write().overwrite().save(output_path(spark, "models", name, "latest"))
    return path


def _report(spark: SparkSession, name: str, scored: dict[str, DataFrame]) -> DataFrame:
    """Metric summary per split of thresholded predictions, written as a report table."""
    rows = None
    for split, pred in scored.items():
        counts = metrics.confusion_counts(pred, "target", "prediction")
        part = evaluation.metric_summary_of(counts).select(F.lit(name).alias("model"), F.lit(split).alias("split"), "*")
        rows = part if rows is None else rows.unionByName(part)
    return write_parquet(rows, output_path(spark, "reports", f"{name}_metrics"))


def _columns(df: DataFrame, numeric_codes: bool) -> tuple[list[str], list[str]]:
    numeric, text = ml.feature_columns(df, NON_FEATURES)
    if numeric_codes:
        numeric += [c for c in text if c in DIGIT_CODES]
        text = [c for c in text if c not in DIGIT_CODES]
    return numeric, text


def _prep_stages(train: DataFrame, numeric: list[str], text: list[str], encode: str) -> list:
    return ml.preprocessing(ml.present_columns(train, numeric), text, encode)


def _oversampled(train: DataFrame) -> DataFrame:
    return sampling.oversample(train, SEED, [KEY])


def _predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    return ml.predictions(model, df, KEY, "target")


# ---------------------------------------------------------------- searches


def _best(results: list[dict]) -> dict:
    return min(results, key=lambda r: (r["rank"], r["params"]))["candidate"]


def _refit(train: DataFrame, preprocess, estimator) -> PipelineModel:
    """Fit preprocessing and ``estimator(rows)`` on all of ``train``."""
    full = ml.sized_for_training(train.cache())
    try:
        return Pipeline(stages=preprocess(full).getStages() + [estimator(full.count())]).fit(full)
    finally:
        train.unpersist()


def _logistic_search(data: DataFrame, grid: dict, resample: bool = True) -> tuple[list[dict], PipelineModel]:
    """Search results over ``grid`` and the best candidate's model, refitted on the training split.

    Candidates with ``class_weight`` balanced weigh each class alike. With ``resample``, fraud rows are
    drawn again until both classes are equal, in training rows only.
    """
    train = data.filter(F.col("split") == "train")
    numeric, text = _columns(train, numeric_codes=False)
    folded = checkpoint(sampling.stratified_folds(train, 5, SEED, [KEY]))

    def prepare(df: DataFrame) -> DataFrame:
        return ml.class_weight_column(_oversampled(df) if resample else df, balanced=True)

    def preprocess(fold_train: DataFrame) -> Pipeline:
        return Pipeline(stages=_prep_stages(fold_train, numeric, text, "onehot"))

    def estimator(params: dict, rows: int):
        return ml.logistic(params, rows, weighted=params.get("class_weight") == "balanced")

    results = ml.cross_validate(folded, preprocess, estimator, ml.grid(grid), prepare)
    return results, _refit(prepare(train), preprocess, lambda rows: estimator(_best(results), rows))


def _forest_search(data: DataFrame, n_iter: int = 50, space: dict | None = None) -> tuple[list[dict], PipelineModel]:
    """Search results of ``n_iter`` random forests and the best one's model, refitted on the training split."""
    train = data.filter(F.col("split") == "train")
    numeric, text = _columns(train, numeric_codes=True)
    folded = checkpoint(sampling.stratified_folds(train, 5, SEED, [KEY]))

    def prepare(df: DataFrame) -> DataFrame:
        return ml.class_weight_column(_oversampled(df), balanced=True)

    def preprocess(fold_train: DataFrame) -> Pipeline:
        return Pipeline(stages=_prep_stages(fold_train, numeric, text, "index"))

    candidates = [{**FOREST_BASE, **p} for p in ml.random_candidates(space or FOREST_SPACE, n_iter, SEED)]
    results = ml.search_forests(folded, preprocess, candidates, prepare, SEED)
    return results, _refit(prepare(train), preprocess, lambda rows: ml.forest(_best(results), weighted=True, seed=SEED))


def _search_table(spark: SparkSession, results: list[dict]) -> DataFrame:
    rows = [(r["params"], float(r["fold_f1_mean"]), float(r["fold_f1_std"]), int(r["rank"])) for r in results]
    return spark.createDataFrame(rows, "params string, fold_f1_mean double, fold_f1_std double, rank int")


# ---------------------------------------------------------------- queries


def fraud_logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tuned logistic regression on the mean profile; hold-out predictions."""
    data = _split(_profile(spark, sf_dir, "mean"))
    _, model = _logistic_search(data, PENALTY_GRID)
    _save(model, spark, "fraud_logistic_regression")
    test = data.filter(F.col("split") == "test")
    _report(spark, "fraud_logistic_regression", {"train": ml.score(model, data.filter(F.col("split") == "train")), "test": ml.score(model, test)})
    return _predictions(model, test)


def grid_search_fraud_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logistic grid combination ranked by mean fraud-class F1 over five folds."""
    data = _split(_profile(spark, sf_dir, "mean"))
    results, model = _logistic_search(data, LOGISTIC_GRID, resample=False)
    _save(model, spark, "grid_search_fraud_f1")
    return _search_table(spark, results)


def fraud_random_forest(spark: SparkSession, sf_dir: str, n_iter: int = 50) -> DataFrame:
    """Random forest on the unencoded mean profile, tuned by seeded random search."""
    data = _split(_profile(spark, sf_dir, "mean"))
    _, model = _forest_search(data, n_iter)
    _save(model, spark, "fraud_random_forest")
    model.write().overwrite().save(_forest_path(spark, sf_dir))
    test = data.filter(F.col("split") == "test")
    test_pred = ml.score(model, test)
    _report(spark, "fraud_random_forest", {"train": ml.score(model, data.filter(F.col("split") == "train")), "test": test_pred})
    scored = test_pred.select("target", F.col("probability").alias("score"))
    write_parquet(
        evaluation.baseline_comparison_of(scored, threshold=0.5),
        output_path(spark, "reports", "fraud_random_forest_baseline"),
    )
    return _predictions(model, test)


def random_search_fraud_f1(spark: SparkSession, sf_dir: str, n_iter: int = 50) -> DataFrame:
    """Seeded random forest candidates ranked by mean fraud-class F1 over five folds."""
    data = _split(_profile(spark, sf_dir, "mean"))
    results, model = _forest_search(data, n_iter)
    _save(model, spark, "random_search_fraud_f1")
    return _search_table(spark, results)


def _forest_path(spark: SparkSession, sf_dir: str) -> str:
    """Where the forest for the current rows of the table folder is saved."""
    found = []
    for table in features.billing_tables(spark, sf_dir):
        found += table.agg(F.count("*"), F.bit_xor(F.xxhash64("*")), F.sum(F.xxhash64("*") % 1000)).first()
    return output_path(spark, "models", "fraud_random_forest", folder_key(sf_dir), folder_key(str(found)))


def forest_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tree count, mean node count and mean depth of the saved random forest."""
    model = load_saved(spark, _forest_path(spark, sf_dir))
    if model is None:
        fraud_random_forest(spark, sf_dir)
        model = PipelineModel.load(_forest_path(spark, sf_dir))
    trees = model.stages[-1].trees
    nodes = [t.numNodes for t in trees]
    depths = [t.depth for t in trees]
    row = (len(trees), int(sum(nodes) / len(nodes)), int(sum(depths) / len(depths)))
    return spark.createDataFrame([row], "trees int, mean_nodes int, mean_depth int")


def _boosted_fit(train: DataFrame, params: dict, numeric_codes: bool = False, weighted: bool = False) -> PipelineModel:
    cached = train.cache()
    try:
        train = ml.sized_for_training(cached)
        numeric, text = _columns(train, numeric_codes)
        stages = _prep_stages(train, numeric, text, "index")
        bins = _max_bins(train, text)
        gbt = ml.boosted({**params, "max_bins": bins}, weighted=weighted, seed=SEED)
        return Pipeline(stages=stages + [gbt]).fit(train)
    finally:
        cached.unpersist()


def per_row_gain(total_gain: float, rows: int) -> float:
    """A minimum split gain stated as a loss reduction summed over the training rows,
    expressed on Spark's scale, where ``minInfoGain`` is an impurity decrease per row."""
    return total_gain / max(rows, 1)


def fraud_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosted trees on the max-change profile, fraud rows weighted 10, best published parameters."""
    data = _split(_profile(spark, sf_dir, "max_change"))
    train = ml.class_weight_column(data.filter(F.col("split") == "train"), positive_weight=10.0)
    params = {**BOOSTED_BEST, "min_gain": per_row_gain(BOOSTED_BEST["min_gain"], train.count()), "leaf": 20}
    model = _boosted_fit(train, params, weighted=True)
    _save(model, spark, "fraud_boosted_trees")
    return _predictions(model, data.filter(F.col("split") == "test"))


def fraud_boosted_trees_undersampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosted trees after undersampling honest training clients to ratio 0.3."""
    data = _split(_profile(spark, sf_dir, "max_change"))
    train = sampling.undersample(data.filter(F.col("split") == "train"), 0.3, SEED, [KEY])
    model = _boosted_fit(train, {"rounds": 200, "depth": 5, "rate": 0.1})
    _save(model, spark, "fraud_boosted_trees_undersampled")
    return _predictions(model, data.filter(F.col("split") == "test"))


def _behaviour_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    clients, invoices = features.billing_tables(spark, sf_dir)
    rows = features.behaviour(clients, invoices)
    complete = rows.dropna(subset=features.BEHAVIOUR_MEASURES)
    return complete.select(KEY, "target", *[F.col(c).cast("double").alias(c) for c in features.BEHAVIOUR_MEASURES])


def smote_rows(points: DataFrame, seed: int = SEED) -> DataFrame:
    """Synthetic minority rows that balance the classes of ``points``."""
    sizes = sampling.class_sizes(points)
    if len(sizes) < 2:
        return smote(points.limit(0), KEY, features.BEHAVIOUR_MEASURES, 0).withColumn("target", F.lit(None).cast("int"))
    minority = min(sizes, key=lambda c: (sizes[c], str(c)))
    n_new = max(sizes.values()) - sizes[minority]
    minor = points.filter(F.col("target") == minority)
    return smote(minor, KEY, features.BEHAVIOUR_MEASURES, n_new, k=5, seed=seed).withColumn(
        "target", F.lit(int(minority))
    )


def smote_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Synthetic fraud clients interpolated toward their nearest fraud neighbours until balanced."""
    out = smote_rows(checkpoint(_behaviour_points(spark, sf_dir)))
    return out.select("synthetic_id", F.col("source_client_id"), "target", *features.BEHAVIOUR_MEASURES)


def fraud_boosted_trees_smote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosted trees on behaviour features with SMOTE rows added to the training split only."""
    data = _split(_behaviour_points(spark, sf_dir))
    train = data.filter(F.col("split") == "train")
    synthetic = smote_rows(train.select(KEY, "target", *features.BEHAVIOUR_MEASURES)).select(
        F.concat(F.lit("synthetic-"), F.col("synthetic_id").cast("string")).alias(KEY), "target",
        *features.BEHAVIOUR_MEASURES,
    )
    enlarged = train.select(KEY, "target", *features.BEHAVIOUR_MEASURES).unionByName(synthetic)
    model = _boosted_fit(ml.with_label(enlarged), {"rounds": 200, "depth": 5, "rate": 0.1})
    _save(model, spark, "fraud_boosted_trees_smote")
    return _predictions(model, data.filter(F.col("split") == "test"))


def fraud_boosted_early_stopping(spark: SparkSession, sf_dir: str, patience: int = 10, max_rounds: int = 1000) -> DataFrame:
    """Boosted trees that stop once validation log loss fails to improve for ``patience`` rounds."""
    data = _split(_profile(spark, sf_dir, "max_change"), three_way=True)
    train = ml.class_weight_column(data.filter(F.col("split") == "train"), positive_weight=10.0)
    # Class weights shape training only; validation log loss is measured unweighted.
    valid = data.filter(F.col("split") == "validation").withColumn("weight", F.lit(1.0))
    numeric, text = _columns(train, False)
    prep = Pipeline(stages=_prep_stages(train, numeric, text, "index")).fit(train)
    bins = _max_bins(train, text)
    prepared_train, prepared_valid = prep.transform(train).cache(), prep.transform(valid).cache()
    params = {"depth": 5, "rate": 0.1, "max_bins": bins}
    rounds = min(64, max_rounds)
    while True:
        gbt = ml.boosted({**params, "rounds": rounds}, weighted=True, seed=SEED).fit(prepared_train)
        losses = gbt.evaluateEachIteration(prepared_valid)
        best_i, best, stop = 0, math.inf, None
        for i, loss in enumerate(losses):
            if loss < best:
                best, best_i = loss, i
            elif i - best_i >= patience:
                stop = best_i
                break
        if stop is not None or rounds >= max_rounds:
            keep = (stop if stop is not None else best_i) + 1
            break
        rounds = min(rounds * 2, max_rounds)
    final = ml.first_rounds(gbt, keep)
    for prepared in (prepared_train, prepared_valid):
        prepared.unpersist()
    model = PipelineModel(stages=list(prep.stages) + [final])
    _save(model, spark, "fraud_boosted_early_stopping")
    return _predictions(model, data.filter(F.col("split") == "test"))


def fraud_boosted_trees_deep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deeper boosted trees on the encoded mean profile, depth and rounds chosen by grid search."""
    data = _split(features.encoded(_profile(spark, sf_dir, "mean")))
    train = data.filter(F.col("split") == "train")
    numeric, text = _columns(train, False)
    # Validation rows count by class weight; oversampled training rows are balanced already.
    folded = checkpoint(ml.class_weight_column(sampling.stratified_folds(train, 5, SEED, [KEY]), balanced=True))

    def prepare(df: DataFrame) -> DataFrame:
        return _oversampled(df).withColumn("weight", F.lit(1.0))

    def preprocess(fold_train: DataFrame) -> Pipeline:
        return Pipeline(stages=_prep_stages(fold_train, numeric, text, "index"))

    def estimator(params: dict):
        return ml.boosted({**params, "leaf": 20}, weighted=True, seed=SEED)

    best = ml.search_rounds(folded, preprocess, estimator, ml.grid(DEEP_GRID), prepare)
    full = ml.sized_for_training(checkpoint(prepare(train)))
    model = Pipeline(stages=preprocess(full).getStages() + [estimator(best)]).fit(full)
    _save(model, spark, "fraud_boosted_trees_deep")
    return _predictions(model, data.filter(F.col("split") == "test"))


# Categorical inputs of the combined-profile boosted trees.
CATEGORICAL = ["disrict", "client_catg", "region", "tarif_type", "counter_statue", "counter_code",
               "reading_remarque", "counter_type_GAZ", "counter_type_ELEC"]


def fraud_boosted_trees_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosted trees over the combined features with class weights 1 and 3.

    The nine categorical columns become the fraud shares of their codes. The shares for scoring are
    saved beside the model.
    """
    data = _split(features.combined_features(spark, sf_dir))
    train = data.filter(F.col("split") == "train")
    encoded = checkpoint(earlier_shares(train, CATEGORICAL, KEY, "target", SEED))
    weighted = ml.class_weight_column(encoded, positive_weight=3.0)
    model = _boosted_fit(weighted, {"rounds": 300, "depth": 8, "rate": 0.2}, weighted=True)
    path = _save(model, spark, "fraud_boosted_trees_categorical")
    totals = write_parquet(total_shares(train, CATEGORICAL, "target"), f"{path}/category_shares")
    return _predictions(model, with_shares(data.filter(F.col("split") == "test"), totals, CATEGORICAL, KEY))


def fraud_isolation_forest(spark: SparkSession, sf_dir: str, trees: int = 100, psi: int = 256,
                           contamination: float = 0.056) -> DataFrame:
    """Unsupervised anomaly scores on behaviour features; the top 5.6% are flagged."""
    points = checkpoint(_behaviour_points(spark, sf_dir))
    forest, used = fit_isolation_forest(points, KEY, features.BEHAVIOUR_MEASURES, trees, psi, SEED)
    scored = checkpoint(score_isolation_forest(points, features.BEHAVIOUR_MEASURES, forest, used))
    flagged = flag_top_share(scored, "anomaly_score", contamination)
    return flagged.select(KEY, "target", "anomaly_score", "prediction")


def score_unlabelled_clients(spark: SparkSession, sf_dir: str, rounds: int = 500) -> DataFrame:
    """Train on every labelled client, save and reload the model, and write one label per unlabelled client."""
    labelled = ml.with_label(_profile(spark, sf_dir, "mean"))
    train = ml.sized_for_training(checkpoint(_oversampled(labelled)))
    numeric, text = _columns(train, False)
    stages = _prep_stages(train, numeric, text, "onehot")
    model = Pipeline(stages=stages + [ml.boosted({"rounds": rounds}, seed=SEED)]).fit(train)
    path = _save(model, spark, "score_unlabelled_clients")
    reloaded = PipelineModel.load(path)
    clients, invoices = features.billing_tables(spark, sf_dir, labelled=False)
    scoring = features.client_profile(clients, invoices, "mean")
    labels = ml.score(reloaded, scoring).select(KEY, F.col("prediction").alias("target"))
    return write_csv(labels, output_path(spark, "submissions", "score_unlabelled_clients"))


def fraud_experiment(spark: SparkSession, sf_dir: str, tiers: str = "mean") -> DataFrame:
    """End to end: feature table, split, oversample, preprocess, tune, save, score and report
    fraud-class metrics of train and hold-out against the flag-everyone baseline."""
    data = _split(_profile(spark, sf_dir, tiers))
    grid = {"penalty": ["l1", "l2"], "C": [0.1, 1, 10], "class_weight": ["none"]}
    _, model = _logistic_search(data, grid)
    _save(model, spark, "fraud_experiment")
    parts = []
    for split in ("train", "test"):
        scored = ml.score(model, data.filter(F.col("split") == split)).select("target", F.col("probability").alias("score"))
        parts.append(evaluation.baseline_comparison_of(scored, threshold=0.5).withColumn("split", F.lit(split)))
    report = parts[0].unionByName(parts[1]).select("split", "model", "recall", "precision", "roc_auc")
    return write_parquet(report, output_path(spark, "reports", "fraud_experiment"))
