"""Whole model jobs on the smallest tables, with few rounds."""

import os

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from meterlens.operators import modeling as ml
from meterlens.plans import features, models
from meterlens.sources.storage import output_path


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_exports_one_label_for_each_unlabelled_client(spark, small):
    labels = models.score_unlabelled_clients(spark, small, rounds=3)
    wanted = features.unlabelled_client_features(spark, small)
    assert labels.columns == ["client_id", "target"]
    assert {r.target for r in labels.collect()} <= {0, 1}
    assert sorted(r.client_id for r in labels.collect()) == sorted(r.client_id for r in wanted.collect())
    written = spark.read.option("header", True).csv(output_path(spark, "submissions", "score_unlabelled_clients"))
    assert written.count() == labels.count()


def test_early_stopping_scores_the_test_split(spark, small):
    found = models.fraud_boosted_early_stopping(spark, small, patience=2, max_rounds=6)
    rows = found.collect()
    clients = features.client_features_mean(spark, small).count()
    assert abs(len(rows) - 0.15 * clients) <= 1 and len({r.client_id for r in rows}) == len(rows)
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability >= 0.5) for r in rows)
    saved = models.PipelineModel.load(output_path(spark, "models", "fraud_boosted_early_stopping", "latest"))
    assert 1 <= saved.stages[-1].getNumTrees <= 6


def test_sum_export_has_one_indicator_per_code(spark, small):
    plain = features.client_features_sum(spark, small)
    found = features.client_features_sum_encoded(spark, small)
    assert set(plain.columns) - set(found.columns) == set(features.ENCODED_CODE_COLUMNS)
    joined = found.join(plain.select("client_id", *(F.col(c).alias(f"raw_{c}") for c in features.ENCODED_CODE_COLUMNS)), "client_id")
    for code in features.ENCODED_CODE_COLUMNS:
        values = [r[0] for r in plain.where(F.col(code).isNotNull()).select(code).distinct().collect()]
        indicators = {v: f"{code}_{v}" for v in values}
        assert set(indicators.values()) == {c for c in found.columns if c.startswith(f"{code}_")}
        wrong = [F.col(name) != F.coalesce(F.col(f"raw_{code}") == v, F.lit(False)) for v, name in indicators.items()]
        assert joined.where(F.exists(F.array(*wrong), lambda w: w)).isEmpty()


def test_experiment_reports_both_splits(spark, small):
    report = {(r.split, r.model): r for r in models.fraud_experiment(spark, small).collect()}
    assert set(report) == {(s, m) for s in ("train", "test") for m in ("model", "baseline")}
    for split in ("train", "test"):
        everyone = report[split, "baseline"]
        assert (everyone.recall, everyone.roc_auc) == (1.0, 0.5) and 0 < everyone.precision < 0.5
        assert 0 <= report[split, "model"].precision <= 1
    assert report["train", "model"].roc_auc > 0.5


def test_training_rows_are_spread_over_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    many, few = (spark.range(0, rows, 1, 4 * cores) for rows in (cores * 10_000, 9_000))
    assert ml.sized_for_training(many).rdd.getNumPartitions() == cores
    assert ml.sized_for_training(few).rdd.getNumPartitions() == 1


def test_first_rounds_are_the_shorter_fit(spark, tmp_path):
    rows = [(Vectors.dense(k % 7, k % 11), float(k % 7 * (k % 11) > 20)) for k in range(300)]
    df = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    long, short = (ml.boosted({"rounds": r, "depth": 3}).fit(df) for r in (6, 3))
    path = str(tmp_path / "model")
    ml.first_rounds(long, 3).save(path)
    cut = GBTClassificationModel.load(path)
    assert cut.getNumTrees == 3 and cut.getMaxIter() == 3
    assert cut.transform(df).select("probability").collect() == short.transform(df).select("probability").collect()
