import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from meterlens.operators import modeling as ml
from meterlens.operators.isolation import fit_isolation_forest, flag_top_share, score_isolation_forest
from meterlens.operators.sampling import stratified_folds
from meterlens.plans import models


def _clients(spark, n=300, seed=0):
    # Invented clients for the test: fraud clients bill a larger broken share.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        fraud = int(i % 6 == 0)
        rows.append((f"c{i:04d}", fraud, float(rng.normal(0.4 if fraud else 0.1, 0.08)),
                     float(rng.normal(0, 1)), ["11", "12", "51"][i % 3]))
    return spark.createDataFrame(rows, "client_id string, target int, broken double, noise double, catg string")


def test_random_candidates_are_distinct_and_repeatable():
    space = {"a": [1, 2, 3], "b": ["x", "y"], "c": [True, False]}
    first = ml.random_candidates(space, 5, 7)
    assert first == ml.random_candidates(space, 5, 7)
    assert len({ml.params_text(c) for c in first}) == 5
    assert len(ml.random_candidates(space, 50, 7)) == 12


def test_cross_validation_ranks_and_beats_baseline(spark):
    df = ml.with_label(_clients(spark))
    folded = stratified_folds(df, 3, 1, ["client_id"])

    def preprocess(train):
        return Pipeline(stages=ml.preprocessing(["broken", "noise"], ["catg"], "onehot"))

    def estimator(params, train):
        return ml.logistic(params, 200)

    cands = [{"penalty": "l2", "C": 10.0}, {"penalty": "l1", "C": 0.0001}]
    results = ml.cross_validate(folded, preprocess, estimator, cands)
    by = {r["params"]: r for r in results}
    strong = by[ml.params_text(cands[0])]
    assert strong["rank"] == 1 and strong["fold_f1_mean"] > 0.5
    assert all(0 <= r["fold_f1_std"] for r in results)


def test_boosting_search_tries_every_round_and_releases_its_tables(spark):
    folded = stratified_folds(ml.with_label(_clients(spark)), 2, 1, ["client_id"])
    before = spark.sparkContext._jsc.getPersistentRDDs().size()

    def preprocess(train):
        return Pipeline(stages=ml.preprocessing(["broken", "noise"], [], "index"))

    def loss(params, k):
        train, valid = (folded.filter(f"fold {sign} {k}") for sign in ("!=", "="))
        fitted = preprocess(train).fit(train)
        return ml.boosted(params).fit(fitted.transform(train)).evaluateEachIteration(fitted.transform(valid))

    candidate = {"depth": 2, "rounds": 4, "rate": 0.5}
    best = ml.search_rounds(folded, preprocess, ml.boosted, [candidate])
    folds = [r.fold for r in folded.select("fold").distinct().collect()]
    sums = [sum(after) for after in zip(*(loss(candidate, k) for k in folds))]
    assert best == {**candidate, "rounds": 1 + sums.index(min(sums))}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before


def test_pipeline_scores_unseen_codes_and_reloads(spark, tmp_path):
    df = ml.with_label(_clients(spark))
    model = Pipeline(stages=ml.preprocessing(["broken", "noise"], ["catg"], "onehot") + [ml.logistic({"C": 10}, 300)]).fit(df)
    unseen = df.withColumn("catg", F.lit("99")).withColumn("broken", F.lit(None).cast("double"))
    scored = ml.score(model, unseen).select("probability").collect()
    assert all(0.0 <= r.probability <= 1.0 for r in scored)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel

    again = PipelineModel.load(path)
    a = [r.probability for r in ml.score(model, df).orderBy("client_id").collect()]
    b = [r.probability for r in ml.score(again, df).orderBy("client_id").collect()]
    assert a == pytest.approx(b)


def test_isolation_forest_ranks_planted_outliers_first(spark):
    rng = np.random.default_rng(2)
    rows = [(f"n{i}", *map(float, rng.normal(0, 1, 3))) for i in range(600)]
    rows += [(f"o{i}", *map(float, rng.normal(0, 1, 3) + 9)) for i in range(6)]
    df = spark.createDataFrame(rows, "id string, a double, b double, c double")
    forest, psi = fit_isolation_forest(df, "id", ["a", "b", "c"], trees=50, psi=128, seed=3)
    assert psi == 128 and len(forest) == 50
    scored = score_isolation_forest(df, ["a", "b", "c"], forest, psi).cache()
    top = [r.id for r in scored.orderBy(F.col("anomaly_score").desc()).limit(6).collect()]
    assert all(t.startswith("o") for t in top)
    flagged = flag_top_share(scored, "anomaly_score", 0.01)
    n_flag = flagged.filter("prediction = 1").count()
    assert 7 <= n_flag <= 8
    low = flagged.filter("prediction = 1").agg(F.min("anomaly_score")).first()[0]
    high = flagged.filter("prediction = 0").agg(F.max("anomaly_score")).first()[0]
    assert low >= high


def test_forest_search_reaches_beyond_the_base_forest():
    for name in ("trees", "depth", "leaf"):
        assert min(models.FOREST_SPACE[name]) < models.FOREST_BASE[name] < max(models.FOREST_SPACE[name])


def test_grid_search_tries_each_combination():
    tried = ml.grid(models.LOGISTIC_GRID)
    assert len({ml.params_text(p) for p in tried}) == 20
    assert {p["class_weight"] for p in tried} == {"none", "balanced"} and {p["C"] for p in tried} == {0.01, 0.1, 1, 10, 100}
    assert {p["penalty"] for p in ml.grid(models.PENALTY_GRID)} == {"l1", "l2", "elasticnet"}
