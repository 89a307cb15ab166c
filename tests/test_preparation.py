import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.plans import coffee, features, preparation as p
from tests.compare import assert_same

CASES = [
    (p.impute_mean, p.IMPUTE_MEAN_SQL),
    (p.impute_zero, p.IMPUTE_ZERO_SQL),
    (p.impute_category, p.IMPUTE_CATEGORY_SQL),
    (p.standard_scale, p.STANDARD_SCALE_SQL),
    (coffee.coffee_features, coffee.COFFEE_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


def test_pca_matches_numpy(spark, sf_dir):
    scaled = p.standard_scale(spark, sf_dir).dropna().orderBy("client_id").toPandas()
    cols = ["entries_level_3", "level_2_std", "level_1_min", "level_2_min", "level_4_min", "meter_broken"]
    x = scaled[cols].to_numpy()
    x = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    expected = x @ vecs[:, np.argsort(vals)[::-1][:3]]
    got = p.pca_projection(spark, sf_dir).orderBy("client_id").toPandas()[["pc1", "pc2", "pc3"]].to_numpy()
    for k in range(3):
        assert np.allclose(np.abs(got[:, k]), np.abs(expected[:, k]), atol=1e-6)


def test_regression_reloads_and_reports(spark, sf_dir):
    report = {r.split: r for r in coffee.regression_experiment(spark, sf_dir).collect()}
    n = report["train"].rows + report["test"].rows
    assert report["test"].rows == math.ceil(0.3 * n)
    scored = coffee.regression_predict(spark, sf_dir).toPandas()
    mse = ((scored["quality_score"] - scored["prediction"]) ** 2).mean()
    assert mse == pytest.approx(report["test"].mse)


def test_encoding_uses_training_vocabulary(spark, sf_dir):
    scoring = p.encode_scoring_clients(spark, sf_dir)
    assert "disrict" not in scoring.columns
    assert any(c.startswith("client_catg_") for c in scoring.columns)
    aligned = p.align_scoring_columns(spark, sf_dir)
    assert aligned.columns[:2] == ["client_id", "target"]
    indicators = [c for c, kind in aligned.dtypes if kind == "boolean"]
    rows = {r.part: r for r in aligned.groupBy("part").agg(*(F.count(c).alias(c) for c in [*indicators, "client_id", "target"])).collect()}
    # The profiles hold the clients that have invoices.
    assert rows["train"].client_id == features.client_features_mean(spark, sf_dir).count()
    assert rows["scoring"].client_id == scoring.count()
    assert all(rows["scoring"][c] == rows["scoring"].client_id for c in indicators)
    assert rows["scoring"].target == 0 < rows["train"].target
