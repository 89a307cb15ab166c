"""Small inputs on which a job once gave a wrong result."""

import os

from pyspark.sql import functions as F

from meterlens.functions.billing import status_code
from meterlens.operators.modeling import preprocessing
from meterlens.plans import coffee, models, profiles
from meterlens.schemas import TIERS


def test_status_with_line_break_is_no_number(spark):
    df = spark.createDataFrame([("5",), ("5\n",), ("A",)], "s string")
    assert [r[0] for r in df.select(status_code(F.col("s"))).collect()] == [5, None, None]


def test_correlation_keeps_pairs_without_complete_rows(spark, sf_dir, tmp_path):
    invoices = spark.read.parquet(os.path.join(sf_dir, "invoice_train.parquet")).limit(50)
    invoices.withColumn(TIERS[3], F.lit(None).cast("double")).write.parquet(str(tmp_path / "invoice_train.parquet"))
    rows = profiles.correlation_matrix(spark, str(tmp_path)).collect()
    assert len(rows) == len(profiles.NUMERIC_MEASURES) ** 2
    assert all(r["corr"] is None for r in rows if TIERS[3] in (r["col_a"], r["col_b"]))


def test_unseen_value_sets_no_indicator(spark):
    from pyspark.ml import Pipeline

    fitted = Pipeline(stages=preprocessing([], ["c"])).fit(spark.createDataFrame([("a",), ("b",)], "c string"))
    vectors = [r.features.toArray().tolist() for r in fitted.transform(spark.createDataFrame([("a",), ("b",), ("z",)], "c string")).collect()]
    assert vectors == [[1, 0], [0, 1], [0, 0]]


def test_smote_of_one_class_is_empty(spark):
    from meterlens.plans.features import BEHAVIOUR_MEASURES

    point = ", ".join(f"{m} double" for m in BEHAVIOUR_MEASURES)
    points = spark.createDataFrame([("a", 0, *[1.0] * len(BEHAVIOUR_MEASURES))], f"client_id string, target int, {point}")
    out = models.smote_rows(points)
    assert "target" in out.columns and out.count() == 0


def test_prediction_uses_the_model_of_its_own_folder(spark, data_root):
    for size in ("sf0.001", "sf0.01"):
        folder = os.path.join(data_root, size)
        lots = {r.lot_id for r in spark.read.parquet(os.path.join(folder, "coffee_lots.parquet")).collect()}
        found = {r.lot_id for r in coffee.regression_predict(spark, folder).collect()}
        tested = {r["split"]: r["rows"] for r in coffee.regression_experiment(spark, folder).collect()}["test"]
        assert found <= lots and len(found) == tested
