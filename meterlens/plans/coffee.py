"""Coffee-lot regression example: numeric features with a logged altitude, an
ordinary least-squares fit, and scoring with the reloaded model."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import sampling
from meterlens.operators.modeling import feature_columns
from meterlens.sources.storage import folder_key, output_path, path_exists, write_parquet
from meterlens.sources.tables import read_table

# Fixed fills for missing altitudes, as the example's preparation step uses them.
ALTITUDE_FILLS = {
    "altitude_low_meters": 1500.3684210526317,
    "altitude_high_meters": 1505.6315789473683,
    "altitude_mean_log": 7.0571530664031155,
}
LABEL = "quality_score"
SEED = 42


def prepare_lots(lots: DataFrame, keep_label: bool = False) -> DataFrame:
    """Numeric columns only, without the unripe-bean count; the mean altitude replaced by
    its natural log (NULL when not positive); missing altitudes filled with constants."""
    numeric, _ = feature_columns(lots, [])
    drop = {"quakers", "altitude_mean_meters"} | (set() if keep_label else {LABEL})
    cols = [c for c in numeric if c not in drop]
    log_alt = F.when(F.col("altitude_mean_meters") > 0, F.log(F.col("altitude_mean_meters")))
    out = lots.select(*cols, log_alt.alias("altitude_mean_log"))
    ordered = [c for c in cols if c != LABEL] + ["altitude_mean_log"] + ([LABEL] if keep_label else [])
    return out.na.fill(ALTITUDE_FILLS).select(*ordered)


def coffee_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare_lots(read_table(spark, sf_dir, "coffee_lots"))


def _paths(spark: SparkSession, sf_dir: str) -> tuple[str, str]:
    key = folder_key(sf_dir)
    return output_path(spark, "models", "coffee_regression", key), output_path(spark, "tables", "coffee_test_lots", key)


def regression_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least squares of quality score on the prepared lot features; MSE on train and test."""
    lots = prepare_lots(read_table(spark, sf_dir, "coffee_lots"), keep_label=True)
    inputs = [c for c in lots.columns if c not in ("lot_id", LABEL)]
    complete = lots.dropna(subset=inputs + [LABEL])
    split = sampling.split_random(complete, 0.3, SEED, ["lot_id"]).cache()
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, fitIntercept=True, solver="normal"),
        ]
    )
    model = pipeline.fit(train)
    model_path, test_path = _paths(spark, sf_dir)
    model.write().overwrite().save(model_path)
    write_parquet(test.drop("split"), test_path)
    rows = []
    for name, part in [("train", train), ("test", test)]:
        err = model.transform(part).agg(
            F.count(F.lit(1)).alias("rows"), F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2)).alias("mse")
        ).first()
        rows.append((name, int(err["rows"]), float(err["mse"]) if err["mse"] is not None else math.nan))
    return spark.createDataFrame(rows, "split string, rows bigint, mse double")


def regression_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the folder's test lots with its reloaded regression model, and report the test error."""
    model_path, test_path = _paths(spark, sf_dir)
    if not path_exists(spark, test_path):
        regression_experiment(spark, sf_dir)
    scored = PipelineModel.load(model_path).transform(spark.read.parquet(test_path))
    error = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2)).alias("mse"))
    write_parquet(error, output_path(spark, "reports", "coffee_test_error", folder_key(sf_dir)))
    return scored.select("lot_id", "prediction", F.col(LABEL))


COFFEE_FEATURES_SQL = """
SELECT lot_id, harvest_year, aroma, flavor, aftertaste, acidity, body, balance, uniformity, clean_cup, sweetness,
       moisture, category_one_defects, category_two_defects,
       coalesce(altitude_low_meters, 1500.3684210526317) AS altitude_low_meters,
       coalesce(altitude_high_meters, 1505.6315789473683) AS altitude_high_meters,
       coalesce(CASE WHEN altitude_mean_meters > 0 THEN ln(altitude_mean_meters) END, 7.0571530664031155) AS altitude_mean_log
FROM coffee_lots
"""
