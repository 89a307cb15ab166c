import math

from pyspark.sql import functions as F

from meterlens.operators import sampling
from meterlens.plans import resampling as r
from tests.compare import assert_same


def _clients(spark, n_pos=37, n_neg=463):
    rows = [(f"c{i:05d}", 1 if i < n_pos else 0) for i in range(n_pos + n_neg)]
    return spark.createDataFrame(rows, "client_id string, target int")


def _rows(df, cols):
    return sorted(tuple(x[c] for c in cols) for x in df.collect())


def test_stratified_split_sizes_and_repeatability(spark):
    df = _clients(spark)
    a = sampling.split_stratified(df, 0.3, 7, ["client_id"])
    b = sampling.split_stratified(df.repartition(13), 0.3, 7, ["client_id"])
    assert _rows(a, ["client_id", "split"]) == _rows(b, ["client_id", "split"])
    counts = {(x.target, x.split): x["count"] for x in a.groupBy("target", "split").count().collect()}
    assert counts[(0, "test")] + counts[(1, "test")] == math.ceil(0.3 * 500)
    assert abs(counts[(1, "test")] - 0.3 * 37) <= 1
    assert abs(counts[(0, "test")] - 0.3 * 463) <= 1


def test_three_way_split(spark):
    df = _clients(spark)
    out = sampling.split_three_way(df, 3, ["client_id"])
    counts = {x.split: x["count"] for x in out.groupBy("split").count().collect()}
    h = math.ceil(0.3 * 500)
    assert counts["test"] == math.ceil(h / 2)
    assert counts["validation"] == h - math.ceil(h / 2)


def test_folds_balanced_per_class(spark):
    out = sampling.stratified_folds(_clients(spark), 5, 1, ["client_id"])
    for cls in (0, 1):
        sizes = [x["count"] for x in out.filter(F.col("target") == cls).groupBy("fold").count().collect()]
        assert max(sizes) - min(sizes) <= 1 and len(sizes) == 5


def test_oversample_balances_with_gapless_copies(spark):
    out = sampling.oversample(_clients(spark), 5, ["client_id"])
    counts = {x.target: x["count"] for x in out.groupBy("target").count().collect()}
    assert counts[0] == counts[1] == 463
    assert out.filter("copy = 0").count() == 500
    per = out.filter("copy > 0").groupBy("client_id").agg(F.max("copy").alias("m"), F.count("*").alias("n"))
    assert per.filter("m <> n").count() == 0
    assert out.filter("copy > 0 AND target = 0").count() == 0


def test_undersample_exact(spark):
    out = sampling.undersample(_clients(spark), 0.3, 5, ["client_id"])
    counts = {x.target: x["count"] for x in out.groupBy("target").count().collect()}
    assert counts == {1: 37, 0: 123}


def test_sample_exact_and_balanced(spark, sf_dir):
    a = r.sample_exact(spark, sf_dir, n=500)
    assert a.count() == 500 and a.select("invoice_id").distinct().count() == 500
    b = r.sample_balanced(spark, sf_dir, n=200)
    counts = {x.target: x["count"] for x in b.groupBy("target").count().collect()}
    assert counts == {0: 100, 1: 100}


def test_class_weights(spark, sf_dir, duck):
    assert_same(r.class_weights(spark, sf_dir), duck, r.CLASS_WEIGHTS_SQL)
