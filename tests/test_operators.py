import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.operators.cleaning import unique_rows
from meterlens.operators.history import day_gaps, positions, previous_row
from meterlens.operators.quantiles import exact_quantiles
from meterlens.operators.smote import smote


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    groups = {"big": rng.integers(0, 50, 5000).astype(float), "one": np.array([7.0]),
              "two": np.array([1.0, 4.0]), "ties": np.array([2.0] * 9 + [5.0])}
    for g, vals in groups.items():
        rows += [(g, float(v)) for v in vals]
    rows.append(("big", None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g, vals in groups.items():
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, p)), (g, p)


def test_previous_row_handles_same_day_and_heavy_keys(spark):
    rows = [("a", "2020-01-01", 3, 1.0), ("a", "2020-01-01", 1, 2.0), ("a", "2020-02-01", 2, 3.0),
            ("b", "2020-01-05", 9, 4.0)]
    df = spark.createDataFrame(rows, "k string, d string, id long, v double").withColumn("d", F.to_date("d"))
    out = {r.id: r for r in previous_row(df, ["id", "v"], key="k", date_col="d", tie_col="id").collect()}
    assert out[1].previous_id is None
    assert out[3].previous_id == 1
    assert out[2].previous_id == 3 and out[2].previous_v == 1.0
    assert out[9].previous_id is None
    newest = {r.id: r for r in previous_row(df, ["id"], key="k", date_col="d", tie_col="id", newest_first=True).collect()}
    assert newest[2].previous_id is None and newest[1].previous_id == 2 and newest[3].previous_id == 1


def test_gaps_and_positions(spark):
    rows = [("a", "2020-01-01", 1), ("a", "2020-01-01", 2), ("a", "2020-01-31", 3)]
    df = spark.createDataFrame(rows, "client_id string, d string, invoice_id long").withColumn("invoice_date", F.to_date("d"))
    gaps = sorted((r.days, r.n) for r in day_gaps(df).collect())
    assert gaps == [(0, 1), (30, 1)]
    pos = sorted((r.invoice_id, r.position) for r in positions(df).collect())
    assert pos == [(1, 1), (2, 2), (3, 3)]


def test_smote_rows_lie_between_a_point_and_one_of_its_neighbours(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(40, 3))
    pts[5] = pts[6]  # a duplicated point
    rows = [(f"p{i}", *map(float, p)) for i, p in enumerate(pts)]
    cols = ["x", "y", "z"]
    df = spark.createDataFrame(rows, "id string, x double, y double, z double")
    out = smote(df, "id", cols, 60, k=5, seed=1).collect()
    assert len(out) == 60
    for r in out:
        x = pts[int(r.source_id[1:])]
        d = np.linalg.norm(pts - x, axis=1)
        d[int(r.source_id[1:])] = np.inf
        fifth = np.sort(d)[4]
        s = np.array([r.x, r.y, r.z])
        ok = False
        for j in np.flatnonzero(d <= fifth + 1e-9):
            step = pts[j] - x
            if np.linalg.norm(step) == 0:
                ok = ok or np.allclose(s, x)
                continue
            u = np.dot(s - x, step) / np.dot(step, step)
            ok = ok or (-1e-9 <= u <= 1 + 1e-9 and np.allclose(x + u * step, s, atol=1e-7))
        assert ok, r


def test_exact_quantiles_with_heavy_ties(spark):
    rng = np.random.default_rng(11)
    groups = {
        "spread": rng.normal(100, 20, 4000),
        "ties": np.concatenate([np.full(3000, 5.0), rng.uniform(0, 10, 1000)]),
        "tiny": np.array([3.0, 1.0]),
        "signs": np.array([-1e300, -2.5, -2.5, -1e-320, -0.0, 0.0, 5e-324, 1e-9, 2.5, 1e300]),
        "close": 1 + np.arange(500) * 2.0**-52,
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g, vals in groups.items():
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, p)), (g, p)


def test_nearest_vectors_exact_on_dense_cluster(spark):
    from meterlens.operators.smote import nearest_vectors

    rng = np.random.default_rng(9)
    dense = rng.normal(0, 0.001, size=(60, 2))
    sparse = rng.uniform(-50, 50, size=(15, 2))
    pts = np.vstack([dense, sparse])
    rows = [(int(i), float(x), float(y), 1) for i, (x, y) in enumerate(pts)]
    vectors = spark.createDataFrame(rows, "vid long, x double, y double, w long")
    found = nearest_vectors(vectors, ["x", "y"], 3, cell_cap=8).collect()
    got = {}
    for r in found:
        got.setdefault(r.vid, []).append(r.nid)
    assert set(got) == set(range(len(pts)))
    for i, p in enumerate(pts):
        d = np.linalg.norm(pts - p, axis=1)
        d[i] = np.inf
        assert sorted(got[i]) == sorted(np.argsort(d)[:3].tolist()), i


def test_search_boxes_near_a_point_stay_few():
    from meterlens.operators.regions import Regions

    points = np.random.default_rng(4).normal(size=(20000, 6))
    points[:9000, :4] = 0  # many clients never reach the higher tiers
    boxes = Regions(points, 200, 6)
    sizes = np.bincount(boxes.home(points))
    assert sizes[sizes > 0].min() >= 6 and sizes.max() <= 200
    some = points[::400]
    away = np.linalg.norm(some[:, None] - points, axis=2)
    reach = np.sort(away, axis=1)[:, 5]
    row, box = boxes.near(some, reach)
    for i in range(len(some)):
        assert set(boxes.home(points[away[i] < reach[i]])) <= set(box[row == i].tolist())
    assert len(row) < len(some) * len(boxes) / 5


def test_typed_load_splits_every_row_once(spark):
    from meterlens.functions.dates import parse_dmy_date, parse_iso_date
    from meterlens.plans.loads import typed_load

    # Invented dates: valid, repeated, impossible, wrong shape, empty, NULL and padded.
    dates = ["2010-01-31", "2010-01-31", "2010-02-30", "2010-1-5", "", None, " 2010-01-31", "20100-01-01"]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "id long, invoice_date string")
    good, bad = typed_load(df, "invoice_date", parse_iso_date)
    assert sorted(r.id for r in good.collect()) == [0, 1]
    assert sorted(r.id for r in bad.collect()) == [2, 3, 4, 5, 6, 7]
    assert dict(good.dtypes)["invoice_date"] == "date"
    clients = spark.createDataFrame([(1, "29/02/2004"), (2, "29/02/2005"), (3, "1/2/2005")], "id long, creation_date string")
    ok, rest = typed_load(clients, "creation_date", parse_dmy_date)
    assert [r.id for r in ok.collect()] == [1] and sorted(r.id for r in rest.collect()) == [2, 3]


def test_unique_rows_exchanges_rows_before_comparing_them(spark):
    rows = [("i1", "c1", 5), ("i1", "c1", 5), ("i2", None, 5), ("i2", None, 5), (None, "c1", 5)]
    found = unique_rows(spark.createDataFrame(rows, "invoice_id string, client_id string, months int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(rows), key=str)
    compared, exchange, read = found._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")
    assert exchange and "Aggregate" in compared and "Aggregate" not in read
