"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Each tree's sample of ``psi`` rows is drawn by a seeded hash in one pass over
the data; trees grow on executors (one small group per tree); the fitted trees,
whose size is bounded by ``psi`` and not by the data, are broadcast and every
row is scored in Arrow batches.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.operators.ranking import running_totals_from_top

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329


def average_path(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of ``n`` points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)


def _grow(tree: int, x: np.ndarray, seed: int, limit: int) -> pd.DataFrame:
    rng = np.random.default_rng([seed, tree])
    nodes = []

    def build(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append([tree, idx, -1, 0.0, -1, -1, len(rows)])
        if depth >= limit or len(rows) <= 1:
            return idx
        lo, hi = x[rows].min(axis=0), x[rows].max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            return idx
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = x[rows, f] < t
        nodes[idx][2], nodes[idx][3] = f, t
        nodes[idx][4] = build(rows[go_left], depth + 1)
        nodes[idx][5] = build(rows[~go_left], depth + 1)
        return idx

    build(np.arange(len(x)), 0)
    return pd.DataFrame(nodes, columns=[f.name for f in NODE_SCHEMA.fields])


def fit_isolation_forest(
    points: DataFrame, key: str, cols: list[str], trees: int = 100, psi: int = 256, seed: int = 42
) -> tuple[list[dict], int]:
    """Grow ``trees`` isolation trees on hash-drawn samples of ``min(psi, n)`` rows.

    Returns the trees as node arrays and the sample size used.
    """
    n = points.count()
    psi = min(psi, n)
    limit = max(1, math.ceil(math.log2(max(psi, 2))))
    # A row joins a tree's candidates with probability p (about psi + 10 sigma rows
    # per tree); each tree then keeps its psi smallest hashes. A tree left short,
    # which that margin makes practically impossible, is redrawn from every row.
    expected = psi + 10 * math.sqrt(psi) + 50
    p = min(1.0, expected / max(n, 1))
    nodes = _grow_all(points, key, cols, trees, psi, seed, limit, p)
    if p < 1.0 and any(r["node"] == 0 and r["size"] < psi for r in nodes):
        nodes = _grow_all(points, key, cols, trees, psi, seed, limit, 1.0)
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["tree"], []).append(r)
    fitted = []
    for t in sorted(by_tree):
        rows = sorted(by_tree[t], key=lambda r: r["node"])
        fitted.append(
            {
                "feature": np.array([r["feature"] for r in rows], dtype=np.int64),
                "threshold": np.array([r["threshold"] for r in rows], dtype=float),
                "left": np.array([r["left"] for r in rows], dtype=np.int64),
                "right": np.array([r["right"] for r in rows], dtype=np.int64),
                "size": np.array([r["size"] for r in rows], dtype=np.int64),
            }
        )
    return fitted, psi


def _grow_all(points, key, cols, trees, psi, seed, limit, p) -> list:
    def draw(tree):
        return F.abs(F.xxhash64(F.lit(seed), tree, F.col(key)))

    # Each row's trees are chosen first, so it is copied only for those.
    joined = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: draw(tree) <= F.lit(int(p * (2**63 - 1))))
    keyed = points.select(key, *cols, F.explode(joined).alias("_tree")).withColumn("_h", draw(F.col("_tree")))
    order = Window.partitionBy("_tree").orderBy("_h", key)
    sample = keyed.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= psi)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        ordered = pdf.sort_values(["_h", key])
        return _grow(tree, ordered[cols].to_numpy(dtype=float), seed, limit)

    return sample.select("_tree", "_h", key, *cols).groupBy("_tree").applyInPandas(grow, NODE_SCHEMA).collect()


def _path_lengths(tree: dict, x: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x), dtype=float)
    active = tree["feature"][node] >= 0
    while active.any():
        f = tree["feature"][node[active]]
        t = tree["threshold"][node[active]]
        rows = np.flatnonzero(active)
        go_left = x[rows, f] < t
        node[rows] = np.where(go_left, tree["left"][node[rows]], tree["right"][node[rows]])
        depth[rows] += 1
        active = tree["feature"][node] >= 0
    sizes = tree["size"][node]
    return depth + np.array([average_path(s) for s in sizes])


def score_isolation_forest(points: DataFrame, cols: list[str], forest: list[dict], psi: int,
                           out_col: str = "anomaly_score") -> DataFrame:
    """``2^(-mean path length / c(psi))`` per row: higher is more anomalous."""
    spark = points.sparkSession
    shared = spark.sparkContext.broadcast(forest)
    norm = average_path(psi) or 1.0
    schema = T.StructType(points.schema.fields + [T.StructField(out_col, T.DoubleType())])

    def batches(it):
        trees = shared.value
        for pdf in it:
            x = pdf[cols].to_numpy(dtype=float)
            mean_path = np.mean([_path_lengths(t, x) for t in trees], axis=0) if len(x) else np.zeros(0)
            pdf[out_col] = np.power(2.0, -mean_path / norm)
            yield pdf

    return points.mapInPandas(batches, schema)


def flag_top_share(scored: DataFrame, score: str, share: float) -> DataFrame:
    """``prediction`` 1 for rows scoring at or above the smallest score whose count of
    rows at or above it reaches ``ceil(share * n)``; ties at the cut are all flagged."""
    n = scored.count()
    k = max(1, math.ceil(share * n)) if n else 0
    table = scored.groupBy(F.col(score).alias("score")).agg(F.count(F.lit(1)).alias("rows"))
    cum = running_totals_from_top(table, "score", ["rows"])
    cut = cum.filter(F.col("cum_rows") >= k).agg(F.max("score")).first()[0] if k else None
    if cut is None:
        return scored.withColumn("prediction", F.lit(0))
    return scored.withColumn("prediction", (F.col(score) >= F.lit(cut)).cast("int"))
