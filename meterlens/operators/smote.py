"""Exact k-nearest neighbours and SMOTE oversampling (Chawla et al., 2002).

Space is cut into boxes with about as many points each. The neighbours that a point has
in its own box tell how far its nearest ones can be at most, so only the boxes within that
distance are searched: the answer is exact, and each point meets a few boxes, however many
there are. Identical vectors are merged first and carry a weight, so duplicates never
produce all-pairs blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.ranking import hash_ranks, seeded_hash
from meterlens.operators.regions import Regions, distances
from meterlens.sources.storage import checkpoint

#: Vectors, chosen by a hash, from which the borders of the boxes are taken.
BORDER_VECTORS = 1 << 16
#: Boxes that one task searches.
BOXES_PER_TASK = 8
#: Distances that a task holds at a time.
DISTANCES_AT_ONCE = 1 << 20


def closest(rows: pd.DataFrame, members: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    """For each of ``rows`` its nearest other ``members``, until their weights cover its ``need``."""
    members = members.sort_values("vid")
    ids, weights, places = members["vid"].to_numpy(), members["w"].to_numpy(), members[cols].to_numpy()
    found = [pd.DataFrame({"vid": ids[:0], "need": ids[:0], "nid": ids[:0], "dist": places[:0, 0], "nw": ids[:0]})]
    step = max(1, DISTANCES_AT_ONCE // max(1, len(members)))
    for start in range(0, len(rows) if len(members) else 0, step):
        part = rows.iloc[start : start + step]
        own, need = part["vid"].to_numpy(), part["need"].to_numpy()
        away = distances(part[cols].to_numpy()[:, None], places[None])
        away[own[:, None] == ids] = np.inf
        last = min(int(need.max()), len(ids)) - 1
        row, other = np.nonzero((away <= np.partition(away, last, axis=1)[:, last, None]) & (away < np.inf))
        order = np.lexsort((other, away[row, other], row))
        row, other = row[order], other[order]
        before = np.cumsum(weights[other]) - weights[other]
        before -= before[np.searchsorted(row, row)]
        row, other = row[before < need[row]], other[before < need[row]]
        found.append(pd.DataFrame({"vid": own[row], "need": need[row], "nid": ids[other], "dist": away[row, other], "nw": weights[other]}))
    return pd.concat(found)


def nearest_vectors(vectors: DataFrame, cols: list[str], k: int, cell_cap: int = 1024) -> DataFrame:
    """For weighted distinct vectors ``(vid, cols..., w)``, the nearest other vectors
    whose weights cover each vector's need of ``k - (w - 1)`` neighbours.

    Returns ``(vid, nid, dist, nw)`` rows: neighbour ``nid`` at ``dist`` with weight ``nw``.
    A box holds about ``cell_cap`` vectors.
    """
    count = vectors.count()
    if count <= 1:
        return vectors.sparkSession.createDataFrame([], "vid bigint, nid bigint, dist double, nw bigint")
    share = min(1.0, BORDER_VECTORS / count)
    some = vectors.where(F.pmod(seeded_hash(0, F.col("vid")), F.lit(1 << 30)) < int(share * (1 << 30)))
    # With more than k vectors in each box, every vector finds its neighbours' greatest distance in its own.
    boxes = Regions(some.select(*cols).toPandas().to_numpy(float), int(cell_cap * share), k + 1)
    tasks = -(-len(boxes) // BOXES_PER_TASK)
    kinds = ", ".join(f"{c} double" for c in cols)

    def placed(parts):
        for part in parts:
            yield part.assign(box=boxes.home(part[cols].to_numpy()))

    def searches(members: pd.DataFrame) -> pd.DataFrame:
        rows = members.assign(need=k + 1 - members["w"])
        rows = rows[rows["need"] > 0]
        found = closest(rows, members, cols).groupby("vid").agg(far=("dist", "max"), got=("nw", "sum")).reindex(rows["vid"])
        reach = np.where(found["got"] >= rows["need"].to_numpy(), found["far"], np.inf)
        row, box = boxes.near(rows[cols].to_numpy(), reach)
        return rows.iloc[row][["vid", *cols, "need"]].assign(box=box)

    def search(rows: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        return closest(rows, members, cols)

    doubles = vectors.select("vid", *[F.col(c).cast("double").alias(c) for c in cols], F.col("w").cast("long").alias("w"))
    members = doubles.mapInPandas(placed, f"vid long, {kinds}, w long, box long").repartition(tasks, "box")
    wanted = members.groupBy("box").applyInPandas(searches, f"vid long, {kinds}, need long, box long").repartition(tasks, "box")
    found = wanted.groupBy("box").cogroup(members.groupBy("box")).applyInPandas(search, "vid long, need long, nid long, dist double, nw long")
    covered = Window.partitionBy("vid").orderBy("dist", "nid").rowsBetween(Window.unboundedPreceding, -1)
    nearest = found.withColumn("before", F.coalesce(F.sum("nw").over(covered), F.lit(0))).where("before < need")
    return checkpoint(nearest.select("vid", "nid", "dist", "nw"))


def smote(
    points: DataFrame,
    key: str,
    cols: list[str],
    n_new: int,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """``n_new`` synthetic rows ``x + u * (y - x)`` for minority points ``x``, one of
    their ``k`` nearest minority neighbours ``y`` and ``u`` in [0, 1].

    Returns ``synthetic_id``, ``source_<key>`` and the interpolated ``cols``.
    """
    spark = points.sparkSession
    out_schema = f"synthetic_id bigint, source_{key} string, " + ", ".join(f"{c} double" for c in cols)
    m = points.count()
    if n_new <= 0 or m == 0:
        return spark.createDataFrame([], out_schema)
    vid = seeded_hash(0, *[F.col(c) for c in cols])
    # Materialised once: the neighbour search and the slot table both join it to itself.
    vectors = checkpoint(points.groupBy(*cols).agg(F.count(F.lit(1)).alias("w")).withColumn("vid", vid))
    neighbours = nearest_vectors(vectors, cols, k)

    # Slots 0..s-1 of each vector: its own duplicates first (distance 0), then its
    # neighbours by distance, each repeated by its weight; at most k slots per vector.
    entry = "struct<grp:int,dist:double,nid:bigint,nw:bigint>"
    nbr_lists = neighbours.groupBy("vid").agg(
        F.collect_list(
            F.struct(F.lit(1).alias("grp"), F.col("dist"), F.col("nid"), F.col("nw").cast("bigint").alias("nw"))
        ).alias("nbrs")
    )
    self_entry = F.struct(
        F.lit(0).alias("grp"), F.lit(0.0).alias("dist"), F.col("vid").alias("nid"), F.lit(1).cast("bigint").alias("nw")
    )
    listed = F.coalesce(F.col("nbrs"), F.array_repeat(self_entry, 0).cast(f"array<{entry}>"))
    entries = F.concat(
        F.array_repeat(self_entry, F.least(F.col("w") - 1, F.lit(k)).cast("int")).cast(f"array<{entry}>"),
        F.flatten(F.transform(listed, lambda n: F.array_repeat(n, F.least(n["nw"], F.lit(k)).cast("int")))),
    )
    slotted = vectors.join(nbr_lists, "vid", "left").select(
        "vid", F.posexplode(F.slice(F.array_sort(entries), 1, k)).alias("slot", "e")
    )
    slots = slotted.join(
        vectors.select(F.col("vid").alias("nid"), *[F.col(c).alias(f"y_{c}") for c in cols]),
        F.col("e.nid") == F.col("nid"),
        "inner",
    ).select("vid", F.col("slot").cast("bigint").alias("slot"), *[f"y_{c}" for c in cols])
    n_slots = slots.groupBy("vid").agg(F.count(F.lit(1)).alias("n_slots"))

    ranked = hash_ranks(points, [key], seed).withColumn("vid", vid)
    draws = spark.range(n_new).select(
        F.col("id").alias("synthetic_id"),
        F.pmod(seeded_hash(seed + 1, F.col("id")), F.lit(m)).alias("_rank"),
        (F.pmod(seeded_hash(seed + 2, F.col("id")), F.lit(1 << 30)) / F.lit(float((1 << 30) - 1))).alias("u"),
        seeded_hash(seed + 3, F.col("id")).alias("_pick"),
    )
    base = draws.join(ranked, "_rank", "inner").join(n_slots, "vid", "left")
    base = base.withColumn("slot", F.when(F.col("n_slots") > 0, F.pmod(F.col("_pick"), F.col("n_slots"))))
    joined = base.join(slots, ["vid", "slot"], "left")
    return joined.select(
        "synthetic_id",
        F.col(key).alias(f"source_{key}"),
        *[
            (F.col(c) + F.col("u") * (F.coalesce(F.col(f"y_{c}"), F.col(c)) - F.col(c))).cast("double").alias(c)
            for c in cols
        ],
    )
