import hashlib
import random

import pytest
from pyspark.sql import functions as F

from meterlens.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top of a tree and each leaf's neighbours, level by level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, own):
            if (k ^ 1) < len(nodes):
                path.append(nodes[k ^ 1])
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        own = [k // 2 for k in own]
    return nodes[0], paths


def written(*values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def proofs(rows):
    """What each row's proof must be, as sorted tuples."""
    teams = {}
    for row in rows:
        teams.setdefault(row[1], []).append(row)
    order = sorted(teams, key=lambda t: b"" if t is None else b"=" + t.encode())
    found, tops = [], []
    for name in order:
        team = sorted(teams[name], key=lambda r: (r[0] is not None, r[0] or 0, digest(written(*r))))
        leaves = [digest(written(*r)) for r in team]
        top, paths = tree(leaves)
        tops.append(top)
        found.append([(r[0], leaf, top, path) for r, leaf, path in zip(team, leaves, paths)])
    root, upper = tree(tops)
    return sorted(((i, leaf, top, root, digest(*path, *more)) for team, more in zip(found, upper) for i, leaf, top, path in team), key=repr)


@pytest.mark.parametrize("sizes", [(1,), (2,), (17, 1, 5), (70, 33, 16, 1, 2)])
def test_equals_a_plain_tree(spark, sizes):
    draw = random.Random(1)
    names = [None, "", "dé", "a", "zz"]
    rows = [(k * 10 + j, names[j], draw.choice(["x", "é" * 30, None])) for j, size in enumerate(sizes) for k in range(size)]
    rows += [(None, "a", "t"), (None, "a", "t"), (3, "a", None), (3, "a", None)] if len(sizes) > 4 else []
    docs = spark.createDataFrame(draw.sample(rows, len(rows)), "id long, team string, text string").repartition(3)
    hashed = docs.withColumn("hash", merkle.row_hash(F.col("id"), F.col("team"), F.col("text")))
    found = merkle.prove(hashed, "team", "id", "id")
    got = found.select("id", "leaf", "subroot", "root", merkle.path_hash(F.col("path")).alias("proof"), merkle.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == proofs(rows)
    assert all(r.folded == r.root for r in got)
    changed = found.where(merkle.fold(F.sha2("leaf", 256), F.col("path")) == F.col("root"))
    assert changed.isEmpty()


def test_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], "id long, team string, hash string")
    assert merkle.prove(empty, "team", "id", "id").collect() == []
