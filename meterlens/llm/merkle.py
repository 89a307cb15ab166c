"""Merkle trees over tables, stored every few levels, with proofs for single rows.

The rows of a group are leaves in a fixed order. Two neighbours become their parent's hash, a node
without a neighbour is hashed alone, and so on up to one node for each group. These nodes are in
turn the leaves of a tree whose top is the root of the whole table.

Only every ``STEP``-th level is stored. A proof needs the nodes in between too: the subtree over
each stored node is computed again from the stored level below it, the neighbours on each leaf's
way up are taken from it, and it is gone with the row that held it.

Hashes are SHA-256 as lower-case hex text, and that text is what parents hash. Everything is
DataFrame operations. Defined results: null counts as a value of its own and comes first; equal
rows are leaves side by side; an empty table has no root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.files import saved

#: Levels from one stored level to the next.
STEP = 4
#: Places of one partition in Spark's running row numbers, as a power of two.
PLACE_BITS = 33


def row_hash(*columns: Column) -> Column:
    """The hash of a row's values: for each its length in bytes, a colon and its text, or a dash for null."""

    def written(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(written(c) for c in columns)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their number ``at`` within their ``team``, from 0 in the given order, and the team's ``size``.

    Sorted ranges are counted one by one, so no team has to pass through one task.
    """
    # Equal rows may be swapped, but they must be able to go to different ranges.
    keys = ["team", *order, "tie"]
    ranged = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = saved(ranged.drop("tie").withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", PLACE_BITS)
    counted = placed.groupBy("team", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    # One row for each range and team.
    team = Window.partitionBy("team")
    before = F.coalesce(F.sum("n").over(team.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = counted.select("team", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(team).alias("size"))
    joined = placed.withColumn("part", part).join(counted, ["team", "part"])
    return joined.withColumn("at", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def above(nodes: Column) -> Column:
    """The level over ``nodes``."""
    pairs = F.sequence(F.lit(1), F.size(nodes), F.lit(2))
    return F.transform(pairs, lambda k: F.sha2(F.concat(F.get(nodes, k - 1), F.coalesce(F.get(nodes, k), F.lit(""))), 256))


def subtrees(level: DataFrame, *facts: str) -> DataFrame:
    """The ``members`` under each node of the next stored level, and the levels ``l0``, ``l1``, ... over them.

    ``climb`` tells how many of these levels lead to the next stored one; ``facts`` are kept for each member.
    """
    members = F.array_sort(F.collect_list(F.struct("at", "hash", *facts)))
    out = level.groupBy("team", "height", F.shiftright("at", STEP).alias("up")).agg(members.alias("members"))
    out = out.withColumn("climb", F.least("height", F.lit(STEP))).withColumn("l0", F.col("members.hash"))
    for k in range(STEP):
        out = out.withColumn(f"l{k + 1}", F.when(F.col("climb") > k, above(F.col(f"l{k}"))).otherwise(F.col(f"l{k}")))
    return out


@dataclass
class Tree:
    """The stored levels of all teams' trees, from the leaves upwards, and their tops."""

    levels: list[DataFrame]
    tops: DataFrame


def build(leaves: DataFrame) -> Tree:
    """Trees over ``leaves``: rows of ``team``, ``at``, the team's ``size``, ``hash`` and other columns."""
    # The height is how often the size halves, rounded up, until one node is left.
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    level = leaves.withColumn("height", height)
    levels, tops = [], None
    while True:
        levels.append(level)
        top = level.where("height = 0").select("team", "hash")
        tops = top if tops is None else tops.unionByName(top)
        open_ = level.where("height > 0")
        if open_.isEmpty():
            return Tree(levels, tops)
        over = subtrees(open_).select("team", F.col("up").alias("at"), F.get(f"l{STEP}", F.lit(0)).alias("hash"), (F.col("height") - F.col("climb")).alias("height"))
        level = saved(over)


def with_paths(tree: Tree, ways: DataFrame, *facts: str) -> DataFrame:
    """Every leaf's ``team``, ``hash``, ``facts`` and ``path``: its neighbours ``before`` and ``after`` on each level.

    ``ways`` has the ``path`` that leads on from the top of each ``team``.
    """
    over = None
    for number in reversed(range(len(tree.levels))):
        kept = facts if number == 0 else ()
        level = tree.levels[number]
        tops = level.where("height = 0").join(ways, "team").select("team", "at", "hash", *kept, "path")
        found = tops
        if over is not None:
            trees = subtrees(level.where("height > 0"), *kept).join(over, ["team", "up"])
            one = trees.select("*", F.posexplode("members").alias("k", "member"))
            steps = []
            for k in range(STEP):
                place, nodes = F.shiftright("k", k), F.col(f"l{k}")
                odd = place % 2 == 1
                before = F.when(odd, F.get(nodes, place - 1)).otherwise("")
                after = F.when(odd, F.lit("")).otherwise(F.coalesce(F.get(nodes, place + 1), F.lit("")))
                steps.append(F.struct(before.alias("before"), after.alias("after")))
            own = F.slice(F.array(*steps), F.lit(1), F.col("climb"))
            found = tops.unionByName(one.select("team", "member.at", "member.hash", *(f"member.{f}" for f in kept), F.concat(own, "path").alias("path")))
        over = found.select("team", F.col("at").alias("up"), "path")
    return found


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the neighbours on its ``path`` lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def prove(rows: DataFrame, team: str, order: str, *facts: str) -> DataFrame:
    """Each row's ``facts`` with its ``leaf``, its team's ``subroot``, the table's ``root`` and its ``path``.

    ``rows`` has the leaf's hash in ``hash``. Teams come in the order of their values, null first.
    """
    # Null gets the smallest name, and all others keep their order.
    name = F.coalesce(F.concat(F.lit("="), F.col(team).cast("string")), F.lit(""))
    leaves = numbered(rows.select(name.alias("team"), F.col(order).alias("place_key"), "hash", *(F.col(f).alias(f"fact_{f}") for f in facts)), "place_key", "hash")
    names = [f"fact_{f}" for f in facts]
    tree = build(leaves)
    subroots = saved(tree.tops)
    upper = build(numbered(subroots.select(F.lit("").alias("team"), F.col("team").alias("name"), "hash"), "name"))
    top = upper.tops.first()
    ends = upper.tops.select("team", F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    ways = saved(with_paths(upper, ends, "name").select(F.col("name").alias("team"), F.col("hash").alias("subroot"), "path"))
    found = with_paths(tree, ways.select("team", "path"), *names).join(ways.drop("path"), "team")
    return found.select(*(F.col(n).alias(f) for n, f in zip(names, facts)), F.col("hash").alias("leaf"), "subroot", F.lit(top and top.hash).cast("string").alias("root"), "path")


def path_hash(path: Column) -> Column:
    """One hash of all neighbours on a path, to compare proofs by."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)
