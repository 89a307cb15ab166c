"""The trie of a corpus of conversations: which openings they share, and what sharing would save.

A conversation is a path of turns, each written as its hash. The paths are dealt to shards by
sorted ranges. A node of the trie can have conversations in two shards only if its path leads to
one of the splitters between the ranges. Every task knows the splitters, hence this skeleton of the
trie. It finishes all other nodes below it in one pass over its sorted paths, and of the skeleton's
nodes it reports its own part. Spark then adds these parts up.

Defined results: null role or text is empty; a conversation without turns belongs to the root
alone; turns without a conversation id belong to none; an empty table has no nodes. A
conversation's own turns have to fit into a task, as a text's words do, but any number of
conversations may take the same path.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.files import saved, shard_borders

#: Letters of one turn's hash in a path.
TURN = 32
#: Letters at a key's end that put conversations with one path in order.
SUFFIX = 17
#: Bytes of paths in one shard.
SHARD_BYTES = 8 << 20
#: Ids of one skeleton node that travel together.
IDS_TOGETHER = 10_000
NODES = pa.schema(
    [("splitter", pa.int32()), ("depth", pa.int32()), ("part", pa.int64()), ("ids", pa.string()), ("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "bytes")]
    + [("up", pa.int32()), ("ends_sha256", pa.string())]
)
NODES_DDL = (
    "splitter int, depth int, part long, ids string, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_bytes long, bytes long, up int, ends_sha256 string"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def gather(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each ``conv_id`` with its ``turns`` in order, null first."""
    said = F.struct(F.col(turn), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    grouped = rows.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).alias("conv_id")).agg(F.array_sort(F.collect_list(said), turn_order(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t.role, t.text)).alias("turns"))


def turn_order(turn: str):
    """Compares turns by number, null first, then by role and text, so that ties have one order."""

    def compare(a: Column, b: Column) -> Column:
        def rank(x: Column) -> Column:
            return F.struct(x[turn].isNotNull(), F.coalesce(x[turn], F.lit(0)), x["role"], x["text"])

        return F.when(rank(a) < rank(b), -1).when(rank(a) > rank(b), 1).otherwise(0)

    return compare


class Splitters:
    """The paths between neighbouring shards, and the trie that they form."""

    def __init__(self, borders: list[str]):
        self.borders = borders
        self.paths = [b[:-SUFFIX] for b in borders]
        #: Turns that each splitter shares with the one before.
        self.shared = [0] + [shared_turns(a, b) for a, b in zip(self.paths, self.paths[1:])]

    def node(self, splitter: int, depth: int) -> int:
        """The first splitter that has the same ``depth`` turns: the node's name, with its depth."""
        if depth == 0:
            return 0
        while splitter and self.shared[splitter] >= depth:
            splitter -= 1
        return splitter


def shared_turns(one: str, other: str) -> int:
    count, most = 0, min(len(one), len(other))
    while count < most and one[count : count + TURN] == other[count : count + TURN]:
        count += TURN
    return count // TURN


class Node:
    """An open node of a shard's trie: its subtree is being read."""

    def __init__(self, depth: int, size: int, splitter: int | None):
        self.depth, self.size, self.splitter = depth, size, splitter
        self.conv_id, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends = hashlib.sha256()
        self.ids: list[int] = []
        self.ended = False
        self.waiting: list[dict] = []

    def end(self, conv_id: int) -> None:
        """Count a conversation whose last turn this is."""
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += 1
        if self.splitter is None:
            self.ends.update(f",{conv_id}".encode() if self.ended else str(conv_id).encode())
        else:
            self.ids.append(conv_id)
        self.ended = True


class ShardTrie:
    """Reads one shard's sorted paths and yields its nodes, as soon as they are known."""

    def __init__(self, shard: int, splitters: Splitters):
        self.splitters = splitters
        self.near = [k for k in (shard - 1, shard) if 0 <= k < len(splitters.paths)]
        self.part = shard << 32
        self.path = ""
        self.open = [Node(0, 0, 0)]

    def add(self, path: str, conv_id: int, sizes: list[int]) -> Iterator[dict]:
        common = shared_turns(self.path, path)
        while len(self.open) > common + 1:
            yield from self.close()
        for depth in range(common + 1, len(sizes) + 1):
            leads_to = None
            if self.open[-1].splitter is not None:
                leads_to = next((k for k in self.near if self.splitters.paths[k].startswith(path[: depth * TURN])), None)
            name = None if leads_to is None else self.splitters.node(leads_to, depth)
            self.open.append(Node(depth, sizes[depth - 1], name))
        self.path = path
        self.open[-1].end(conv_id)
        if len(self.open[-1].ids) >= IDS_TOGETHER:
            yield self.listed(self.open[-1])

    def listed(self, node: Node) -> dict:
        self.part += 1
        ids, node.ids = node.ids, []
        return {"splitter": node.splitter, "depth": node.depth, "part": self.part, "ids": ",".join(map(str, ids))}

    def close(self) -> Iterator[dict]:
        node = self.open.pop()
        above = self.open[-1] if self.open else None
        row = {"depth": node.depth, "conv_id": node.conv_id, "n_convs": node.convs, "n_children": node.children}
        if node.splitter is None:
            node.leaves += not node.children
            node.saved += (node.convs - 1) * node.size
            row |= {"ends_sha256": node.ends.hexdigest()}
            if above.splitter is None:
                above.waiting.append(row)
            above.children += 1
        else:
            if node.ids:
                yield self.listed(node)
            row |= {"splitter": node.splitter, "bytes": node.size}
        row |= {"n_leaves": node.leaves, "saved_bytes": node.saved}
        for child in node.waiting:
            yield child | {"parent_conv_id": node.conv_id}
        if above:
            above.convs += node.convs
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            if node.splitter is None:
                above.leaves += node.leaves
                above.saved += node.saved
        if node.splitter is not None:
            yield row
        elif above.splitter is not None:
            yield row | {"up": above.splitter}


def read_shards(borders: list[str]):
    """A function from sorted shards to finished nodes, parts of skeleton nodes, and these nodes' ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows = None, []
        splitters = Splitters(borders)
        for batch in batches:
            for shard, key, conv_id, sizes in zip(*(batch.column(c).to_pylist() for c in ("shard", "key", "conv_id", "sizes"))):
                trie = trie or ShardTrie(shard, splitters)
                rows.extend(trie.add(key[:-SUFFIX], conv_id, sizes))
            if len(rows) > IDS_TOGETHER:
                yield pa.RecordBatch.from_pylist(rows, NODES)
                rows = []
        while trie and trie.open:
            rows.extend(trie.close())
        yield pa.RecordBatch.from_pylist(rows, NODES)

    return run


def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each skeleton node's lists of ids, which come in order."""
    schema = pa.schema([("splitter", pa.int32()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
    name, state = None, None
    for batch in batches:
        for splitter, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("splitter", "depth", "ids"))):
            if (splitter, depth) == name:
                state.update(f",{ids}".encode())
                continue
            if name:
                yield pa.RecordBatch.from_pylist([{"splitter": name[0], "depth": name[1], "ends_sha256": state.hexdigest()}], schema)
            name, state = (splitter, depth), hashlib.sha256(ids.encode())
    if name:
        yield pa.RecordBatch.from_pylist([{"splitter": name[0], "depth": name[1], "ends_sha256": state.hexdigest()}], schema)


def finish_skeleton(parts: DataFrame, splitters: Splitters) -> DataFrame:
    """The skeleton's nodes, whose parts Spark has added up; there are no more than turns in all splitters."""
    nodes = {(r.splitter, r.depth): r.asDict() for r in parts.collect()}
    for (splitter, depth), node in sorted(nodes.items(), key=lambda n: -n[0][1]):
        node["n_leaves"] += not node["n_children"]
        node["saved_bytes"] += (node["n_convs"] - 1) * node["bytes"]
        node["parent_conv_id"] = None
        if depth:
            above = nodes[splitters.node(splitter, depth - 1), depth - 1]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_bytes"] += node["saved_bytes"]
            node["parent_conv_id"] = above["conv_id"]
    names = ["splitter", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    ddl = "splitter int, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
    return parts.sparkSession.createDataFrame([tuple(n[c] for c in names) for n in nodes.values()], ddl)


def prefix_trie(conversations: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row for each opening that a conversation has, from the empty one to whole conversations.

    ``conversations`` has a ``conv_id`` and its ``turns``, each with ``role`` and ``text``. A node is
    named by the smallest ``conv_id`` that starts with it and its ``depth`` in turns. ``saved_bytes`` counts
    the last turn's text once for each further conversation, summed over the subtree, and
    ``ends_sha256`` is the hash of the ids of the conversations that end there.
    """
    turn = F.transform("turns", lambda t: F.md5(F.concat(F.octet_length(t.role).cast("string"), F.lit(":"), t.role, t.text)))
    # A blank sorts before every hash, so a conversation comes before those that go on. Flipping the
    # sign bit puts negative numbers first.
    number = F.lpad(F.hex(F.col("conv_id").bitwiseXOR(F.lit(-(1 << 63)))), SUFFIX - 1, "0")
    key = F.concat(F.array_join(turn, ""), F.lit(" "), number).alias("key")
    paths = saved(conversations.select(key, "conv_id", F.transform("turns", lambda t: F.octet_length(t.text)).alias("sizes")))
    borders = shard_borders(paths.withColumn("size", F.length("key")), "key", "size", shard_bytes)

    splitters = Splitters(borders)
    locate = F.arrow_udf(lambda keys: pa.array([bisect_right(borders, k) for k in keys.to_pylist()], pa.int32()), "int")
    shards = paths.withColumn("shard", locate("key")).repartitionById(len(borders) + 1, F.col("shard")).sortWithinPartitions("key")
    nodes = saved(shards.mapInArrow(read_shards(borders), NODES_DDL))

    lists = nodes.where("ids is not null").select("splitter", "depth", "part", "ids")
    lists = lists.repartition("splitter", "depth").sortWithinPartitions("splitter", "depth", "part")
    ends = lists.mapInArrow(hash_lists, "splitter int, depth int, ends_sha256 string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    parts = nodes.where("splitter is not null and ids is null").groupBy("splitter", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("bytes").alias("bytes"), *sums)
    skeleton = finish_skeleton(parts, splitters)
    none = hashlib.sha256().hexdigest()
    whole = skeleton.join(ends, ["splitter", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none)))

    above = skeleton.select(F.col("splitter").alias("up"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    finished = nodes.where("splitter is null").join(above, ["up", "depth"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(*RESULT).unionByName(whole.select(*RESULT))
