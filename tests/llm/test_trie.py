import hashlib
import random
from collections import defaultdict

import pytest

from meterlens.llm import trie


def plain_trie(conversations):
    """All nodes from a dictionary of openings."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        listed = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(own), len(path), parent, len(own), len(children), len(leaves), saved, listed))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def conversations():
    # Invented chat turns from few words, so that many conversations open alike.
    draw = random.Random(2)
    made = {k * 7 - 90: [(draw.choice(["user", ""]), draw.choice(["hé", "yes", "no " * 9])) for _ in range(draw.randint(0, 5))] for k in range(150)}
    same = [("user", "hé"), ("", "yes")]
    return made | {k: same for k in range(5000, 5200)} | {6000: same * 60, 6001: same * 60}


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000, 150])
def test_equals_a_dictionary_of_openings(spark, conversations, shard_bytes, monkeypatch):
    monkeypatch.setattr(trie, "IDS_TOGETHER", 30)
    rows = [(c, t) for c, t in conversations.items()]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").repartition(4)
    found = trie.prefix_trie(table, shard_bytes).collect()
    assert sorted((tuple(r) for r in found), key=repr) == plain_trie(conversations)


def test_gathers_odd_turns(spark):
    # Invented turns with nulls, ties and repeated rows.
    rows = [(1, 1, "a", "x"), (1, None, None, None), (1, 0, "b", "y"), (1, 0, "a", "y"), (1, 0, "a", "y"), (None, 0, "a", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    [row] = trie.gather(table).collect()
    assert [tuple(t) for t in row.turns] == [("", ""), ("a", "y"), ("a", "y"), ("b", "y"), ("a", "x")]


def test_empty_table_has_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(trie.gather(empty)).collect() == []
