import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from meterlens.llm import repeats
from meterlens.llm.suffixes import suffix_order


def test_suffix_order_equals_sorting():
    draw = np.random.default_rng(5)
    for _ in range(200):
        texts = [draw.integers(1, draw.integers(2, 6), draw.integers(0, 30)) for _ in range(4)]
        symbols = np.concatenate([np.append(t, 0) for t in texts])
        bounds = np.append(0, np.cumsum([len(t) + 1 for t in texts]))
        wanted = []
        for a, b in zip(bounds, bounds[1:]):
            wanted += sorted(range(a, b), key=lambda k: symbols[k:b].tolist())
        assert suffix_order(symbols, bounds).tolist() == wanted


def without_repeats(texts):
    """Every window of every text in one counter: too slow for more than a test."""
    data = [(t or "").encode() for t in texts]
    size = repeats.LEAST
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = sum(1 for i in range(len(d)) if gone[i] and (i == 0 or not gone[i - 1]))
        kept = bytes(c for c, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.fixture(scope="module")
def texts():
    # Invented words; passages are planted at random places.
    draw = random.Random(3)

    def prose(words):
        return " ".join("".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 9))) for _ in range(words))

    common = prose(60)
    rows = [prose(draw.randint(1, 150)) for _ in range(60)]
    rows += [prose(draw.randint(0, 40)) + common + prose(draw.randint(0, 40)) for _ in range(100)]
    rows += [f"{rows[k][: draw.randint(100, 400)]} {rows[k + 1][-250:]}" for k in range(40)]
    rows += [rows[0], rows[0], None, None, "", "a" * 199, "b" * 200, "c" * 201, "ab" * 300, "x" + "abc" * 400, "yabc" * 90]
    exact = "".join(draw.choice("klmnop") for _ in range(200))
    return rows + [f"1{exact}2", f"{exact}3", f"4{exact[1:]}5"]


def test_removes_what_a_window_count_finds(spark, texts):
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, Kept string")
    found = repeats.remove_repeats(docs.repartition(5)).collect()
    got = {r.doc_id: (len((r.text or "").encode()), r.removed, r.spans, hashlib.sha256(r.kept).hexdigest()) for r in found}
    assert len(found) == len(texts)
    assert got == dict(enumerate(without_repeats(texts)))


def test_crowded_grams_are_settled_alike(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    usual = {r.doc_id: (r.removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "TOGETHER", 1)
    assert {r.doc_id: (r.removed, r.kept) for r in repeats.remove_repeats(docs).collect()} == usual


def test_no_stretch_gives_more_than_one_part(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", 1)
    rows = [(k, t, 1) for k, t in enumerate(dict.fromkeys(texts)) if len((t or "").encode()) >= repeats.LEAST]
    docs = spark.createDataFrame(rows, "id long, text string, copies long")
    assert 0 < repeats.repeated_parts(docs).count() <= repeats.list_stretches(docs, repeats.WIDTHS[0]).count()


def test_repeated_rows_null_ids_and_empty_tables(spark, texts):
    rows = [(None, texts[5]), (None, texts[5]), (1, texts[6]), (1, texts[6]), (1, texts[7]), (2, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    wanted = without_repeats([t for _, t in rows])
    assert sorted((r.removed, r.spans) for r in found.collect()) == sorted(w[1:3] for w in wanted)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(empty).collect() == []
