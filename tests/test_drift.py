import random

import numpy as np
import pytest

from meterlens.plans import drift
from tests.compare import assert_same

DDL = "word string, number double, flag boolean, empty int"
COLUMNS = ["word", "number", "flag", "empty"]


def shares(values, wanted):
    return np.array([sum(v == w for v in values) / len(values) for w in wanted])


def test_matches_reference_sql(spark, sf_dir, duck):
    assert_same(drift.training_scoring_drift(spark, sf_dir), duck, drift.TRAINING_SCORING_DRIFT_SQL)


def test_equals_brute_force_both_ways(spark):
    draw = random.Random(4)

    def rows(n, shift):
        return [(draw.choice(["a", "A", "a ", None, "b"][shift:]), draw.choice([None, round(draw.gauss(shift, 1), 1), 0.0]), draw.random() < 0.3, None) for _ in range(n)]

    one, other = rows(300, 0), rows(170, 1)
    tables = [spark.createDataFrame(r, DDL) for r in (one, other)]
    there = {r.feature: r for r in drift.distribution_drift(*tables, COLUMNS).collect()}
    back = {r.feature: r for r in drift.distribution_drift(*reversed(tables), COLUMNS).collect()}
    for at, name in enumerate(["word", "number", "flag"]):
        a, b = ([r[at] for r in side if r[at] is not None] for side in (one, other))
        every = sorted(set(a) | set(b))
        gaps = shares(a, every) - shares(b, every)
        wanted = abs(gaps).sum() / 2 if name == "word" else abs(gaps.cumsum()).max()
        assert there[name].distance == pytest.approx(wanted) and back[name].distance == there[name].distance
        assert there[name].train_missing == pytest.approx(100 * (300 - len(a)) / len(a))
        assert there[name].scoring_mean == (None if name == "word" else pytest.approx(np.mean(b)))
    assert there["empty"][1:] == (None,) * 5
    same = drift.distribution_drift(tables[0], tables[0], ["word", "number"]).collect()
    assert [r.distance for r in same] == [0.0, 0.0]
