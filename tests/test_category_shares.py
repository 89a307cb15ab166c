"""Category shares against a plain loop over the rows in their order."""

import random

import pytest
from pyspark.sql import functions as F

from meterlens.operators.category_shares import PRIOR, earlier_shares, total_shares, with_shares


@pytest.mark.parametrize("stretch_rows", [1000, 20])
def test_shares_come_from_earlier_rows_only(spark, stretch_rows):
    draw = random.Random(3)
    rows = [(f"c{i}", draw.choice(["x", "x", "x", "y", "", None]), draw.choice([1, 2, None]), int(draw.random() < 0.3), i) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, code string, flag int, label int, other int")
    order = {r.id: (r.place, r.id) for r in df.select("id", F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(1 << 40)).alias("place")).collect()}
    seen, expected = {}, {}
    for key, code, flag, label, other in sorted(rows, key=lambda r: order[r[0]]):
        shares = []
        for name in (("code", code), ("flag", flag)):
            hits, n = seen.get(name, (0, 0))
            shares.append((hits + PRIOR) / (n + 1))
            seen[name] = (hits + label, n + 1)
        expected[key] = (other, *shares)
    found = {r.id: (r.other, r.code, r.flag) for r in earlier_shares(df, ["code", "flag"], "id", "label", 7, stretch_rows=stretch_rows).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)

    new = spark.createDataFrame([("n1", "x", None), ("n2", "never seen", 1)], "id string, code string, flag int")
    scored = {r.id: (r.code, r.flag) for r in with_shares(new, total_shares(df, ["code", "flag"], "label"), ["code", "flag"], "id").collect()}
    share = lambda name: (seen[name][0] + PRIOR) / (seen[name][1] + 1)
    assert scored["n1"] == pytest.approx((share(("code", "x")), share(("flag", None))))
    assert scored["n2"] == pytest.approx((PRIOR, share(("flag", 1))))


def test_empty_table_stays_empty(spark):
    df = spark.createDataFrame([], "id string, code string, label int")
    assert earlier_shares(df, ["code"], "id", "label", 1).count() == 0
    assert total_shares(df, ["code"], "label").count() == 0
