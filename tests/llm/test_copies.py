import random
from collections import Counter, defaultdict

import pyarrow as pa

from meterlens.llm import minhash, simhash


def similarity(a, b):
    one, two = (Counter(tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)) for t in (a, b))
    return sum((one & two).values()) / sum((one | two).values())


def test_signatures_agree_as_often_as_weighted_shingles():
    draw = random.Random(5)
    for size in (30, 300, 3000):
        words = draw.choices([f"w{i}" for i in range(400)], k=size)
        words += words[: size // 3]
        changed = ["x" if draw.random() < 0.03 else w for w in words]
        a, b = " ".join(words), " ".join(changed)
        signed = minhash.signatures(pa.array([a, b]), 4000)
        assert abs(minhash.agreement(signed[:1], signed[1:])[0].as_py() - similarity(a, b)) < 0.04


def test_copies_share_a_class_and_others_do_not(spark):
    draw, rows, groups = random.Random(9), [], defaultdict(list)

    def add(text, group):
        rows.append((len(rows) * 3 + 5, text))
        groups[group].append(rows[-1][0])

    for group in range(25):
        base = draw.choices([f"w{i}" for i in range(3000)], k=draw.choice([40, 200, 900]))
        for _ in range(draw.choice([1, 1, 2, 5, 60])):
            edited = list(base)
            for _ in range(len(base) // 100):
                edited[draw.randrange(len(base))] = f"z{draw.randrange(10**6)}"
            add(" ".join(edited), group)
    for k, odd in enumerate([None, None, "!!", "!!", ""]):
        add(odd, f"alone {k}")
    add("a b", "short")
    add("A, b.", "short")
    draw.shuffle(rows)
    found = {r.doc_id: r.class_id for r in minhash.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: min(ids) for ids in groups.values() for i in ids}


def form_pairs(pairs, common, shared, own):
    """Filled-in forms, two of each pair alike: a common text, a passage of the pair and one of their own."""
    draw, new = random.Random(12), iter(range(10**9))
    form = draw.choices([f"w{i}" for i in range(3000)], k=common)
    rows = []
    for pair in range(pairs):
        passage = [f"p{next(new)}" for _ in range(shared)]
        rows += [(2 * pair + k, " ".join(form + passage + [f"o{next(new)}" for _ in range(own)])) for k in (0, 1)]
    return rows


def test_texts_just_below_the_similarity_are_apart(spark):
    rows = form_pairs(40, 400, 20, 57)
    assert 0.77 < similarity(rows[0][1], rows[1][1]) < 0.8
    found = minhash.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id for r in found)


def test_pairs_are_found_in_a_large_family_with_common_text(spark):
    rows = form_pairs(500, 400, 45, 54)
    assert 0.8 <= similarity(rows[0][1], rows[1][1]) < 0.81 and 0.66 < similarity(rows[0][1], rows[2][1]) < 0.68
    found = minhash.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id in (r.doc_id, r.doc_id // 2 * 2) for r in found)
    assert sum(r.class_id == r.doc_id // 2 * 2 for r in found) >= 998


def test_a_large_family_makes_few_pairs(spark, monkeypatch):
    pairs, alike = [], minhash.alike
    monkeypatch.setattr(minhash, "alike", lambda found, *rest: pairs.append(found.count()) or alike(found, *rest))
    rows = form_pairs(500, 400, 45, 54)
    minhash.classes(spark.createDataFrame(rows, "doc_id long, text string")).count()
    assert sum(pairs) < 10 * len(rows)


def test_families_are_compared_across_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 7)
    rows = form_pairs(30, 100, 12, 12)
    texts = spark.createDataFrame(rows, "id long, text string")
    members = spark.createDataFrame([(i, 0, 0 if i < 20 else i) for i, _ in rows], "id long, family long, root long")
    found = {tuple(sorted((r.a, r.b))) for r in minhash.alike_in_families(members, texts, 0.8).collect()}
    assert found >= {(i, i + 1) for i in range(20, 60, 2)} and all(a // 2 == b // 2 for a, b in found)


def test_family_links_count_repeated_shingles():
    one, other = "a b c d e " * 8, "a b c d e " * 7 + "v w x y z"
    assert 0.7 < similarity(one, other) < 0.8
    assert [len(x) for x in minhash.family_links(pa.array([one, other, None]), similarity(one, other))] == [1, 1]
    assert [len(x) for x in minhash.family_links(pa.array([one, other, None]), 0.8)] == [0, 0]


def test_no_table_of_ids_is_broadcast(spark, capsys):
    df = spark.createDataFrame([(k, f"one two three four five {k % 3}") for k in range(9)], "doc_id long, text string")
    minhash.keep_first(df).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_block_tables_find_all_fingerprints_within_the_radius(spark):
    draw, prints = random.Random(4), []
    for _ in range(40):
        base = draw.getrandbits(64)
        for _ in range(5):
            changed = base
            for bit in draw.sample(range(64), draw.randint(0, 5)):
                changed ^= 1 << bit
            prints.append(changed - (1 << 64) if changed >> 63 else changed)
    df = spark.createDataFrame([(p,) for p in [*prints, None]], "fingerprint long")
    found = {(r.wanted, r.found, r.distance) for r in simhash.within_radius(df, df).collect()}
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert found == {(a, b, apart(a, b)) for a in prints for b in prints if a != b and apart(a, b) <= 3}

    unseen = 0x0F0F0F0F0F0F0F0F
    wanted = spark.createDataFrame([(p,) for p in [*prints[::7], prints[0], unseen, None]], "fingerprint long")
    counts = {r.fingerprint: r.n_near for r in simhash.near_counts(wanted, df.union(df)).collect()}
    assert counts == {a: 2 * sum(apart(a, b) <= 3 for b in prints) for a in [*prints[::7], unseen]}


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, "one two three four"), (2, "one two three four"), (3, None), (4, ""), (5, "five six seven eight")]
    found = {r.doc_id: r.fingerprint for r in simhash.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert found[1] == found[2] != found[5] and found[3] == found[4]
