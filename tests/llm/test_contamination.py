import random
import re

from meterlens.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_search(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == parts[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_equals_a_plain_search_in_one_pass_and_in_several(spark):
    draw = random.Random(1)
    pick = lambda n: " , ".join(draw.choices(["a", "B", "É", "d9", "e"], k=n))
    items = [(i, pick(draw.choice([1, 2, 4, 5, 9]))) for i in range(8)] + [(8, None), (9, "!")]
    texts = [(i, pick(draw.randint(0, 40)), "own") for i in range(60)] + [(60, None, "own"), (61, "", "own")]
    docs, bench = spark.createDataFrame(texts, "doc_id long, text string, items string"), spark.createDataFrame(items, "item_id long, text string")
    expected = {i: slow_search(t, items, 4) for i, t, _ in texts}
    for block in (1000, 3):
        found = contamination.find_passages(docs, bench, window=4, block_words=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
