import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from meterlens.llm import language, markov, privacy, toxicity


def made_up(draw, sounds, size):
    """Words of an invented language."""
    return " ".join("".join(draw.choices(sounds, k=draw.randint(1, 3))) for _ in range(size))


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    tongues = {"aa": ["ba", "lo", "mi"], "bb": ["ké", "st", "ur"], "cc": ["wo", "ni", "ße"]}
    rows = [(i, made_up(draw, tongues[k], 60), k) for i in range(300) for k in [draw.choice(list(tongues))]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train(df.where("doc_id < 200"))
    held = language.identify(df.where("doc_id >= 200"), network).collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 !?", "x")], "text string, score string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, network).collect()} == {("und", 0.0)}


def test_documents_without_any_language_label_are_kept(spark):
    rows = [(1, "one two", None), (2, "trois", None), (3, "12 !?", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, None), (2, None)}


def test_toxicity_of_held_out_texts(spark):
    draw, rows, labels = random.Random(2), [], []
    for i in range(1200):
        toxic = int(draw.random() < 0.2)
        # "grumf" and "blarg" are made-up insults.
        rows.append((i, made_up(draw, ["ba", "lo", "mi", "ne"], 80) + toxic * draw.choice([" grumf", " blarging"])))
        labels.append((i, toxic if draw.random() < 0.7 else None))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 900"), marks.where("doc_id < 900"))
    held = toxicity.score(docs.where("doc_id >= 900"), model).collect()
    truth = {i: " grumf" in t or " blarg" in t for i, t in rows}
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    assert toxicity.score(docs, None).agg(F.max("score")).first()[0] == 0


def test_recursions_equal_the_sum_over_all_paths():
    model = markov.HiddenMarkovModel(np.array([3.0, 2, 1, 4]), 2)
    symbols, first = np.array([0, 3, 1, 2, 1, 1, 0]), np.array([0, 4, 7])
    totals, moves = [], np.zeros((2, 2))
    for own in (symbols[:4], symbols[4:]):
        total, moved = 0.0, np.zeros((2, 2))
        for path in itertools.product(range(2), repeat=len(own)):
            p = model.start[path[0]] * model.emit[own[0], path[0]]
            for a, b, seen in zip(path, path[1:], own[1:]):
                p *= model.move[a, b] * model.emit[seen, b]
            total += p
            for a, b in zip(path, path[1:]):
                moved[a, b] += p
        totals.append(math.log10(total))
        moves += moved / total
    assert np.allclose(model.log10_likelihood(symbols, first), totals)
    assert np.allclose(model.expected(symbols, first)[1], moves)


def test_word_probabilities_add_up_to_one():
    words = markov.Vocabulary([(5, 7)], {5: (10, 3), 6: (4, 2)})
    # In tail 5 a frequent word has 7 of 10 uses; two words share the other 3, and one place is for new words.
    shares = 10 ** words.within_tail(np.array([1 + 5] * 3), np.array([1, 2, 0]))
    assert np.isclose(shares.sum(), 1)


def test_personal_data_is_found_and_hidden(spark):
    # Made-up addresses and numbers.
    texts = ["é mail a.b@mail.example.com, or +1 (555) 010-2345 now", "from 10.0.0.256 and 10.0.0.25.", "card 4111 1111 1111 1111!", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = privacy.train(docs)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.by_pattern] for r in privacy.find_personal_data(docs, field).collect()}
    assert found == {0: [("email", 7, 27), ("phone", 32, 49)], 1: [("ip", 20, 29)], 2: [("card", 5, 24)], 3: [], 4: []}
    hidden = {r.doc_id: r.text for r in privacy.mask(docs, privacy.SkipChainField()).collect()}
    assert hidden[0] == "é mail [email], or [phone] now" and hidden[3] is None


def test_a_number_that_returns_without_its_sign_is_found():
    # Made-up numbers; the repeat alone doesn't look like a phone number to the patterns.
    import pyarrow as pa

    samples = pa.array([f"call +49{n}555010 soon, then 49{n}555010 again" for n in range(100, 160)] + [f"room {n}" for n in range(60)])
    tokens = privacy.Tokens(samples)
    tokens.label[:] = np.where(np.char.startswith([samples[d].as_py()[:4] for d in tokens.doc.tolist()], "call"), 4, 0)
    field = privacy.SkipChainField().fit([tokens])
    spans = field.find(pa.array(["call +49777555010 soon, then 49777555010 again"]))[0].as_py()
    assert [(s["kind"], s["by_pattern"]) for s in spans] == [("phone", True), ("phone", False)]


def test_very_long_numbers_are_no_addresses():
    # Invented text: Python refuses to read so many digits as one number.
    assert [(s.start, s.end) for s in privacy.pattern_spans("0" * 5000 + ".1.1.1") if s.kind == 1] == [(0, 5006)]
    assert [s for s in privacy.pattern_spans("9" * 5000 + ".1.1.1") if s.kind == 1] == []
