import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlens.llm import bpe, tokenfiles
from meterlens.llm.text import span_hashes, text_bytes

PIECES = ["a", "b", "s", "t", "re", "ll", "'", "'", " ", " ", "\n", "\t", "é", "1", "²", "!", "漢", "🙂", "\x00", "\xa0", "<|endoftext|>", "_", "Σ"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 12))) for _ in range(3000)] + [None, "", "word " * 30_000]


def test_ids_equal_the_tokenizers_and_decode_to_the_text(spark, texts):
    path = tokenizer("byte_bpe_50k.json")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("IDS", F.lit(0))
    rows = bpe.encode(df, path).withColumn("back", bpe.decode(F.col("ids"), path)).collect()
    whole = bpe.load(path)
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == whole.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")


def test_token_files_hold_every_document_and_single_ones_can_be_read(spark, texts, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenfiles.write_tokens(df, str(tmp_path), path, end_id=1, shard_bytes=20_000)
    rows = {r.id: r for r in tokenfiles.read_tokens(spark, str(tmp_path)).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*bpe.load(path).encode(text or "", add_special_tokens=False).ids, 1]
        assert (rows[i].start, np.frombuffer(rows[i].tokens, "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = tokenfiles.read_tokens(spark, str(tmp_path), wanted=[7, 2500]).collect()
    assert sorted(some) == [rows[7], rows[2500]]


def test_a_damaged_frame_is_noticed(spark, tmp_path):
    df = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    tokenfiles.write_tokens(df, str(tmp_path), tokenizer("word_bpe_49k.json"), end_id=1)
    file = next((tmp_path / "files").glob("*.zst"))
    data = bytearray(file.read_bytes())
    data[-12] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="damaged"):
        tokenfiles.read_tokens(spark, str(tmp_path)).collect()


def test_patterned_long_words_have_hashes_of_their_own():
    # Each step appends the word with its letters swapped; sums of powers can't tell the two apart.
    one, other = "a", "b"
    for _ in range(12):
        one, other = one + other, other + one
    content, bounds = text_bytes(pa.array([one, other, one]))
    first, second, again = span_hashes(content, bounds[:-1], bounds[1:])
    assert first == again != second
