"""Byte-level BPE with a table of distinct words, and decoding by piece.

Spark tasks split the texts into words as the tokenizer does. Each block of rows sends only its
distinct words on, dealt by their hash, and the task that gets a word encodes it once for the
whole corpus. The ids then go back to the blocks that asked, where each position of a text takes
the ids of its word. Decoding looks up the bytes of each id in the vocabulary's piece table.

The result equals the tokenizer's own ``encode(text, add_special_tokens=False)`` for byte-level
BPE without a normaliser. Defined results: a null or empty text has no ids and decodes to an
empty text. Words are told apart by a 64-bit hash within one block of rows.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from meterlens.llm.blocks import PARTS, PARTS_DDL, ask, fill, pack, unpack
from meterlens.llm.text import cut, distinct_spans, ragged, span_hashes, text_bytes

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
#: Endings that the split pattern keeps together with the apostrophe before them.
SHORT_ENDINGS, LONG_ENDINGS = b"stmd", (b"re", b"ve", b"ll")
ALPHABET = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer in the file at ``path``, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[np.ndarray]:
    """The ids of each word."""
    encoded = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
    return [np.array(e.ids, np.uint32) for e in encoded]


class Splitter:
    """Splits texts into the words that byte-level BPE encodes one by one."""

    def __init__(self, tokenizer: Tokenizer):
        described = json.loads(tokenizer.to_str())
        before = described["pre_tokenizer"] or {}
        plain = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
        if described["normalizer"] or not plain:
            raise ValueError("this operator needs byte-level BPE without a normaliser")
        self.special = [t["content"].encode() for t in described["added_tokens"]]
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self.kinds = np.zeros(0x110000, np.uint8)
        self.kind_of(np.arange(128))

    def kind_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, white space or other, as the tokenizer's own pattern sees each character."""
        for point in np.unique(points[self.kinds[points] == 0]).tolist():
            joins = [kind for kind, near in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(self.pieces(near + chr(point))) == 1]
            self.kinds[point] = joins[0] if joins else SPACE
        return self.kinds[points]

    def byte_kinds(self, content: np.ndarray) -> np.ndarray:
        """The kind of the character that each byte belongs to."""
        kinds = self.kinds[content]
        for low, high, more in ((0xC0, 0xE0, 1), (0xE0, 0xF0, 2), (0xF0, 0xF8, 3)):
            lead = np.flatnonzero((content >= low) & (content < high))
            if len(lead):
                points = content[lead].astype(np.int64) & (0x3F >> more)
                for k in range(1, more + 1):
                    points = (points << 6) | (content[lead + k] & 0x3F)
                found = self.kind_of(points)
                for k in range(more + 1):
                    kinds[lead + k] = found
        return kinds

    def split(self, content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and each text's first word, with the end as last entry."""
        if not len(content):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        marks = []
        for token in self.special:
            found = np.array(list(find_all(content.tobytes(), token)), np.int64)
            inside = np.searchsorted(bounds, found, "right") == np.searchsorted(bounds, found + len(token) - 1, "right")
            marks += [(i, i + len(token)) for i in found[inside].tolist()]
        # A special token is one word, and the texts before and after it are split on their own.
        edges = np.unique(np.concatenate([bounds, np.array(marks, np.int64).ravel()]))
        kinds = self.byte_kinds(content)
        before = np.zeros(len(kinds) + 1, np.uint8)
        before[1:] = kinds
        before[edges] = 0
        after = np.append(kinds, np.uint8(0))
        after[edges] = 0
        before, after = before[:-1], after[1:]
        starts = kinds != before
        # The last of several white-space characters stands apart, and a plain space joins what follows.
        last = (kinds == SPACE) & (after != SPACE) & (after != 0)
        starts |= last & (content < 0x80)
        for i in np.flatnonzero(last & (content >= 0x80)).tolist():
            while content[i] & 0xC0 == 0x80:
                i -= 1
            starts[i] = True
        starts[1:] &= ~((before[1:] == SPACE) & (kinds[1:] != SPACE) & (content[:-1] == 0x20))
        for i in np.flatnonzero(starts & (content == 0x27)).tolist():
            end = edges[np.searchsorted(edges, i, "right")]
            ending = content[i + 1 : min(i + 3, end)].tobytes()
            length = 1 if ending[:1] and ending[0] in SHORT_ENDINGS else 2 if ending in LONG_ENDINGS else 0
            if length:
                starts[i + 1] = False
                if i + 1 + length < end and kinds[i + 1 + length] == LETTER:
                    starts[i + 1 + length] = True
        for i, end in marks:
            starts[i + 1 : end] = False
        begin = np.flatnonzero(starts)
        return begin, np.append(begin[1:], len(content)), np.searchsorted(begin, bounds)


def find_all(data: bytes, token: bytes) -> Iterator[int]:
    at = data.find(token)
    while at >= 0:
        yield at
        at = data.find(token, at + len(token))


@lru_cache(maxsize=4)
def splitter(path: str) -> Splitter:
    return Splitter(load(path))


def encode(
    docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", also: dict[str, Callable[[pa.Array], pa.Array]] | None = None
) -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of each text, by the tokenizer file given.

    ``also`` names further string columns and the functions that make them from the lists of ids,
    while few of these are in memory.
    """
    also = also or {}
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def collect(wanted: list, batch: pa.RecordBatch) -> None:
        words = wanted[0] if wanted else {}
        wanted[:] = [words]
        content, bounds = text_bytes(batch.column("text"))
        starts, ends, _ = splitter(tokenizer).split(content, bounds)
        codes, first = distinct_spans(content, starts, ends)
        hashes = span_hashes(content, starts[first], ends[first]).tolist()
        new = np.array([k for k, h in enumerate(hashes) if h not in words], np.int64)
        words.update(zip((hashes[k] for k in new), cut(content, starts[first[new]], ends[first[new]])))

    def deal(wanted: list) -> Iterator[tuple[int, pa.Table]]:
        dealt: dict[int, list[bytes]] = {}
        for code, word in wanted[0].items():
            dealt.setdefault(code % shards, []).append(word)
        for shard, words in dealt.items():
            yield shard, pa.table({"word": pa.array(sorted(words), pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for number, data in zip(batch.column("block"), batch.column("data")):
                words = unpack(data.as_py()).column("word").to_pylist()
                new = [w for w in words if w not in known]
                known.update(zip(new, encode_words(load(tokenizer), new)))
                table = pa.table({"word": pa.array(words, pa.binary()), "ids": pa.array([known[w] for w in words], pa.list_(pa.uint32()))})
                yield pa.RecordBatch.from_pylist([{"block": number.as_py(), "part": 0, "data": pack(table)}], PARTS)

    def use(tables: list[pa.Table]):
        known = WordIds(tables)

        def work(texts: pa.Array) -> list[pa.Array]:
            found = known.encode(texts, tokenizer)
            return [found, *(make(found) for make in also.values())]

        return work

    asked = ask(docs.select(F.col(text).alias("text")), "text", collect, deal)
    answers = asked.repartitionById(shards, F.col("shard")).mapInArrow(answer, PARTS_DDL)
    added = [T.StructField(ids, T.ArrayType(T.IntegerType())), *(T.StructField(name, T.StringType()) for name in also)]
    return fill(docs, text, answers, use, T.StructType(added))


class WordIds:
    """The ids of the words that one block of rows asked for."""

    def __init__(self, tables: list[pa.Table]):
        whole = pa.concat_tables(tables).combine_chunks() if tables else None
        if whole is None or not whole.num_rows:
            self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)
            return
        content, bounds = text_bytes(whole.column("word").chunk(0))
        hashes = span_hashes(content, bounds[:-1], bounds[1:])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        lists = whole.column("ids").chunk(0)
        self.ids = lists.flatten().to_numpy()
        self.starts = np.append(0, np.cumsum(lists.value_lengths().to_numpy())).astype(np.int64)

    def encode(self, texts: pa.Array, tokenizer: str) -> pa.Array:
        """The ids of each text, from those of its words."""
        content, bounds = text_bytes(texts)
        starts, ends, first = splitter(tokenizer).split(content, bounds)
        codes, at = distinct_spans(content, starts, ends)
        hashes = span_hashes(content, starts[at], ends[at])
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        missing = self.hashes[place] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        if missing.any():
            raise RuntimeError("the rows changed between two reads of the same partition; write them to a table first")
        word = self.order[place] if len(hashes) else place
        begin, length = self.starts[word], self.starts[word + 1] - self.starts[word]
        per_word = length[codes]
        ids = self.ids[ragged(begin[codes], per_word)]
        total = np.append(0, np.cumsum(per_word))
        return pa.ListArray.from_arrays(pa.array(total[first].astype(np.int32)), pa.array(ids.astype(np.int32)))


@lru_cache(maxsize=4)
def piece_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of every id's piece in a row, and where each begins, with the end as last entry."""
    tokenizer = load(path)
    others = iter(range(256, 512))
    byte_of = {chr(b if b in ALPHABET else next(others)): b for b in range(256)}
    size = max(tokenizer.get_vocab().values()) + 1
    special = {i for i, t in tokenizer.get_added_tokens_decoder().items()}
    pieces = [tokenizer.id_to_token(i) or "" for i in range(size)]
    parts = [p.encode() if i in special else bytes(byte_of[c] for c in p) for i, p in enumerate(pieces)]
    return np.frombuffer(b"".join(parts), np.uint8), np.append(0, np.cumsum([len(p) for p in parts]))


def join_pieces(lists: pa.Array, tokenizer: str) -> pa.Array:
    """The text of each list of token ids; bytes that are no UTF-8 become replacement characters."""
    pieces, begin = piece_bytes(tokenizer)
    out = []
    for one in lists:
        own = one.values.to_numpy() if one.is_valid else np.zeros(0, np.int32)
        out.append(pieces[ragged(begin[own], begin[own + 1] - begin[own])].tobytes().decode(errors="replace"))
    return pa.array(out, pa.string())


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of each list of token ids in a column."""

    def join(lists: pa.Array) -> pa.Array:
        return join_pieces(lists, tokenizer)

    return F.arrow_udf(join, "string")(ids)


@lru_cache(maxsize=1)
def decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``size`` as text with a comma after each, and where each begins."""
    names = [b"%d," % i for i in range(size)]
    return np.frombuffer(b"".join(names), np.uint8), np.append(0, np.cumsum([len(n) for n in names]))


def digests(lists: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids, written as decimal numbers with commas, in lower-case hex."""
    highest = pc.max(lists.flatten()).as_py() or 0
    digits, begin = decimals(1 << highest.bit_length())
    out = []
    for one in lists:
        own = one.values.to_numpy() if one.is_valid else np.zeros(0, np.int32)
        out.append(hashlib.sha256(digits[ragged(begin[own], begin[own + 1] - begin[own])][:-1]).hexdigest())
    return pa.array(out, pa.string())
