"""Benchmark passages inside documents, found with Wu-Manber multi-pattern search over words.

Every run of ``WINDOW_WORDS`` consecutive words of a benchmark item is a pattern; an item with
fewer words is one pattern as a whole. The search looks at the last two words of a candidate
window. A shift table says how far the window may move when these two words end no pattern, so
most positions are never looked at. Where they do end one, a bucket of the patterns with that
ending and the same first two words is compared with the document's own words.

Patterns reach the tasks in blocks of a bounded number of words. A benchmark larger than one
block takes one pass over the documents for each block, with the findings carried along.

Defined results: a null text or one without words has no words and no findings; an item without
words, text or id has no patterns; repeated items count once for each id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.files import saved
from meterlens.llm.text import LOWER, WORD_BYTES, add_fields, mix, slices, span_hashes, text_bytes, word_spans

WINDOW_WORDS = 13
#: Words of benchmark text whose patterns one pass over the documents holds in memory.
BLOCK_WORDS = 500_000

FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
    ]
)
FOUND_DDL = "n_words long, n_hit long, items array<string>, spans array<struct<first:long,end:long>>"


def pair_codes(hashes: np.ndarray) -> np.ndarray:
    """A code for each word together with the word before it."""
    codes = hashes.copy()
    codes[1:] += mix(hashes[:-1])
    return codes


class PatternTable:
    """Shift table and suffix buckets of the patterns of one length in words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, dict[int, dict[bytes, set[str]]]] = {}

    def add(self, words: list[bytes], codes: list[int], item: str) -> None:
        """Add the pattern ``words``; ``codes`` has the code of the word pair ending at each word."""
        last = self.length - 1
        for end in range(self.block - 1, self.length):
            self.shift[codes[end]] = min(last - end, self.shift.get(codes[end], last))
        starts = self.buckets.setdefault(codes[last], {}).setdefault(codes[self.block - 1], {})
        starts.setdefault(b" ".join(words), set()).add(item)

    def search(self, codes: list[int], words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The first word of each occurrence in a document, and the items it comes from."""
        shift, last, first_pair = self.shift, self.length - 1, self.block - 1
        furthest = self.length - self.block + 1
        at, count = last, len(codes)
        while at < count:
            step = shift.get(codes[at], furthest)
            if step:
                at += step
                continue
            start = at - last
            same_ends = self.buckets[codes[at]].get(codes[start + first_pair])
            if same_ends:
                items = same_ends.get(b" ".join(words.between(start, at + 1)))
                if items:
                    yield start, items
            at += 1


class Words:
    """The words of one document, cut out of its bytes only when they are compared."""

    def __init__(self, content: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.content, self.starts, self.ends = content, starts, ends

    def between(self, first: int, end: int) -> list[bytes]:
        return [self.content[a:b].tobytes() for a, b in zip(self.starts[first:end], self.ends[first:end])]


def split_words(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of each text, in small letters, and their hashes."""
    content, bounds = text_bytes(texts)
    content = LOWER[content]
    starts, ends, first = word_spans(WORD_BYTES[content], bounds)
    hashes = span_hashes(content, starts, ends)
    for a, b in zip(first[:-1], first[1:]):
        yield Words(content, starts[a:b], ends[a:b]), hashes[a:b]


def pattern_tables(items: list[tuple[str, str]], window: int) -> list[PatternTable]:
    """Tables of all patterns of the items, one for each pattern length."""
    tables: dict[int, PatternTable] = {}
    for (item, _), (words, hashes) in zip(items, split_words(pa.array([t for _, t in items], pa.string()))):
        length = min(window, len(hashes))
        if not length:
            continue
        table = tables.setdefault(length, PatternTable(length))
        parts = words.between(0, len(hashes))
        codes = hashes if length == 1 else pair_codes(hashes)
        for start in range(len(hashes) - length + 1):
            table.add(parts[start : start + length], codes[start : start + length].tolist(), item)
    return list(tables.values())


def search_texts(texts: pa.Array, earlier: pa.Array, tables: list[PatternTable]) -> pa.Array:
    """What the tables find in each text, together with what earlier passes found."""
    found = []
    for (words, hashes), before in zip(split_words(texts), earlier.to_pylist()):
        items = set(before["items"]) if before else set()
        spans = [(s["first"], s["end"]) for s in before["spans"]] if before else []
        pairs = pair_codes(hashes).tolist()
        for table in tables:
            codes = hashes.tolist() if table.length == 1 else pairs
            for start, names in table.search(codes, words):
                items |= names
                spans.append((start, start + table.length))
        joined: list[list[int]] = []
        for first, end in sorted(spans):
            if joined and first <= joined[-1][1]:
                joined[-1][1] = max(end, joined[-1][1])
            else:
                joined.append([first, end])
        found.append(
            {
                "n_words": len(hashes),
                "n_hit": sum(b - a for a, b in joined),
                "items": sorted(items),
                "spans": [{"first": a, "end": b} for a, b in joined],
            }
        )
    return pa.array(found, FOUND)


def item_blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of about ``block_words`` words; at least one item each."""
    block, size = [], 0
    rows = items.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")).dropna()
    for row in rows.toLocalIterator():
        block.append((row.i, row.t))
        size += len(row.t) // 5
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with the benchmark words inside each document.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (sorted ids of the items
    that occur) and ``spans`` (the stretches of hit words: first word, and the one after the last).
    """

    def passes(block: list[tuple[str, str]]):
        shared = docs.sparkSession.sparkContext.broadcast(pattern_tables(block, window))

        def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for texts, earlier in batches:
                parts, start = [], 0
                for part in slices(texts):
                    parts.append(search_texts(part, earlier.slice(start, len(part)), shared.value))
                    start += len(part)
                yield pa.concat_arrays(parts) if parts else pa.array([], FOUND)

        return F.arrow_udf(search, FOUND_DDL)

    names = [f.name for f in FOUND]
    found, earlier = None, F.lit(None).cast(f"struct<{FOUND_DDL.replace(' long', ':long').replace(' array', ':array')}>")
    for block in item_blocks(items, item_id, item_text, block_words):
        if found is not None:
            found, earlier = saved(found), F.struct(*names)
        found = add_fields(docs if found is None else found, passes(block)(F.col(text), earlier), names)
    return found if found is not None else add_fields(docs, passes([])(F.col(text), earlier), names)


def mark_contaminated(found: DataFrame, one_in: int = 20) -> DataFrame:
    """Adds ``contaminated``: at least one word in ``one_in`` lies inside a benchmark passage."""
    hit = F.col("n_hit")
    return found.withColumn("contaminated", (hit > 0) & (hit * one_in >= F.col("n_words")))
