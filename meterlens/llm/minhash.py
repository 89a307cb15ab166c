"""Near-duplicate documents by DartMinHash signatures over weighted word shingles.

The elements of a document are its runs of ``SHINGLE_WORDS`` words, weighted by how often they
occur. Darts are thrown at each element: their ranks arrive at random times that depend on the
element alone, each dart names one of the signature's coordinates, and a dart counts if it falls
inside the element's weight. The earliest dart of a coordinate is its value. Two documents agree
on a coordinate with the probability of their weighted Jaccard similarity, and a document costs
one step for each element plus a number of darts that depends on the signature's length only.

Documents that agree on a whole band of coordinates share a bucket. Pairs in a bucket whose
signatures agree nearly often enough are compared shingle by shingle, and linked if their true
similarity is the wanted one or more. Linked documents form classes. A bucket with many members
compares all with the most central one only. Members that are then still in different classes are
dealt again by longer bands, as many as a pair of the wanted similarity needs to share a bucket, and
those that share one form a family. Its texts outside its largest class are compared with all of it,
block against block: each text is the row of a matrix, and one product counts the shingles that
any two of them share. So no row is made for a pair that isn't alike.

Defined results: equal texts are one class from the start; a text without words, or null, is
alone in its class; a text with fewer words than a shingle is one element; rows with the same id
share a class; a row without id has no class.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.files import saved
from meterlens.llm.text import LOWER, WORD_BYTES, in_slices, mix, slices, span_hashes, text_bytes, word_spans

SHINGLE_WORDS = 5
COORDINATES = 250
#: Coordinates of a band in the first deal, and in the one that finds families.
BAND_ROWS = 5
FAMILY_BAND_ROWS = 10
#: The share of pairs of just the wanted similarity that may share no bucket in a deal.
MISSED = 0.0005
#: Members of a bucket up to which all its pairs are compared.
FEW = 8
#: Texts of a family, and bytes of text, in one block; a task compares two blocks at a time.
BLOCK_ROWS = 1000
BLOCK_BYTES = 8 << 20
#: Shingles whose counts are laid out at a time.
COLUMNS_AT_ONCE = 2048
#: Bands whose keys are made at a time.
BANDS_AT_ONCE = 64
#: Standard errors below the wanted similarity down to which an estimate is checked.
MARGIN = 5
#: A character that belongs to a word.
WORD = r"[0-9A-Za-z]|[^\x00-\x7F]"


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, hash and count of each distinct shingle."""
    content, bounds = text_bytes(texts)
    content = LOWER[content]
    starts, ends, first = word_spans(WORD_BYTES[content], bounds)
    hashes = span_hashes(content, starts, ends)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(hashes))
    joined = hashes.copy()
    for k in range(1, words):
        # Past the end of a short text nothing is added.
        more = np.append(hashes[k:], np.zeros(min(k, len(hashes)), np.uint64))
        joined = mix(joined) + np.where(left > k, more, np.uint64(0))
    whole = (left >= words) | ((np.repeat(counts, counts) < words) & (left == np.repeat(counts, counts)))
    doc, joined = doc[whole], joined[whole]
    codes, found = pd.factorize(mix(joined + mix(doc.astype(np.uint64))))
    at = np.empty(len(found), np.int64)
    at[codes] = np.arange(len(codes))
    return doc[at], joined[at], np.bincount(codes, minlength=len(found)).astype(float)


def unit(values: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to below 1."""
    return (values >> np.uint64(11)).astype(np.float64) / (1 << 53)


def throw(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, limit: np.ndarray, size: int, best: np.ndarray) -> None:
    """Throw each element's darts up to its document's ``limit`` of rank, and keep the earliest in ``best``.

    The weight axis is cut at 1, 2, 4, ...; each piece has darts of its own, as many as it is wide.
    """
    pieces = np.ones(len(weight), np.int64) + np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64)
    many = np.repeat(np.arange(len(weight)), pieces)
    piece = np.arange(len(many)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    low = np.where(piece == 0, 0.0, 2.0 ** (piece - 1))
    width = np.maximum(low, 1.0)
    seed = mix(element[many] + mix(piece.astype(np.uint64)))
    doc, weight, rank = doc[many], weight[many], np.zeros(len(many))
    while len(doc):
        seed = mix(seed + np.uint64(1))
        rank = rank - np.log1p(-unit(seed)) / width
        near = rank < limit[doc]
        doc, weight, rank, low, width, seed = (x[near] for x in (doc, weight, rank, low, width, seed))
        dart = mix(seed ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        inside = low + width * unit(mix(dart)) < weight
        slot = doc[inside] * size + (dart[inside] >> np.uint64(32)).astype(np.int64) % size
        early = rank[inside].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(best, slot, early | (dart[inside] & np.uint64(0xFFFFFFFF)))


def signatures(texts: pa.Array, size: int = COORDINATES, words: int = SHINGLE_WORDS) -> pa.Array:
    """Each text's signature as ``size`` 32-bit values; null for a text without words."""
    doc, element, weight = shingles(texts, words)
    total = np.bincount(doc, weight, minlength=len(texts))
    best = np.full(len(texts) * size, np.iinfo(np.uint64).max, np.uint64)
    limit = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    while len(doc):
        throw(doc, element, weight, limit, size, best)
        # Rarely a coordinate gets no dart; its document is thrown at again, for longer.
        bare = (best.reshape(-1, size) == np.iinfo(np.uint64).max).any(axis=1)
        again = bare[doc]
        doc, element, weight = doc[again], element[again], weight[again]
        limit = limit * 2
    rows = (best & np.uint64(0xFFFFFFFF)).astype("<u4").reshape(-1, size)
    return pa.array([row.tobytes() if w else None for row, w in zip(rows, total)], pa.binary())


def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of coordinates on which two signatures agree."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), "<u4").reshape(len(x), -1) for x in (left, right))
    return pa.array((a == b).mean(axis=1) if len(left) else np.zeros(0))


def similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    """The weighted Jaccard similarity of each pair of texts, from all their shingles."""
    found = [np.zeros(0)]
    start = 0
    for part in slices(left):
        size = len(part)
        doc, element, weight = shingles(pa.concat_arrays([part, right.slice(start, size)]), SHINGLE_WORDS)
        order = np.lexsort((element, doc % size))
        pair, element, weight = (doc % size)[order], element[order], weight[order]
        both = (pair[1:] == pair[:-1]) & (element[1:] == element[:-1])
        shared = np.bincount(pair[1:][both], np.minimum(weight[1:], weight[:-1])[both], minlength=size)
        found.append(shared / np.maximum(np.bincount(pair, weight, minlength=size) - shared, 1))
        start += size
    return pa.array(np.concatenate(found))


def bands_needed(width: int, similarity: float) -> int:
    """Bands of ``width`` coordinates of which a pair shares one, but for ``MISSED`` of the pairs.

    All bands are drawn from the same coordinates, so pairs that agree on few of them count as such.
    """
    agreed = np.arange(COORDINATES + 1)
    chance = np.array([comb(COORDINATES, int(k)) * similarity**k * (1 - similarity) ** (COORDINATES - k) for k in agreed.tolist()])
    apart = 1 - (agreed / COORDINATES) ** width
    low, high = 0, 1
    while chance @ apart**high > MISSED:
        low, high = high, high * 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if chance @ apart**middle > MISSED else (low, middle)
    return high


def dealt(signed: DataFrame, width: int, bands: int) -> DataFrame:
    """Each ``id`` with the ``key`` of its bucket in each of ``bands`` bands."""

    def keys(signatures: pa.Array, parts: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(signatures.to_pylist()), "<u4").reshape(len(signatures), -1).astype(np.uint64)
        parts, out = parts.to_numpy(zero_copy_only=False), [None] * len(signatures)
        for part in np.unique(parts):
            rows = np.flatnonzero(parts == part)
            first = int(part) * BANDS_AT_ONCE
            numbers = np.arange(first, min(first + BANDS_AT_ONCE, bands))
            # Bands follow each other through shuffled coordinates, so few of them overlap.
            draw = np.random.default_rng([width, int(part)])
            whole = COORDINATES // width
            turns = [draw.permutation(COORDINATES)[: whole * width] for _ in range(-(-BANDS_AT_ONCE // whole))]
            chosen = np.concatenate(turns).reshape(-1, width)[: len(numbers)]
            key = np.tile(mix(numbers.astype(np.uint64)), (len(rows), 1))
            for column in chosen.T:
                key = mix(key + values[rows][:, column])
            for row, made in zip(rows, key.view(np.int64)):
                out[row] = made
        return pa.array(out, pa.list_(pa.int64()))

    parts = F.explode(F.sequence(F.lit(0), F.lit((bands - 1) // BANDS_AT_ONCE))).alias("part")
    return signed.select("id", "signature", parts).select("id", F.explode(F.arrow_udf(keys, "array<long>")("signature", "part")).alias("key"))


def merged(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``left`` joined with ``right`` by sorted partitions.

    Tables of ids are written in a fraction of the memory they take, so Spark would take large ones
    for small, and gather them in the driver to broadcast them.
    """
    return left.join(right.hint("merge"), on, how)


def with_class(rows: DataFrame, found: DataFrame | None) -> DataFrame:
    """``rows`` with the column ``root``: the class of ``id`` so far."""
    if found is None:
        return rows.withColumn("root", F.col("id"))
    return merged(rows, found, "id", "left").withColumn("root", F.coalesce("class_id", "id")).drop("class_id")


def alike(pairs: DataFrame, signed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of ids whose texts have the wanted similarity."""

    def joined(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
        one, other = (table.select(F.col("id").alias(c), F.col(value).alias(f"{c}_{value}")) for c in ("a", "b"))
        return merged(merged(pairs, one, "a"), other, "b")

    least = similarity - MARGIN * (similarity * (1 - similarity) / COORDINATES) ** 0.5
    near = joined(pairs, signed, "signature").where(F.arrow_udf(agreement, "double")("a_signature", "b_signature") >= least)
    near = saved(near.select("a", "b").distinct())
    return joined(near, texts, "text").where(F.arrow_udf(similarities, "double")("a_text", "b_text") >= similarity).select("a", "b")


def shared_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles each two of the texts share, and how many each has, repeats included."""
    parts, start = [], 0
    for part in slices(texts):
        doc, element, weight = shingles(part, SHINGLE_WORDS)
        parts.append((doc + start, element, weight.astype(np.int64)))
        start += len(part)
    doc, element, weight = (np.concatenate(column) for column in zip(*parts))
    total = np.bincount(doc, weight, minlength=len(texts))
    # The second, third, ... occurrence in a text counts as a shingle of its own.
    nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    doc, element = np.repeat(doc, weight), np.repeat(element, weight)
    codes, found = pd.factorize(mix(element + mix(nth.astype(np.uint64))))
    common = np.bincount(codes, minlength=len(found)) > 1
    doc, codes = doc[common[codes]], (np.cumsum(common) - 1)[codes[common[codes]]]
    order = np.argsort(codes, kind="stable")
    doc, codes = doc[order], codes[order]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for low in range(0, int(common.sum()), COLUMNS_AT_ONCE):
        rows = slice(*np.searchsorted(codes, [low, low + COLUMNS_AT_ONCE]))
        counts = np.zeros((len(texts), COLUMNS_AT_ONCE), np.float32)
        counts[doc[rows], codes[rows] - low] = 1
        shared += counts @ counts.T
    return shared, total


def family_links(texts: pa.Array, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts that have the wanted similarity, as few as join all that are linked."""
    shared, total = shared_shingles(texts)
    left, ones, others = np.ones(len(texts), bool), [], []
    for first in range(len(texts)):
        waiting = [first] if left[first] else []
        left[first] = False
        while waiting:
            one = waiting.pop()
            new = np.flatnonzero((shared[one] / np.maximum(total[one] + total - shared[one], 1) >= similarity) & left)
            left[new] = False
            ones.append(np.full(len(new), one))
            others.append(new)
            waiting.extend(new.tolist())
    return np.concatenate(ones), np.concatenate(others)


def alike_in_families(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that join all texts of the wanted similarity in each ``family`` of ids.

    Members with the same ``root`` are linked already.
    """
    sizes = members.groupBy("family", "root").agg(F.count("*").alias("n")).groupBy("family")
    sizes = sizes.agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    rows = saved(merged(merged(texts, members, "id"), sizes, "family").select("family", "id", "text", (F.col("root") != F.col("main")).alias("outside")))

    def blocks(outside: bool) -> Column:
        own = F.col("outside") == outside
        size = F.greatest(F.count_if(own) / BLOCK_ROWS, F.sum(F.when(own, F.octet_length("text"))) / BLOCK_BYTES)
        return F.ceil(size).cast("int")

    # Blocks outside the largest class come first; each of them meets all blocks after it.
    counts = rows.groupBy("family").agg(blocks(True).alias("first"), blocks(False).alias("rest"))
    own = F.pmod(F.xxhash64("id", "text"), F.when(F.col("outside"), F.col("first")).otherwise(F.col("rest"))).cast("int")
    placed = merged(rows, counts, "family").withColumn("block", F.when(F.col("outside"), own).otherwise(own + F.col("first")))
    others = F.sequence(F.lit(0), F.when(F.col("outside"), F.col("first") + F.col("rest")).otherwise(F.col("first")) - 1)
    placed = placed.withColumn("other", F.explode(others)).where("other != block")
    placed = placed.select("family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "id", "text")

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].combine_chunks()
        one, other = family_links(table["text"].combine_chunks(), similarity)
        return pa.table({"a": ids.take(pa.array(one)), "b": ids.take(pa.array(other))})

    kind = texts.schema["id"].dataType.simpleString()
    return placed.groupBy("family", "one", "two").applyInArrow(compare, f"a {kind}, b {kind}")


def still_apart(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Each ``id`` in a bucket with members of several classes, and the bucket's ``first`` id."""
    mixed = with_class(shared, found).groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("id").alias("first"))
    return merged(shared, mixed.where("low != high").select("key", "first"), "key").select("id", "first").distinct()


def near_copies(signed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Each id that has a near-duplicate with its ``class_id``, as the module's docstring says."""
    keyed = dealt(signed, BAND_ROWS, bands_needed(BAND_ROWS, similarity))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(merged(keyed, sizes, "key"))

    small = shared.where(F.col("n") <= FEW)
    pairs = merged(small.select("key", F.col("id").alias("a")), small.select("key", F.col("id").alias("b")), "key").where("a < b")
    large = shared.where(F.col("n") > FEW)
    central = large.withColumn("central", F.sum("n").over(Window.partitionBy("id")))
    heads = saved(central.groupBy("key").agg(F.max_by("id", F.struct("central", -F.col("id"))).alias("head")))
    star = merged(large, heads, "key").where("head != id").select(F.least("head", "id").alias("a"), F.greatest("head", "id").alias("b"))
    links = saved(alike(pairs.select("a", "b").unionByName(star).distinct(), signed, texts, similarity))
    found = connected(links)

    again = saved(still_apart(large.select("id", "key"), found).select("id").distinct())
    if again.isEmpty():
        return found
    keyed = saved(dealt(merged(signed, again, "id", "left_semi"), FAMILY_BAND_ROWS, bands_needed(FAMILY_BAND_ROWS, similarity)))
    apart = saved(still_apart(keyed, found))
    families = connected(apart.select(F.col("id").alias("a"), F.col("first").alias("b")))
    members = with_class(apart.select("id").distinct(), families).withColumnRenamed("root", "family")
    more = alike_in_families(saved(with_class(members, found)), texts, similarity)
    return connected(links.unionByName(more))


def connected(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id of its connected component, as ``id`` and ``class_id``.

    Every round points the larger neighbours of each id at its smallest neighbour, then the
    smaller ones, until the links are stars; the rounds grow with the logarithm of the size.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).where("id != to").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("low"))
        turned = merged(both, least, "id").where("to > id").select(F.col("to").alias("id"), F.col("low").alias("to")).distinct()
        least = turned.groupBy("id").agg(F.min("to").alias("low"))
        turned = merged(turned, least, "id")
        edges = saved(
            turned.where("to != low").select(F.col("to").alias("id"), F.col("low").alias("to"))
            .unionByName(least.select("id", F.col("low").alias("to")))
            .distinct()
        )
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select("id", F.col("to").alias("class_id"))
        state = now


def classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row for each document: its id and ``class_id``, the smallest id of its near-duplicates."""
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id is not null")
    text_key = F.when(F.col("text").rlike(WORD), F.md5("text")).otherwise(F.concat(F.lit("alone "), F.col("id").cast("string")))
    keys = saved(texts.select("id", text_key.alias("text_key")))
    firsts = saved(keys.groupBy("text_key").agg(F.min("id").alias("id")))
    signed = texts.select("id", text_key.alias("text_key"), F.arrow_udf(in_slices(signatures), "binary")("text").alias("signature"))
    signed = merged(signed.where("signature is not null"), firsts, ["id", "text_key"], "left_semi")
    signed = saved(signed.dropDuplicates(["id", "text_key"]).select("id", "signature"))

    near = near_copies(signed, texts, similarity).select(F.col("id").alias("a"), F.col("class_id").alias("b"))
    same = merged(keys, firsts.withColumnRenamed("id", "b"), "text_key").select(F.col("id").alias("a"), "b")
    found = connected(near.unionByName(same))
    ids = docs.select(F.col(doc_id).alias("id"))
    return merged(ids, found, "id", "left").select(F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"))


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that have a near-duplicate with a smaller id."""
    later = classes(docs, doc_id, text, similarity).where(F.col("class_id") != F.col(doc_id)).select(doc_id).distinct()
    return merged(docs, later, doc_id, "left_anti").select(*docs.columns)
