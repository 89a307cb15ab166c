"""SimHash fingerprints of documents, and the search for all within a Hamming radius.

A document's terms are its runs of three words, each weighted by how often it occurs. Every term
votes on 64 bits with its hash, and the majority of votes sets a bit. Two bits at a time are
counted in the halves of one sum, so Spark's own aggregation does the work.

Fingerprints within a radius differ in few bits, so they agree on all but a few of several blocks
of bits. One table for each choice of agreeing blocks, keyed by these blocks, finds all of them.

Everything is DataFrame operations. Defined results: texts without words share one fingerprint,
as does null; rows with the same id are one document.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: Two counters in one sum: bit k in the lower half and bit k + 32 in the upper.
LANES = 0x0000000100000001


def terms(text: Column) -> Column:
    """The hashes of all runs of three words; the last two words of a text begin shorter runs."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    single = F.transform(words, lambda w: F.xxhash64(w))
    size = F.size(single)
    pairs = F.zip_with(single, F.slice(single, F.lit(2), size), lambda a, b: F.xxhash64(a, b))
    return F.zip_with(pairs, F.slice(single, F.lit(3), size), lambda a, b: F.xxhash64(a, b))


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the 64-bit ``fingerprint`` of each document."""
    votes = docs.select(*keys, F.explode(terms(F.col(text))).alias("term"))
    halves = [F.sum(F.shiftrightunsigned("term", k).bitwiseAND(F.lit(LANES))).alias(f"s{k}") for k in range(BITS // 2)]
    counted = votes.groupBy(*keys).agg(F.count("*").alias("n"), *halves)
    bits = F.lit(0).cast("long")
    for k in range(BITS // 2):
        low, high = F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"s{k}", 32)
        for place, ones in ((k, low), (k + 32, high)):
            bits = bits.bitwiseOR(F.shiftleft((2 * ones > F.col("n")).cast("long"), place))
    return counted.select(*keys, bits.alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bits."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / BITS


def within_radius(wanted: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart, with their ``distance``.

    Both tables have a column ``fingerprint``; the first one's is ``wanted`` in the result.
    Documents with equal fingerprints count once, and join back by the fingerprint.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("the radius must be smaller than the number of blocks")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)

    def tables(df: DataFrame, name: str) -> DataFrame:
        bits = F.col(name)
        keys = F.array(*(F.struct(F.lit(i).alias("table"), bits.bitwiseAND(F.lit(m).cast("long")).alias("key")) for i, m in enumerate(masks)))
        return df.select(F.col("fingerprint").alias(name)).dropna().distinct().select(name, F.inline(keys))

    distance = F.bit_count(F.col("wanted").bitwiseXOR(F.col("found")))
    pairs = tables(wanted, "wanted").join(tables(prints, "found"), ["table", "key"])
    return pairs.select("wanted", "found", distance.alias("distance")).where((F.col("distance") <= radius) & (F.col("wanted") != F.col("found"))).distinct()


def near_counts(wanted: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """For each distinct ``fingerprint`` of ``wanted``, ``n_near``: the rows of ``prints`` within the radius.

    Rows with the same fingerprint are included. Documents are counted by fingerprint before the
    search, so a thousand equal ones cost as much as one.
    """
    sizes = prints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    near = within_radius(wanted, sizes, radius).select("wanted", F.col("found").alias("fingerprint"))
    own = wanted.select(F.col("fingerprint").alias("wanted"), "fingerprint").dropna().distinct()
    counted = near.unionByName(own).join(sizes, "fingerprint", "left").groupBy("wanted")
    return counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_near")).withColumnRenamed("wanted", "fingerprint")
