"""Texts as byte arrays: splitting and hashing many words at once inside Spark tasks.

Texts reach Python as Arrow string arrays. The functions here work on their UTF-8 bytes
directly, so no string is made for a word unless an operator asks for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at a time; a longer text is handled alone, and whole.
SLICE_BYTES = 2 << 20
#: Bytes whose running hashes are held at a time.
HASH_BYTES = 1 << 16
#: From this length on, spans are hashed one by one: patterned ones could share a running hash.
LONG_SPAN = 512
BASE = 0x9E3779B97F4A7C15


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is True for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: ASCII letters and digits, and every character beyond ASCII.
WORD_BYTES = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: ASCII capitals to small letters, other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def slices(array: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string array with about ``limit`` bytes each, one text at least."""
    _, bounds = text_bytes(array)
    start = 0
    while start < len(array):
        end = int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        end = min(max(end, start + 1), len(array))
        yield array.slice(start, end - start)
        start = end


def text_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text begins, with the end as last entry.

    A null text has no bytes.
    """
    if array.null_count:
        array = pc.fill_null(array, "")
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    _, offsets, data = array.buffers()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[array.offset : array.offset + len(array) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(member: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of True bytes, and each text's first run, with the end as last entry.

    A run never continues from one text into the next.
    """
    before = np.zeros(len(member) + 1, bool)
    before[1:] = member
    before[bounds] = False
    starts = np.flatnonzero(member & ~before[:-1])
    after = np.zeros(len(member) + 1, bool)
    after[:-1] = member
    after[bounds] = False
    ends = np.flatnonzero(member & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(count, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def span_hashes(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes anywhere."""
    hashes = prefix_hashes(content, starts, ends, [ends])[0]
    for k in np.flatnonzero(ends - starts >= LONG_SPAN):
        hashes[k] = xxhash.xxh64_intdigest(content[starts[k] : ends[k]].tobytes())
    return hashes


def prefix_hashes(content: np.ndarray, starts: np.ndarray, ends: np.ndarray, stops: list[np.ndarray]) -> np.ndarray:
    """For each of ``stops``, the hashes of the spans cut off there; none lies beyond ``ends``."""
    out = np.empty((len(stops), len(starts)), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + HASH_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        power, inverse = _powers(HASH_BYTES + 1 if high - low <= HASH_BYTES else high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[content[low:high]] * power[: high - low], out=total[1:])
        at = starts[i:j] - low
        for row, stop in zip(out, stops):
            row[i:j] = (total[stop[i:j] - low] - total[at]) * inverse[at]
        i = j
    return mix(out)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each of many stretches, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def add_fields(df: DataFrame, made: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of the struct column ``made`` as columns of their own.

    A column of ``df`` that has one of these names gives way to the new one.
    """
    own = "made"
    while own.lower() in (c.lower() for c in df.columns):
        own += "_"
    taken = {n.lower() for n in names}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.withColumn(own, made).select(*kept, *(F.col(f"`{own}`.{n}").alias(n) for n in names))


def in_slices(work: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """``work`` over Arrow batches of texts, a bounded number of bytes at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [work(part) for part in slices(batch)] or [work(batch)]
            yield pa.concat_arrays(parts)

    return run


def fold(column: str, parts: int) -> Column:
    """A repeatable fold number from 0 to ``parts`` - 1 of each key; a null key is in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(0))


def distinct_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each span the number of its word, and for each word the first span that holds it."""
    codes, words = pd.factorize(span_hashes(content, starts, ends))
    first = np.empty(len(words), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, first


def cut(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The spans as byte strings."""
    data = content.tobytes()
    return [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by a hash of ``key``.

    Each row is judged by itself, so nothing is sorted or gathered.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(share * (1 << 40)))
