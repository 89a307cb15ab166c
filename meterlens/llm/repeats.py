"""Long passages that occur more than once in a corpus, found with suffix arrays.

A window is a run of ``LEAST`` bytes. Each window is dealt by its smallest gram, chosen by hash, so
equal windows meet wherever they stand, and neighbouring windows mostly share a gram and travel as
one stretch. Grams that occur once are dropped. Equal stretches count as one; where a gram has
different ones, a suffix array of them puts equal windows side by side. If a gram has more stretches
than a task should sort, they are dealt again by longer grams, in the end by whole windows.

Only small rows are dealt for all texts. Bytes are sent for one of each of the different stretches
that share a gram, and texts once more to be joined with what was found in them.

Defined results: null is an empty text; a text shorter than a window has no repeats; matches never
cross texts; equal texts repeat each other, also if the whole row is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.files import saved
from meterlens.llm.suffixes import runs, suffix_order
from meterlens.llm.text import BYTE_CODES, mix, slices, text_bytes

LEAST = 200
#: Windows of one stretch at most, in the first deal and in those that follow where it is needed. A
#: gram is as long as what all windows of a stretch share, so in the last deal it is the window.
WIDTHS = (128, 16, 1)
#: Window positions handled at a time, and the bits that number them.
AT_ONCE = 1 << 19
PLACE_MASK = np.uint64((1 << 20) - 1)
#: Different stretches of one gram that are sorted together; more are dealt again.
TOGETHER = 64
#: Bytes that are sorted at a time.
SORTED_BYTES = 1 << 20
STRETCHES = pa.schema([("at", pa.int32()), ("windows", pa.int32()), ("gram", pa.int64()), ("digest", pa.int64())])
FOUND = "gram long, digest long, start int, end int"
FOUND_ARROW = pa.schema([("gram", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def gram_hashes(content: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the grams and of the windows that start at each byte."""

    def grown(hashes: np.ndarray, size: int, wanted: int) -> np.ndarray:
        # Two runs that overlap, or just meet, make a longer one.
        while size < wanted:
            step = min(size, wanted - size)
            size += step
            hashes = mix(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:] + np.uint64(size))
        return hashes

    grams = grown(BYTE_CODES[content], 1, gram)
    return grams, grown(grams, gram, LEAST)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = np.minimum(values[:-step], values[step:]), size + step
    return values


def stretches(content: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, start, count of windows, gram and digest of each stretch of many texts.

    The digest tells stretches of one gram apart.
    """
    for low in range(0, len(content) - LEAST + 1, AT_ONCE):
        part = content[low : low + AT_ONCE + LEAST - 1]
        grams, windows = gram_hashes(part, LEAST - width + 1)
        # The lower bits hold the place, so the first of equal grams counts. Then no stretch holds
        # the same window twice, not even where a text repeats itself.
        ranked = (grams & ~PLACE_MASK) | np.arange(len(grams), dtype=np.uint64)
        chosen = (smallest(ranked, width) & PLACE_MASK).astype(np.int64)
        place = np.arange(low, low + len(chosen))
        text = np.searchsorted(bounds, place, "right") - 1
        whole = place + LEAST <= bounds[text + 1]
        place, text, chosen = place[whole], text[whole], chosen[whole]
        if not len(place):
            continue
        first = runs(chosen * (len(bounds) + 1) + text)
        count, first = np.diff(first), first[:-1]
        start = place[first]
        digest = mix(windows[start - low] + mix(windows[start - low + count - 1] + count.astype(np.uint64)))
        yield text[first], start - bounds[text[first]], count, grams[chosen[first]].view(np.int64), digest.view(np.int64)


def list_stretches(texts: DataFrame, width: int) -> DataFrame:
    """The stretches of each text, with its ``id`` and number of ``copies``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                own = batch.select(["id", "copies"]).slice(done, len(part))
                done += len(part)
                for text, *columns in stretches(*text_bytes(part), width):
                    columns = [pa.array(c, f.type) for c, f in zip(columns, STRETCHES)]
                    yield pa.RecordBatch.from_arrays([*own.take(pa.array(text)).columns, *columns], ["id", "copies", *STRETCHES.names])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "copies", "text").mapInArrow(run, f"id {kind}, copies long, at int, windows int, gram long, digest long")


def equal_windows(content: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the windows at two lists of places are equal, byte by byte."""
    words = np.lib.stride_tricks.as_strided(content.view(np.uint8), (len(content) - 7, 8), (1, 1))
    equal = np.ones(len(one), bool)
    for step in [*range(0, LEAST - 8, 8), LEAST - 8]:
        left = np.flatnonzero(equal)
        equal[left] = (words[one[left] + step].view(np.uint64) == words[other[left] + step].view(np.uint64))[:, 0]
    return equal


def shared_windows(pieces: pa.Array, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the piece, start and end of each run of windows that other pieces of the same gram hold too.

    The pieces of a gram stand side by side. Also finds windows that one piece holds twice.
    """
    content, bounds = text_bytes(pieces)
    piece = np.repeat(np.arange(len(pieces)), np.diff(bounds))
    edges = runs(grams)
    # Each piece ends with 1, and the last one of a gram with 0 as well.
    last = np.zeros(len(pieces), np.int64)
    last[edges[1:] - 1] = 1
    moved = np.arange(len(pieces)) + np.cumsum(last) - last
    symbols = np.ones(len(content) + len(pieces) + len(edges) - 1, np.int64)
    place = np.arange(len(content)) + moved[piece]
    symbols[place] = content.astype(np.int64) + 2
    ends = bounds[edges[1:]] + moved[edges[1:] - 1] + 2
    symbols[ends - 1] = 0
    back = np.full(len(symbols), -1)
    back[place] = np.where(np.arange(len(content)) + LEAST <= bounds[piece + 1], np.arange(len(content)), -1)
    ordered = back[suffix_order(symbols, np.append(0, ends))]
    ordered = ordered[ordered >= 0]
    same = equal_windows(content, ordered[:-1], ordered[1:]) & (grams[piece[ordered[:-1]]] == grams[piece[ordered[1:]]])
    twice = np.zeros(len(content) + 1, bool)
    twice[ordered[:-1][same]] = True
    twice[ordered[1:][same]] = True
    start = np.flatnonzero(twice)
    begins = start[np.append(True, (np.diff(start) > 1) | np.diff(piece[start]).astype(bool))] if len(start) else start
    stops = start[np.append((np.diff(start) > 1) | np.diff(piece[start]).astype(bool), True)] if len(start) else start
    own = piece[begins]
    return own, begins - bounds[own], stops - bounds[own] + LEAST


def sort_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared windows of ``gram``, ``digest`` and ``text``, with the rows of a gram side by side."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        number, start, end = shared_windows(rows["text"].chunk(0), rows["gram"].to_numpy())
        own = rows.select(["gram", "digest"]).take(pa.array(number)).to_batches()
        columns = own[0].columns if own else [pa.array([], pa.int64())] * 2
        return pa.RecordBatch.from_arrays([*columns, pa.array(start, pa.int32()), pa.array(end, pa.int32())], schema=FOUND_ARROW)

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        done = 0
        for part in slices(batch.column("text"), SORTED_BYTES):
            waiting.append(batch.slice(done, len(part)))
            done += len(part)
            rows = pa.Table.from_batches(waiting)
            last = int(runs(rows["gram"].to_numpy())[-2])
            if last and rows["text"].nbytes >= SORTED_BYTES:
                yield settle(rows.slice(0, last))
                waiting = rows.slice(last).to_batches()
    if waiting:
        yield settle(pa.Table.from_batches(waiting))


def repeated_parts(texts: DataFrame, deal: int = 0) -> DataFrame:
    """Each ``id`` with the ``start`` and ``end`` of parts that are covered by windows which occur elsewhere too.

    No stretch has more than one part.
    ``texts`` has an ``id``, a ``text`` and its number of ``copies``; rows with equal ids have equal texts.
    """
    listed = saved(list_stretches(texts, WIDTHS[deal]))
    grams = listed.groupBy("gram").agg(F.sum("copies").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed"))
    listed = saved(listed.join(grams.where("n > 1").drop("n"), "gram"))
    whole = listed.where("not mixed").select("id", F.col("at").alias("start"), (F.col("at") + F.col("windows") + LEAST - 1).alias("end"))

    # One of each different stretch, and where to fetch its bytes.
    one = F.min(F.struct("id", "at", "windows")).alias("one")
    different = saved(listed.where("mixed").groupBy("gram", "digest").agg(F.sum("copies").alias("copies"), one))
    if different.isEmpty():
        return whole
    sizes = different.groupBy("gram").agg(F.count("*").alias("size"))
    place = F.struct("gram", "digest", "copies", "size", "one.at", "one.windows")
    wanted = different.join(sizes, "gram").groupBy("one.id").agg(F.collect_list(place).alias("places"))
    fetched = F.transform(
        "places",
        lambda p: F.struct(p.gram, p.digest, p.copies, p.size, F.substring(F.col("text").cast("binary"), p.at + 1, p.windows + LEAST - 1)),
    )
    pieces = texts.drop("copies").join(wanted, "id").select(F.inline(fetched)).toDF("gram", "digest", "copies", "size", "text")
    pieces = saved(pieces.dropDuplicates(["gram", "digest"]))

    few = pieces.where(F.col("size") <= TOGETHER).repartition("gram").sortWithinPartitions("size", "gram")
    parts = few.select("gram", "digest", "text").mapInArrow(sort_stretches, FOUND)
    copied = different.where("copies > 1")
    parts = parts.unionByName(copied.select("gram", "digest", F.lit(0).alias("start"), (F.col("one.windows") + LEAST - 1).alias("end")))
    many = pieces.where(F.col("size") > TOGETHER)
    if not many.isEmpty():
        again = repeated_parts(many.select(F.struct("gram", "digest").alias("id"), "text", "copies"), deal + 1)
        parts = parts.unionByName(again.select("id.gram", "id.digest", "start", "end"))
    # A stretch has fewer windows than a window has bytes, so any two of them overlap and cover one part.
    parts = parts.groupBy("gram", "digest").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    shared = listed.where("mixed").join(parts, ["gram", "digest"])
    return whole.unionByName(shared.select("id", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end")))


def without_repeats(texts: pa.Array, parts: pa.Array) -> pa.Array:
    """The bytes of each text outside its ``parts``, and the merged parts' ``removed`` bytes and number of ``spans``."""
    kept, removed, spans = [], [], []
    for part, own in zip(texts, parts):
        content = np.frombuffer((part.as_py() or "").encode(), np.uint8)
        if not own.is_valid:
            kept.append(content.tobytes()), removed.append(0), spans.append(0)
            continue
        steps = np.zeros(len(content) + 1, np.int32)
        np.add.at(steps, own.values.field("start").to_numpy(), 1)
        np.subtract.at(steps, own.values.field("end").to_numpy(), 1)
        covered = np.cumsum(steps)[:-1] > 0
        kept.append(content[~covered].tobytes())
        removed.append(int(covered.sum()))
        spans.append(int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum()))
    columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["kept", "removed", "spans"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of each text without those that a repeated window covers.

    Also adds how many bytes are ``removed``, in how many ``spans``. Columns of ``docs`` with these
    names give way.
    """
    name = F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("-")), F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(name)).alias("id"), F.col(text).alias("text"))
    parts = repeated_parts(rows.where(F.octet_length("text") >= LEAST).select("id", "text", F.lit(1).cast("long").alias("copies")))
    parts = parts.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("parts"))
    made = F.arrow_udf(without_repeats, "kept binary, removed long, spans long")("text", "parts")
    found = rows.join(parts, "id", "left").select("row", made.alias("made"))
    old = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("kept", "removed", "spans")]
    return found.select(*old, "made.*")
