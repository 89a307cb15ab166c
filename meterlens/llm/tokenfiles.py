"""Token ids of a corpus in binary files from which single documents can be read.

A file is a row of independent zstandard frames, one for each document in ascending id order, then
a frame with the documents' ids, then a seek table with every frame's sizes and checksum. This is
the public seekable zstandard format, so a reader fetches and decompresses only the frames it
wants, and any zstandard tool can decompress the whole file.

Tasks encode and compress the texts where they are read; only the frames are dealt to the files,
by ranges of ids. A file gets its name when complete, and readers open only what the manifest
lists. Defined results: a null or empty text has the end id only; documents need an integer id,
and rows with the same id are kept side by side.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm.bpe import encode_words, find_all, load
from meterlens.llm.files import committed, open_store, shard_borders, sorted_shards
from meterlens.llm.text import byte_set, cut, distinct_spans, ragged, slices, span_hashes, text_bytes, word_spans
from meterlens.sources.storage import write_parquet

SHARD_BYTES = 64 << 20
#: Words whose ids a task remembers; then it starts anew.
CACHED_WORDS = 500_000
SEEK_FRAME, SEEK_FOOTER, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
ASCII_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A))
ASCII_SIGN = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
FRAMES = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("frame", pa.binary()), ("plain", pa.int64()), ("checksum", pa.int64())])
MANIFEST = pa.schema([("file", pa.string()), ("shard", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())])
TOKENS = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.binary())])


class CachedEncoder:
    """Encodes texts piece by piece with the tokenizer, each distinct piece once.

    A piece ends at white space, or where a sign follows an ASCII letter. Tokenizers that split
    texts there themselves, and drop white space, give the same ids for the pieces as for the text.
    """

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()
        probe = "It's one, two  'three'\n(x-1)!"
        whole = self.tokenizer.encode(probe, add_special_tokens=False).ids
        if whole != self.encode(pa.array([probe]))[0].tolist():
            raise ValueError("this tokenizer's ids depend on the white space between words")

    def forget(self) -> None:
        # Hashes in ascending order, with the number of each one's word.
        self.known, self.words = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is, or belongs, among the known ones, and whether it is there."""
        at = np.searchsorted(self.known, hashes)
        there = at < len(self.known)
        there[there] = self.known[at[there]] == hashes[there]
        return at, there

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin, with the end as last entry."""
        if len(self.known) >= CACHED_WORDS:
            self.forget()
        content, bounds = text_bytes(texts)
        starts, ends, _ = word_spans(NOT_SPACE[content], bounds)
        breaks = np.flatnonzero(ASCII_LETTER[content[:-1]] & ASCII_SIGN[content[1:]]) + 1
        breaks = breaks[~np.isin(breaks, bounds)]
        data = content.tobytes()
        for token in self.special:
            for i in find_all(data, token):
                breaks = breaks[(breaks <= i) | (breaks >= i + len(token))]
        starts, ends = np.sort(np.append(starts, breaks)), np.sort(np.append(ends, breaks))
        codes, first = distinct_spans(content, starts, ends)
        hashes = span_hashes(content, starts[first], ends[first])
        at, there = self.find(hashes)
        new = np.flatnonzero(~there)
        if len(new):
            found = encode_words(self.tokenizer, cut(content, starts[first[new]], ends[first[new]]))
            order = np.argsort(hashes[new])
            self.words = np.insert(self.words, at[new][order], (len(self.ends) - 1 + np.arange(len(new)))[order])
            self.known = np.insert(self.known, at[new][order], hashes[new][order])
            self.ids = np.concatenate([self.ids, *found])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(f) for f in found]))
            at, _ = self.find(hashes)
        word = self.words[at][codes]
        lengths = self.ends[word + 1] - self.ends[word]
        total = np.append(0, np.cumsum(lengths))
        return self.ids[ragged(self.ends[word], lengths)], total[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def encoder(path: str) -> CachedEncoder:
    return CachedEncoder(path)


def seek_table(entries: np.ndarray) -> bytes:
    """The closing frame, which decompressors skip."""
    size = entries.nbytes + 9
    return struct.pack("<II", SEEK_FRAME, size) + entries.tobytes() + struct.pack("<IBI", len(entries), CHECKSUMS, SEEK_FOOTER)


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode ``docs``, end each with ``end_id``, write the files under ``folder`` and return the manifest."""
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    borders = shard_borders(rows.select("id", F.octet_length("text").alias("size")), "id", "size", shard_bytes)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                ids, first = encoder(tokenizer).encode(part)
                plain = [np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes() for a, b in zip(first, first[1:])]
                frames = [packer.compress(p) for p in plain]
                columns = [batch.column("id").slice(done, len(part)), [len(f) for f in frames], frames, [len(p) for p in plain], [checksum(p) for p in plain]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FRAMES)], schema=FRAMES)
                done += len(part)
        # The worker lives on and writes the files next.
        encoder(tokenizer).forget()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        while batch is not None and not batch.num_rows:
            batch = next(batches, None)
        if batch is None:
            return
        store, root = open_store(folder)
        shard = batch.column("shard")[0].as_py()
        name = f"tokens-{shard:05d}.zst"
        entries, ids = [], []
        with committed(store, f"{root}/files/{name}") as out:
            while batch is not None:
                for frame in batch.column("frame"):
                    out.write(frame.as_py())
                sizes = [batch.column(c).to_numpy() for c in ("size", "plain", "checksum")]
                entries.append(np.rec.fromarrays(sizes, dtype=ENTRY))
                ids.append(batch.column("id").to_numpy())
                batch = next(batches, None)
            index = np.concatenate(ids).astype("<i8").tobytes()
            packed = zstandard.ZstdCompressor().compress(index)
            out.write(packed)
            entries.append(np.array([(len(packed), len(index), checksum(index))], ENTRY))
            table = np.concatenate(entries)
            out.write(seek_table(table))
        tokens = int(table["plain"][:-1].astype(np.int64).sum()) // 4
        yield pa.RecordBatch.from_pylist([{"file": name, "shard": shard, "documents": len(table) - 1, "tokens": tokens}], MANIFEST)

    frames = rows.mapInArrow(compress, "id long, size long, frame binary, plain long, checksum long")
    written = sorted_shards(frames, "id", borders, "checksum").mapInArrow(write, "file string, shard int, documents long, tokens long")
    return write_parquet(written, f"{folder}/manifest")


class TokenFile:
    """One file's documents, read and checked frame by frame."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEK_FOOTER:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - count * ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
        self.begin = np.append(0, np.cumsum(self.entries["packed"].astype(np.int64)))
        self.ids = np.frombuffer(self.frame(count - 1), "<i8")
        self.lengths = self.entries["plain"][:-1].astype(np.int64) // 4

    def frame(self, k: int) -> bytes:
        self.source.seek(int(self.begin[k]))
        data = zstandard.ZstdDecompressor().decompress(self.source.read(int(self.entries["packed"][k])), max_output_size=int(self.entries["plain"][k]))
        if checksum(data) != self.entries["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        return data


def read_tokens(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """The documents' tokens as little-endian 32-bit numbers, with the count of all tokens before them.

    With ``wanted``, only these documents' frames are read.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row for each file, not for each document.
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    chosen = None if wanted is None else np.array(wanted, np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{root}/files/{name}") as source:
                    own = TokenFile(source)
                    starts = start + np.append(0, np.cumsum(own.lengths))
                    places = np.arange(len(own.ids)) if chosen is None else np.flatnonzero(np.isin(own.ids, chosen))
                    for k in range(0, len(places), 500):
                        at = places[k : k + 500]
                        columns = [own.ids[at], starts[at], own.lengths[at], [own.frame(i) for i in at.tolist()]]
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, TOKENS)], schema=TOKENS)

    return files.repartition(max(1, manifest.count())).mapInArrow(read, "id long, start long, n_tokens long, tokens binary")
