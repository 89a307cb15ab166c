"""Corpus-wide facts about words, looked up for the words of each text.

Rows are numbered in blocks. Each block asks only for its distinct words, dealt to shards by
their hash, so a frequent word costs one request for each block and not one for each use. The
answers return to the block's texts, which travel packed and whole. A task holds the words of one
block, or those that one shard was asked for, and a few megabytes of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.llm.text import slices

#: Rows of a block, as a power of two.
BLOCK_BITS = 13
REQUESTS = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("data", pa.binary())])
REQUESTS_DDL = "shard int, block long, data binary"
PARTS = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("data", pa.binary())])
PARTS_DDL = "block long, part int, data binary"


def pack(table: pa.Table) -> bytes:
    """Rows as one compressed Arrow stream, to send them between tasks in little space."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def block_number() -> Column:
    """The block of each row; the same whenever the same partition is read."""
    return F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)


def block_cuts(batch: pa.RecordBatch, text: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of a batch with few megabytes of text and rows of one block each."""
    start = 0
    for piece in slices(batch.column(text)):
        blocks = batch.column("block").slice(start, len(piece)).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for a, b in zip(cuts, cuts[1:]):
            yield int(blocks[a]), batch.slice(start + a, b - a)
        start += len(piece)


def ask(rows: DataFrame, text: str, collect: Callable[[list, pa.RecordBatch], None], deal: Callable[[list], Iterator[tuple[int, pa.Table]]]) -> DataFrame:
    """Each block's requests as rows of ``shard``, ``block`` and packed ``data``.

    ``collect`` adds what a slice of the block asks for to the block's list, and ``deal`` turns
    the list into one table for each shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, wanted = None, []
        for batch in batches:
            for number, part in block_cuts(batch, text):
                if number != current and wanted:
                    yield from requests(current, wanted)
                    wanted = []
                current = number
                collect(wanted, part)
        if wanted:
            yield from requests(current, wanted)

    def requests(number: int, wanted: list) -> Iterator[pa.RecordBatch]:
        for shard, table in deal(wanted):
            yield pa.RecordBatch.from_pylist([{"shard": shard, "block": number, "data": pack(table)}], REQUESTS)

    return rows.withColumn("block", block_number()).mapInArrow(run, REQUESTS_DDL)


def fill(docs: DataFrame, text: str, answers: DataFrame, use: Callable[[list[pa.Table]], Callable[[pa.Array], list[pa.Array]]], added: T.StructType) -> DataFrame:
    """``docs`` with the columns ``added``, made from each block's answers and its texts.

    ``use`` turns a block's answers into a function from texts to the new columns. A column of
    ``docs`` with the name of a new one gives way to it.
    """
    new = {f.name.lower() for f in added}
    kept = [c for c in docs.columns if c.lower() not in new]
    names = [f"c{i}" for i in range(len(kept))]
    own_text = names[[c.lower() for c in kept].index(text.lower())]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept)).toDF(*names)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            for number, piece in block_cuts(batch, own_text):
                part += 1
                table = pa.Table.from_batches([piece.drop_columns(["block"])])
                yield pa.RecordBatch.from_pylist([{"block": number, "part": part, "data": pack(table)}], PARTS)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tables, work = None, [], None
        for batch in batches:
            for number, part, data in zip(*(batch.column(c) for c in ("block", "part", "data"))):
                if number.as_py() != current:
                    current, tables, work = number.as_py(), [], None
                if part.as_py() == 0:
                    tables.append(unpack(data.as_py()))
                    continue
                if work is None:
                    work, tables = use(tables), []
                piece = unpack(data.as_py()).combine_chunks()
                for field, column in zip(added, work(piece.column(own_text).chunk(0))):
                    piece = piece.append_column(field.name, column)
                yield from piece.to_batches()

    bundles = rows.withColumn("block", block_number()).mapInArrow(bundle, PARTS_DDL)
    gathered = answers.unionByName(bundles).repartition("block").sortWithinPartitions("block", "part")
    made = T.StructType([*rows.schema.fields, *added.fields])
    return gathered.mapInArrow(join, made).toDF(*kept, *added.names)
