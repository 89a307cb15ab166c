"""Files that Spark tasks write and read themselves in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.sources.storage import output_path, write_parquet

#: Sampled keys for each shard when the borders between shards are chosen.
KEYS_PER_SHARD = 64


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder`` and the folder's path in it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new folder for one run's files, which every executor can reach."""
    return output_path(spark, kind, uuid.uuid4().hex)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that nothing is computed twice."""
    return write_parquet(df, run_folder(df.sparkSession, "steps"))


@contextmanager
def committed(store: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """A file that gets its name only once it is complete.

    Each attempt writes under a name of its own, so a lost or repeated task leaves either no
    file or the same complete one.
    """
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    own = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(own, compression=None) as out:
        yield out
    store.move(own, path)


def shard_borders(df: DataFrame, key: str, size: str, shard_bytes: int) -> list:
    """Keys that cut ``df`` into ranges of about ``shard_bytes`` bytes, as ``size`` counts them.

    They follow from the rows alone, not from the cluster, so a repeated run cuts alike.
    """
    rows, total = df.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    shards = max(1, -(-int(total) // shard_bytes))
    if shards == 1:
        return []
    one_in = max(1, rows // (shards * KEYS_PER_SHARD))
    picked = df.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(one_in)) == 0))
    keys = sorted(r[0] for r in picked.select(key).collect())
    return [keys[len(keys) * i // shards] for i in range(1, shards)] if keys else []


def sorted_shards(df: DataFrame, key: str, borders: list, *order: str) -> DataFrame:
    """``df`` with each range of keys in one partition, sorted by ``key`` and then ``order``.

    The column ``shard`` numbers the ranges. Rows without a key come first.
    """
    edges = np.array(borders)

    def locate(keys: pa.Array) -> pa.Array:
        out = np.zeros(len(keys), np.int32)
        if len(edges):
            values = keys.drop_null().to_numpy(zero_copy_only=False)
            out[keys.is_valid().to_numpy(zero_copy_only=False)] = np.searchsorted(edges, values, "right")
        return pa.array(out)

    numbered = df.withColumn("shard", F.arrow_udf(locate, "int")(F.col(key)))
    return numbered.repartitionById(len(borders) + 1, F.col("shard")).sortWithinPartitions(key, *order)
