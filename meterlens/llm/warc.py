"""Web pages as WARC archives: a deterministic sharded writer and its reader.

Records are sorted by key into shards. A shard's task writes gzip files, one member for each
record, and starts a new file once the compressed size passes a limit. Headers and digests are
made anew from the payload. A file gets its name only when complete, and readers open only the
files that the manifest lists, which Spark commits last.

A payload that occurs more than once is stored in the record with the smallest key; the others
are ``revisit`` records that refer to it. Defined results: a null payload counts as empty; a
record without key is always stored whole; of rows with equal key and payload, one is stored and
the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.files import committed, open_store, shard_borders, sorted_shards
from meterlens.sources.storage import write_parquet

SHARD_BYTES = 32 << 20
FILE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = pa.schema([("file", pa.string()), ("shard", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64())])
RECORDS = pa.schema(
    [
        ("record_key", pa.string()),
        ("target_uri", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.string()),
        ("payload", pa.binary()),
    ]
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(key: str | None, url: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {url}')}>"


def make_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, captured: str) -> bytes:
    """One WARC record; a revisit keeps the page's HTTP header and leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_uri(key, url)),
        ("WARC-Date", captured),
        ("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else "about:blank"),
        ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
        ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if key is not None:
        fields.append(("X-Record-Key", quote(key)))
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("X-Refers-To-Key", quote(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def write_archives(
    records: DataFrame,
    folder: str,
    key: str,
    url: str,
    payload: str,
    revisit_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
    captured: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``records`` as archives under ``folder`` and return the manifest.

    Only payloads of at least ``revisit_bytes`` bytes are replaced by revisits.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = records.select(
        F.col(key).alias("k"), F.col(url).alias("u"), content.alias("p"), F.unhex(F.sha1(content)).alias("d"),
        F.octet_length(content).alias("size"),
    )
    long_enough = rows.where(F.col("k").isNotNull() & (F.col("size") >= revisit_bytes)).select("k", "d")
    repeated = long_enough.groupBy("d").agg(F.min("k").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written out, so that the join below may split a payload that very many records share.
    repeated = write_parquet(repeated.select("d", "first"), f"{folder}/repeated_payloads")
    later = long_enough.join(repeated, "d").where("k != first").select("k", "d", "first")
    both = rows.withColumn("first", F.lit(None).cast(records.schema[key].dataType)).withColumn("page", F.lit(1)).unionByName(
        later.withColumn("size", F.lit(0)).withColumn("page", F.lit(0)), allowMissingColumns=True
    )
    shards = sorted_shards(both, "k", shard_borders(rows, "k", "size", shard_bytes), "d", "page", "u")
    texts = shards.select("shard", F.col("k").cast("string"), "u", "p", "d", F.col("first").cast("string"), "page")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        members = archive_members(batches, revisit_bytes, captured)
        item = next(members, None)
        number = 0
        while item is not None:
            shard, count, size = item[0], 0, 0
            name = f"shard-{shard:05d}-{number:04d}.warc.gz"
            with committed(store, f"{root}/archives/{name}") as out:
                while item is not None and size < file_bytes:
                    out.write(item[1])
                    count, size = count + 1, size + len(item[1])
                    item = next(members, None)
            number += 1
            yield pa.RecordBatch.from_pylist([{"file": name, "shard": shard, "records": count, "bytes": size}], MANIFEST)

    return write_parquet(texts.mapInArrow(write, "file string, shard int, records long, bytes long"), f"{folder}/manifest")


def archive_members(batches: Iterator[pa.RecordBatch], revisit_bytes: int, captured: str) -> Iterator[tuple[int, bytes]]:
    """Each page's shard and compressed record, from rows in which a page's reference comes before it."""
    reference, stored = (None, None, None), None
    for batch in batches:
        columns = [batch.column(c) for c in ("shard", "k", "u", "p", "d", "first", "page")]
        for i in range(batch.num_rows):
            shard, key, url, payload, digest, first, page = (c[i].as_py() for c in columns)
            if not page:
                reference = (key, digest, first)
                continue
            refers_to = reference[2] if key is not None and reference[:2] == (key, digest) else None
            if refers_to is None and key is not None and stored == (key, digest) and len(payload) >= revisit_bytes:
                refers_to = key
            stored = (key, digest)
            yield shard, gzip_member(make_record(key, url, payload, refers_to, captured))


def members(source: pa.NativeFile, step: int = 1 << 20) -> Iterator[bytes]:
    """The records of a gzip file, one for each member."""
    unpacker, record, rest = zlib.decompressobj(31), [], b""
    while data := rest or source.read(step):
        record.append(unpacker.decompress(data))
        rest = b""
        if unpacker.eof:
            yield b"".join(record)
            rest, record, unpacker = unpacker.unused_data, [], zlib.decompressobj(31)
    if record:
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes, with_payload: bool) -> dict:
    """A record's fields; fails if a digest doesn't fit what is stored."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if fields["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}" or whole and digest != sha1_base32(payload):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    key, refers_to = fields.get("X-Record-Key"), fields.get("X-Refers-To-Key")
    return {
        "record_key": None if key is None else unquote(key),
        "target_uri": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
        "refers_to": None if refers_to is None else unquote(refers_to),
        "payload": payload if with_payload and whole else None,
    }


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row for each record of the archives that the manifest under ``folder`` lists."""
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/archives/{name}", compression=None) as source:
                    for record in members(source):
                        rows.append(parse_record(record, with_payload))
                        size += len(record) if with_payload else 500
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    ddl = "record_key string, target_uri string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, ddl)
