import base64
import hashlib

from meterlens.llm import warc


def test_pages_come_back_and_copies_revisit_the_smallest_key(spark, tmp_path):
    pages = [(3, "http://a/ü x", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (4, "u", "x" * 5000), (4, "u", "x" * 5000), (None, "u", "<p>é</p>")]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "k long, u string, p string, size string")
    manifest = warc.write_archives(df, str(tmp_path), "k", "u", "p", shard_bytes=2000, file_bytes=100)
    assert manifest.count() > 1
    rows = warc.read_archives(spark, str(tmp_path), with_payload=True).collect()
    found = sorted((r.record_key or "", r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    assert found == [
        ("", "response", None, 9), ("1", "response", None, 9), ("2", "response", None, 0), ("3", "revisit", "1", 9),
        ("4", "response", None, 5000), ("4", "revisit", "4", 5000), ("5", "revisit", "2", 0),
    ]
    first = next(r for r in rows if r.record_key == "1")
    assert bytes(first.payload).decode() == "<p>é</p>"
    assert first.payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()


def test_equal_rows_give_equal_archives(spark, tmp_path):
    df = spark.range(300).selectExpr("id k", "'u' u", "repeat(cast(id as string), 50) p")
    for name, parts in (("one", 3), ("two", 7)):
        warc.write_archives(df.repartition(parts), str(tmp_path / name), "k", "u", "p", shard_bytes=5000)
    files = [{f.name: f.read_bytes() for f in (tmp_path / name / "archives").glob("*.gz")} for name in ("one", "two")]
    assert files[0] == files[1] and len(files[0]) > 1
