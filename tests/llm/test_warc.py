"""WARC round trips, ranges that cut records, damaged archives."""

import hashlib
import io
import random

from pyspark.sql import functions as F

from alertlake.llm import warc
from alertlake.sinks.folders import run_folder


def plain_records(pages):
    """{id: (bytes, digest, type, refers_to)}."""
    data = {i: (h or "").encode() for i, h in pages}
    last = {}
    for i, d in data.items():
        last[d] = max(i, last.get(d, i))
    refers = {i: last[d] if len(d) >= 1000 and last[d] != i else None for i, d in data.items()}
    return {i: (len(d), hashlib.sha1(d).hexdigest(), "response" if refers[i] is None else "revisit", refers[i])
            for i, d in data.items()}


def test_pages(spark, docs_folder, odd_folder):
    for folder in docs_folder, odd_folder:
        pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
        got = warc.archived_pages(spark, folder).collect()
        assert len(got) == len(pages)
        assert {r.page_id: tuple(r)[1:] for r in got} == plain_records(pages)


def test_repeated_and_odd_pages_in_small_ranges(spark):
    rng = random.Random(1)
    noise = "".join(map(chr, rng.choices(range(32, 3000), k=200_000)))
    html = [None, "", "a" * 999, "a" * 999, "b" * 1000, "b" * 1000, "é" * 500, "é" * 500, noise, noise, "\r\n\r\nWARC/1.1\r\n"]
    pages = [(i, f"http://x/\r\n {i}é" if i else None, h, 5) for i, h in enumerate(html)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, size int"),
                                   run_folder(spark, "warc-test"))
    for size in 500, 7777, 1 << 25:
        got = warc.read_archives(archives, range_bytes=size).collect()
        assert len(got) == len(pages)
        assert {r.id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == \
            plain_records([(i, h) for i, _, h, _ in pages])
        assert all(bytes(r.payload).decode() == (html[r.id] or "") for r in got if r.record_type == "response")


def test_ranges_are_read_by_many_tasks(spark):
    """Also with adaptive execution, which would merge tasks of few bytes."""
    pages = spark.range(400).selectExpr("id AS page_id", "'http://x/' || id AS url", "repeat(uuid(), 60) AS html")
    archives = warc.write_archives(pages.coalesce(1), run_folder(spark, "warc-test"))
    size = archives.agg({"size": "sum"}).first()[0]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    got = warc.read_archives(archives, range_bytes=size // 200 + 1).select("id", F.spark_partition_id().alias("task")).collect()
    assert len(got) == 400 and len({r.task for r in got}) > 100


def test_damage_costs_only_the_damaged_record():
    packed = [warc.record(i, "u", bytes([i]) * 2000, None, "2024-01-01T00:00:00Z") for i in range(4)]
    # Deliberately corrupted: stray gzip magic, a cut record, a cut end.
    data = b"\x1f\x8b\x08junk" + packed[0] + packed[1][:-30] + b"\x1f\x8b\x08\x00" + packed[2] + packed[3][:-1]
    found = [r[0] for r in warc.records_in(io.BytesIO(data), 0, len(data))]
    assert found == [0, 2]
    parts = [r[0] for k in range(0, len(data), 10) for r in warc.records_in(io.BytesIO(data), k, k + 10)]
    assert parts == [0, 2]


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(none, run_folder(spark, "warc-test"))).count() == 0
