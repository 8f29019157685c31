"""WARC archives: written by Spark tasks, read back in byte ranges.

Archives are gzip files with one member per record, so a reader may start anywhere: a task
looks for gzip's first bytes in its range, takes a place as a record only if the data there
unpacks to a WARC header, and owns the records that start inside the range.  Files are read
and written through ``pyarrow.fs``, which opens local and cloud paths alike.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.deploy import ship_package
from alertlake.llm.tables import settled
from alertlake.sinks.folders import run_folder
from alertlake.sources.tables import read_table

#: Shorter payloads are stored again, as a reference would save nothing.
REVISIT_BYTES = 1000
#: Bytes of archive that one task reads.
RANGE_BYTES = 32 << 20
#: The most tasks that read archives; with more ranges than that, each reads several.
TASKS = 100_000
_MAGIC = b"\x1f\x8b\x08"
_BLOCK = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = ("id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
            "payload binary")


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One packed record.  A revisit holds the HTTP header of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode("utf-8", "replace")
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines + b"\r\n" + http + payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the archives' ``path`` and ``size``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` the one with the largest id is
    stored as a response and the others refer to it.  Null html is an empty payload.  A task
    that runs twice leaves a second file, which the returned table doesn't name.
    """
    spark = pages.sparkSession
    ship_package(spark)
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", body.alias("payload"))
    # Only ids and digests are compared across pages, and only those of repeated payloads travel on.
    marks = pages.where(F.length("payload") >= REVISIT_BYTES).select("page_id", F.sha1("payload").alias("digest"))
    kept = marks.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = marks.join(kept, "digest").where("page_id < refers_to").select("page_id", "refers_to", "digest").distinct()
    rows = (pages.withColumn("digest", F.when(F.length("payload") >= REVISIT_BYTES, F.sha1("payload")))
            .join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path, size = None, f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)  # records are packed one by one
                page, url, payload, refers_to = (x.as_py() for x in row)
                packed = record(page, url, payload, refers_to, stamp)
                out.write(packed)
                size += len(packed)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path.rpartition('/')[2]}"]), pa.array([size])], ["path", "size"])

    return settled(rows.mapInArrow(each, "path string, size long"), "warc")


def _header(data: bytes) -> tuple[dict[str, str], int]:
    """Fields of a header block by lower-case name, and where its body starts."""
    end = data.index(b"\r\n\r\n")
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, end + 4


def _number(urn: str | None) -> int | None:
    m = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(m[1]) if m else None


def _record_at(source, at: int) -> tuple[bytes, int] | None:
    """The record whose member starts at ``at``, unpacked, and where the member ends; None if none does."""
    unpack, out, read, step = zlib.decompressobj(wbits=31), bytearray(), 0, 1 << 12
    while not unpack.eof:
        source.seek(at + read)
        data = source.read(step)
        try:
            out += unpack.decompress(data)
        except zlib.error:
            return None
        if not data or not out.startswith(b"WARC/"[:len(out)]):
            return None
        read += len(data)
        step = min(2 * step, _BLOCK)
    return bytes(out), at + read - len(unpack.unused_data)


def records_in(source, start: int, end: int) -> Iterator[tuple]:
    """Records of an open archive that start in [start, end), in the columns of ``read_archives``.

    Damaged members and other data between records are passed over.
    """
    at = start
    while at < end:
        source.seek(at)
        data = source.read(min(_BLOCK, end - at) + len(_MAGIC) - 1)
        k = data.find(_MAGIC)
        if k < 0:
            if len(data) < len(_MAGIC):
                return
            at += len(data) - len(_MAGIC) + 1
            continue
        found = _record_at(source, at + k)
        if found is None:
            at += k + 1
            continue
        data, at = found
        head, body = _header(data)
        block = data[body:body + int(head["content-length"])]
        http, content = _header(block)
        revisit = head["warc-type"] == "revisit"
        payload = None if revisit else block[content:]
        yield (_number(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"], _number(head.get("warc-refers-to")),
               int(http["content-length"]) if revisit else len(payload),
               head["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(), payload)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """All records of ``archives`` (path, size): id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Length and digest of a response are taken from the payload read; a revisit has those of its
    header and a null payload.  Without ``payloads`` that column is null throughout.
    """
    ship_package(archives.sparkSession)
    ranges = archives.where("size > 0").select("path", "size", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    fields = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as source:
                    for r in records_in(source, start, start + range_bytes):
                        rows.append(r if payloads else (*r[:-1], None))
                        held += len(r[-1] or b"") if payloads else 100
                        if held > _BLOCK:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    # Ranges are tiny rows that stand for much data, so their tasks are numbered rather than left to their size.
    dealt = settled(ranges.select("path", "start"), "warc")
    return dealt.repartition(max(1, min(TASKS, dealt.count()))).mapInArrow(each, _RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages as WARC files, and report every record as read back from them."""
    archives = write_archives(read_table(spark, folder, "pages"), run_folder(spark, "warc-files"))
    return read_archives(archives, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
