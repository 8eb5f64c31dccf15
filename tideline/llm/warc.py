"""Writing web pages to WARC archives and reading them back.

Responses carry their payload in chunked transfer framing.  A record longer
than a segment continues in further records, which name the first one as their
origin and carry a segment number; the last one states the total length.  Pages
with equal payloads are stored once: the others are revisit records that refer
to it.  Reading groups the continuations of a record by their origin, puts them
in order, verifies the total length and undoes the chunking.

Archives are gzip files written by Spark's text writer and read through its
binary reader, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import workspace
from tideline.sources.tables import read_source

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
RECORDS_PER_FILE = 2_000  # with SEGMENT_BYTES, this bounds a file's size
REVISIT_BYTES = 100  # smaller payloads are stored each time
BATCH_BYTES = 8_000_000

_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORD_DDL = (
    "record_id string, type string, url string, refers_to string, digest string, "
    "origin string, segment int, total bigint, block binary"
)
_PAGE_DDL = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string, intact boolean"
)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(n, kinds[k]) for n, k in (x.split() for x in ddl.split(", "))])


def _batches(rows: Iterable[dict], ddl: str, weight: str) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    schema, held, size = _schema(ddl), [], 0
    for row in rows:
        held.append(row)
        size += len(row[weight] or b"") + 200
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = []
    for k in range(0, len(payload), size):
        part = payload[k : k + size]
        parts += [b"%x\r\n" % len(part), part, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if its framing is damaged."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9a-fA-F]+)\s*(;.*)?", body[at:end], re.S) if end >= 0 else None
        if not size:
            return None
        n = int(size[1], 16)
        if n == 0:
            return b"".join(parts)
        if body[end + 2 + n : end + 4 + n] != b"\r\n":
            return None
        parts.append(body[end + 2 : end + 2 + n])
        at = end + 4 + n


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def _page_records(page: dict, row: str) -> Iterator[bytes]:
    """The records of one page; ``row`` tells apart rows that share a key."""
    key = "" if page["key"] is None else page["key"]
    record_id = f"<urn:page:{key}:{row}>"
    url = quote(page["url"], safe=":/?#[]@!$&'()*+,;=%-._~") if page["url"] is not None else None
    payload = (page["payload"] or "").encode()
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url, "Content-Type": "application/http; msgtype=response"}
    common["WARC-Payload-Digest"] = f"sha256:{page['digest']}"
    if page["refers_to"] is not None:
        first = {"WARC-Type": "revisit", "WARC-Record-ID": record_id, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
        yield _record(first | common, _HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = _HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    first = {"WARC-Type": "response", "WARC-Record-ID": record_id} | common
    if len(block) <= SEGMENT_BYTES:
        yield _record(first, block)
        return
    for k, at in enumerate(range(0, len(block), SEGMENT_BYTES)):
        if k:
            first = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{key}:{row}:{k + 1}>", "WARC-Segment-Origin-ID": record_id}
            first["WARC-Segment-Total-Length"] = len(block) if at + SEGMENT_BYTES >= len(block) else None
        yield _record(first | {"WARC-Segment-Number": k + 1}, block[at : at + SEGMENT_BYTES])


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one response or revisit for each row of ``pages``.

    Of the rows with equal payloads of at least ``REVISIT_BYTES``, those with
    the smallest key are responses and the others refer to it.  A null payload
    is an empty one, a null url is left out, and a row with a null key is a
    response unless an equal payload has a key.
    """
    rows = pages.select(F.col(key).cast("bigint").alias("key"), F.col(url).alias("url"), F.col(payload).alias("payload"))
    rows = rows.withColumn("digest", F.sha2(F.coalesce("payload", F.lit("")), 256))
    repeated = (
        rows.filter(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    )
    refers = F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(repeated, "digest", "left").withColumn("refers_to", refers).drop("first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, n = TaskContext.get().partitionId(), 0

        def records() -> Iterator[dict]:
            nonlocal n
            for batch in batches:
                for at in range(batch.num_rows):
                    page = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                    n += 1
                    for record in _page_records(page, f"{partition}-{n}"):
                        yield {"record": record}

        yield from _batches(records(), "record binary", "record")

    (
        rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
        .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("compression", "gzip").text(path)
    )


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of an archive's bytes, gzip members or plain.

    What isn't a record, such as line ends too many or a header without a length,
    is passed over.  A record that was cut short has a shorter block than ``total``.
    """
    if data[:2] == b"\x1f\x8b":
        parts = []
        while data[:2] == b"\x1f\x8b":
            member = zlib.decompressobj(31)
            parts.append(member.decompress(data))
            data = member.unused_data
        data = b"".join(parts)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        end = len(data) if end < 0 else end
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        h = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        length = h.get("content-length", "")
        if not length.isdecimal():
            at += 5
            continue
        size = int(length)
        yield {
            "record_id": h.get("warc-record-id"), "type": h.get("warc-type"),
            "url": unquote(h["warc-target-uri"]) if "warc-target-uri" in h else None,
            "refers_to": h.get("warc-refers-to"), "digest": h.get("warc-payload-digest"),
            "origin": h.get("warc-segment-origin-id", h.get("warc-record-id")),
            "segment": int(h["warc-segment-number"]) if "warc-segment-number" in h else None,
            "total": int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None if "warc-segment-number" in h else size,
            "block": data[end + 4 : end + 4 + size],
        }
        at = end + 4 + size + 4


def _key(uri: str | None) -> int | None:
    found = re.match(r"<urn:page:(-?\d+)", uri or "")
    return int(found[1]) if found else None


def _page(record: dict, whole: bool = True) -> dict:
    """What a complete record says of its page."""
    head, _, body = record["block"].partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    page = {"page_id": _key(record["record_id"]), "url": record["url"], "record_type": record["type"], "refers_to": _key(record["refers_to"])}
    stated = (record["digest"] or "").removeprefix("sha256:")
    if record["type"] == "revisit":
        return page | {"payload": None, "payload_bytes": int(headers.get(b"content-length", 0)), "payload_digest": stated, "intact": whole}
    payload = dechunked(body) if headers.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    if not whole or payload is None:
        return page | {"payload": None, "payload_bytes": None, "payload_digest": None, "intact": False}
    digest = hashlib.sha256(payload).hexdigest()
    return page | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest, "intact": stated in ("", digest)}


def _reassembled(records: Iterable[dict]) -> Iterator[dict]:
    """Join segments that come sorted by origin and number into whole records."""
    held: list[dict] = []

    def joined() -> dict:
        block = b"".join(r["block"] for r in held)
        whole = [r["segment"] for r in held] == list(range(1, len(held) + 1)) and held[-1]["total"] == len(block)
        return _page(held[0] | {"block": block}, whole)

    for record in records:
        if held and held[0]["origin"] != record["origin"]:
            yield joined()
            held = []
        held.append(record)
    if held:
        yield joined()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives at ``path``.

    ``payload`` is null for revisits.  ``intact`` is false, and the payload
    null, where segments are missing, lengths differ or the framing is damaged;
    it is false as well where the payload doesn't match its stated digest.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for x in batch.column(0):
                yield from parse_records(x.as_py())

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Archives also hold requests, metadata and notes about themselves.
        pages = (_page(r, r["total"] == len(r["block"])) for r in records(batches) if r["segment"] is None and r["type"] in ("response", "revisit"))
        yield from _batches(pages, _PAGE_DDL, "payload")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((r for r in records(batches) if r["segment"] is not None), _RECORD_DDL, "block")

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _batches(_reassembled(rows), _PAGE_DDL, "payload")

    parts = files.mapInArrow(segments, _RECORD_DDL).repartition("origin").sortWithinPartitions("origin", "segment")
    return files.mapInArrow(complete, _PAGE_DDL).unionByName(parts.mapInArrow(reassemble, _PAGE_DDL))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and report what reading the archives back gives."""
    path = workspace.new_run_dir(spark, "warc") + "/archives"
    write_warc(read_source(spark, source_dir, "pages"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
