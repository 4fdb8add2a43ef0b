"""Writes pages as WARC 1.1 archives and reads archives back.

A record's text ends before the blank lines that close it; the text writer's
line separator supplies those, so Spark itself writes the archives to any
store it reaches. Payloads travel in chunked transfer framing. A long record
is cut into segments, which may lie anywhere: the reader groups them by the
record they continue, orders them by number and verifies the total length. Of
equal payloads only one is stored; the others are revisit records.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Payloads of at least this many bytes are stored once.
LEAST_SHARED = 1000
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("record_id string, record_type string, url string, payload_digest string, refers_to string, full_bytes long, "
           "origin_id string, segment int, total long, block binary")


def _cut(text: bytes, size: int) -> list[bytes]:
    """Pieces of at most `size` bytes that split no character."""
    out, at = [], 0
    while at < len(text):
        end = min(len(text), at + size)
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        out.append(text[at:end])
        at = end
    return out


def _chunked(payload: bytes, size: int) -> bytes:
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in _cut(payload, size)) + b"0\r\n\r\n"


def unchunk(body: bytes) -> bytes:
    """Payload of a body in chunked transfer framing."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A record without the blank lines that end it."""
    head = "".join(f"{k}: {re.sub(r'[\r\n]', '%0A', str(v))}\r\n" for k, v in [*fields, ("Content-Length", len(block))] if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def _records(row: dict, segment_bytes: int, date: str) -> Iterator[bytes]:
    payload, digest = row["payload"], f"sha1:{row['digest']}"
    name = lambda key, part="": f"<urn:page:{'' if key is None else key}:{row['digest']}{part}>"
    fields = [("WARC-Date", date), ("Content-Type", "application/http;msgtype=response"), ("WARC-Target-URI", row["url"]), ("WARC-Payload-Digest", digest)]
    if row["refers_to"] is not None:
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record([("WARC-Type", "revisit"), ("WARC-Record-ID", name(row["page_id"])), ("WARC-Refers-To", name(row["refers_to"])),
                       ("WARC-Profile", SAME_PAYLOAD), *fields], http)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + _chunked(payload, 16_384)
    parts = _cut(block, segment_bytes)
    head = [("WARC-Type", "response"), ("WARC-Record-ID", name(row["page_id"]))]
    if len(parts) == 1:
        yield _record([*head, *fields], block)
        return
    yield _record([*head, *fields, ("WARC-Segment-Number", 1)], parts[0])
    for k, part in enumerate(parts[1:], 2):
        total = len(block) if k == len(parts) else None
        yield _record([("WARC-Type", "continuation"), ("WARC-Record-ID", name(row["page_id"], f":{k}")), ("WARC-Segment-Origin-ID", name(row["page_id"])),
                       ("WARC-Date", date), ("WARC-Segment-Number", k), ("WARC-Segment-Total-Length", total)], part)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 65_536, pages_per_file: int = 2_000,
                   date: datetime | None = None) -> None:
    """Write a record per row of `pages` (page_id, url, html) to new archives in `path`.

    A null html is an empty payload. Of rows with equal payloads of at least
    LEAST_SHARED bytes, the largest page_id is stored and the others refer to
    it; rows that also share that page_id are each stored. `date` (UTC), by
    default now, is when the pages were taken.
    """
    taken = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = (rows.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1 and stored is not null").drop("n"))
    known = rows.join(stored, "digest", "left").withColumn("refers_to", F.expr("if(page_id <=> stored, null, stored)")).drop("stored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 200):
                rows = batch.slice(k, 200).to_pylist()
                found = [r for row in rows for r in _records(row | {"payload": row["payload"].encode()}, segment_bytes, taken)]
                yield pa.record_batch({"value": pa.array([r.decode() for r in found], pa.string())})

    (known.mapInArrow(run, "value string").write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", pages_per_file).text(path))


def parse_archive(content: bytes) -> Iterator[dict]:
    """Records of one archive, in order."""
    at = 0
    while at < len(content):
        head_end = content.index(END, at)
        fields = dict(line.split(": ", 1) for line in content[at:head_end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        block = content[head_end + 4:head_end + 4 + size]
        at = head_end + 4 + size + 4
        length = re.search(rb"\r\nContent-Length: (\d+)", block) if fields["WARC-Type"] == "revisit" else None
        yield {"record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"), "payload_digest": fields.get("WARC-Payload-Digest"),
               "refers_to": fields.get("WARC-Refers-To"), "full_bytes": int(length[1]) if length else None, "origin_id": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
               "segment": int(fields.get("WARC-Segment-Number", 0)), "total": int(fields.get("WARC-Segment-Total-Length", 0)), "block": block}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([(k, {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[t]) for k, t in (x.split() for x in _RECORD.split(", "))])
    for batch in batches:
        for content in batch["content"]:
            held = []
            for record in parse_archive(gzip.decompress(content.as_py())):
                held.append(record)
                if len(held) == 500:
                    yield pa.RecordBatch.from_pylist(held, kinds)
                    held = []
            yield pa.RecordBatch.from_pylist(held, kinds)


def _payload(block: bytes) -> bytes:
    head, body = block.split(END, 1)
    return unchunk(body) if b"\r\nTransfer-Encoding: chunked" in head else body


def _reassemble(table: pa.Table) -> pa.Table:
    """One record from its segments, each number taken once."""
    parts = {r["segment"]: r for r in table.to_pylist()}
    numbers = sorted(parts)
    block = b"".join(parts[k]["block"] for k in numbers)
    if numbers != list(range(1, len(numbers) + 1)) or parts[numbers[-1]]["total"] != len(block):
        raise ValueError(f"record {parts[numbers[0]]['origin_id']} lacks segments: {len(block)} bytes of {parts[numbers[-1]]['total']}")
    return pa.Table.from_pylist([parts[1] | {"block": block, "segment": 0}], table.schema)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            payload = [None if kind == "revisit" else _payload(block) for kind, block in zip(part["record_type"].to_pylist(), part["block"].to_pylist())]
            yield part.drop_columns(["block", "origin_id", "segment", "total"]).append_column("payload", pa.array(payload, pa.binary()))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored or revisited page: record_id, record_type, url, payload_digest, refers_to, full_bytes, payload.

    full_bytes is the length a revisit record states; its payload is null. A
    record with missing segments or a wrong total length fails the read.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, _RECORD)
    # equal rows were archived as records of equal names; each gets its own set of segments
    cut = records.filter("segment > 0").withColumn("same", F.row_number().over(Window.partitionBy("origin_id", "segment").orderBy("url")))
    whole = records.filter("segment = 0").unionByName(cut.groupBy("origin_id", "same").applyInArrow(lambda t: _reassemble(t.drop_columns(["same"])), _RECORD))
    return whole.mapInArrow(_decode, "record_id string, record_type string, url string, payload_digest string, refers_to string, full_bytes long, payload binary")


def page_of(record_id: str) -> F.Column:
    """The page_id in a record id that write_archives made."""
    return F.try_to_number(F.regexp_extract(record_id, r"^<urn:page:(-?\d*):", 1), F.lit("S9999999999999999999")).cast("long")
