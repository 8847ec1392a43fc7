"""WARC archives of pages: written with revisit records and segments, read back by reassembly.

A page is an HTTP response with chunked transfer coding.  Blocks longer than
``segment`` bytes are split over a response record and continuation records,
which need not stand in the same file.  The reader groups them by the record they
continue, orders them by segment number, checks the total length and decodes the
chunks.  Pages whose payload another page already holds refer to it instead.
"""

from __future__ import annotations

import gzip
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT = 1 << 16
LEAST_REVISIT = 100  # shorter payloads are stored again
_CHUNK = 1 << 13
_FILE_RECORDS = 2048  # bounds a file to 128 MB, since each is parsed in one piece
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def chunked(payload: bytes) -> bytes:
    """Payload in HTTP chunked transfer coding."""
    parts = [payload[i:i + _CHUNK] for i in range(0, len(payload), _CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Inverse of ``chunked``; raises ValueError for broken framing."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size, at = int(body[at:line].split(b";")[0], 16), line + 2
        if not size:
            return b"".join(out)
        if body[at + size:at + size + 2] != b"\r\n" or at + size > len(body):
            raise ValueError("a chunk does not end where its size says")
        out.append(body[at:at + size])
        at += size + 2


def _record(kind: str, page: int, block: bytes, number: int = 0, **fields: object) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page}:{number}>", "WARC-Date": "2024-01-01T00:00:00Z", **fields, "Content-Length": len(block)}
    lines = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block


def _records(page: int, url: str | None, payload: bytes, refers_to: int | None, segment: int):
    """All records of one page, without the empty lines that end them."""
    uri = " ".join((url or "urn:page:none").split())
    digest = "sha256:" + hashlib.sha256(payload).hexdigest()
    if refers_to is not None:
        yield _record("revisit", page, _HTTP + b"\r\n", WARC_Target_URI=uri, WARC_Payload_Digest=digest, WARC_Refers_To=f"<urn:page:{refers_to}:0>",
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    several = len(parts) > 1
    yield _record("response", page, parts[0], WARC_Target_URI=uri, WARC_Payload_Digest=digest, WARC_Segment_Number=1 if several else None)
    for n, part in enumerate(parts[1:], 2):
        yield _record("continuation", page, part, n, WARC_Target_URI=uri, WARC_Segment_Origin_ID=f"<urn:page:{page}:0>", WARC_Segment_Number=n,
                      WARC_Segment_Total_Length=len(block) if n == len(parts) else None)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html", segment: int = SEGMENT) -> None:
    """Write every page to gzipped archives in a new folder.  Null texts have an empty payload; ids are unique longs.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes the page with the
    smallest id keeps the payload.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("payload"))
    keyed = rows.filter(F.octet_length("payload") >= LEAST_REVISIT).select("id", F.sha2("payload", 256).alias("digest"))
    first = keyed.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = keyed.join(first, "digest").filter("id != refers_to").select("id", "refers_to")

    def records(batches):
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                yield pa.record_batch({"record": pa.array(list(_records(*(v.as_py() for v in row), segment)), pa.binary())})

    (rows.join(revisits, "id", "left").select("id", "url", "payload", "refers_to").mapInArrow(records, "record binary")
     .select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", _FILE_RECORDS).text(folder))


def parse_records(content: bytes):
    """(headers with lower-case names, block) of each record of an uncompressed archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("no record begins where the last one ended")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(fields["content-length"])
        if content[end + 4 + size:end + 8 + size] != b"\r\n\r\n":
            raise ValueError("a record is shorter or longer than its header says")
        yield fields, content[end + 4:end + 4 + size]
        at = end + 8 + size


def _page(record_id: str) -> int:
    return int(record_id.strip("<>").split(":")[2])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page: page_id, record_type, refers_to, digest (as stored), payload (binary, null for revisits).

    A file may be compressed as a whole or record by record.  Fails if a segment is missing, a length disagrees or a payload does not match its digest.
    """
    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for f, block in parse_records(gzip.decompress(content.as_py())):
                    refers, total = f.get("warc-refers-to"), f.get("warc-segment-total-length")
                    rows.append((_page(f.get("warc-segment-origin-id", f["warc-record-id"])), f["warc-type"], refers and _page(refers),
                                 f.get("warc-payload-digest"), int(f.get("warc-segment-number", 0)), total and int(total), block))
                    if len(rows) == 256:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                        rows = []
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    def decode(batches):
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                payloads = []
                for kind, digest, total, blocks in zip(*(part.column(i).to_pylist() for i in (1, 3, 4, 5))):
                    numbers = [b["number"] for b in blocks]
                    block = b"".join(b["block"] for b in blocks)
                    if numbers != ([0] if len(blocks) == 1 else list(range(1, len(blocks) + 1))) or total not in (None, len(block)):
                        raise ValueError("a segment is missing or the total length disagrees")
                    payload = None if kind == "revisit" else dechunked(block[block.index(b"\r\n\r\n") + 4:])
                    if payload is not None and digest != "sha256:" + hashlib.sha256(payload).hexdigest():
                        raise ValueError("a payload does not match its digest")
                    payloads.append(payload)
                yield pa.record_batch([*part.columns[:4], pa.array(payloads, pa.binary())], names=["page_id", "record_type", "refers_to", "digest", "payload"])

    names = ["page_id", "type", "refers_to", "digest", "number", "total", "block"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    segments = files.mapInArrow(parse, "page_id long, type string, refers_to long, digest string, number int, total long, block binary")
    shape = ["page_id", "type", "refers_to", "digest", "total", F.array(F.struct("number", "block")).alias("blocks")]
    whole = segments.filter("number = 0").select(*shape)
    pieced = segments.filter("number > 0").groupBy("page_id").agg(
        F.max(F.when(F.col("type") != "continuation", F.col("type"))).alias("type"), F.max("refers_to").alias("refers_to"), F.max("digest").alias("digest"),
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "block"))).alias("blocks"))
    return whole.union(pieced).mapInArrow(decode, "page_id long, record_type string, refers_to long, digest string, payload binary")
