"""Write web pages as WARC archives, and read archives back even when they are damaged.

Archives consist of gzip members, one per record. The reader checks each member
(its checksum, the record's version line, length and block digest). When a check
fails it searches on for the next byte position where a valid member or version
line starts, recovers the records from there, and reports the bytes in between
as a quarantined gap. Uncompressed archives are read the same way.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.tables import read_table
from trackflow.session import run_folder

VERSION = b"WARC/1.1"
MEMBER = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Made instead of the clock's, so that writing the same pages again gives the same bytes.
DEFAULT_DATE = "1970-01-01T00:00:00Z"

RECORD = "path string, start long, end long, kind string, record_id string, refers_to string, uri string, digest string, payload_length long, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record; a revisit of ``first`` keeps the HTTP headers but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first is not None else http + payload
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{first}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """The record as a gzip member that ends in a zero byte.

    A member ends in its length, whose last byte is zero below 16 MB. A longer
    record is followed by an empty member, which readers skip.
    """
    packed = lambda data: (c := zlib.compressobj(6, zlib.DEFLATED, 31)).compress(data) + c.flush()
    member = packed(record)
    return member if member.endswith(b"\0") else member + packed(b"")


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least_revisit: int = 0, date: str = DEFAULT_DATE
) -> None:
    """Write one record per page into gzipped WARC files below ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes the one with
    the smallest id is written as a response, the others as revisits of it.
    A null payload is empty, a null URL blank; pages with a null id are always
    responses. Rows that repeat an id and a payload are each a response or a
    revisit like the first of them.
    """
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("same", F.unhex(F.sha2("html", 256)))
    repeated = (
        rows.filter(F.octet_length("html") >= least_revisit)
        .groupBy("same")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("same", "first")
    )
    placed = rows.join(repeated, "same", "left").select("id", "url", "html", F.when(F.col("first") < F.col("id"), F.col("first")).alias("first"))

    def pack(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256).to_pydict()
                members = [
                    _member(_record(i, u, h.encode(), f, date))[:-1] for i, u, h, f in zip(part["id"], part["url"], part["html"], part["first"])
                ]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    # The text writer copies the bytes as they are; its separator is each member's last byte.
    members = placed.mapInArrow(pack, "value binary").select(F.col("value").cast("string").alias("value"))
    members.write.option("lineSep", "\0").text(path)


def _parse(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record that starts at ``at`` and the position after it, or None if a check fails."""
    if not re.match(rb"WARC/1\.[01]\r\n", data[at : at + 10]):
        return None
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return None
    headers = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        headers[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = headers.get("content-length", "")
    end = head + 4 + int(length) if length.isascii() and length.isdigit() else len(data) + 1
    block = data[head + 4 : end]
    if data[end : end + 4] != b"\r\n\r\n" or headers.get("warc-block-digest", "sha1:" + payload_digest(block)) != "sha1:" + payload_digest(block):
        return None
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    stated = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
    bare = lambda name: (headers.get(name) or "").removeprefix("<urn:page:").removesuffix(">") or None
    return {
        "kind": headers.get("warc-type"),
        "record_id": bare("warc-record-id"),
        "refers_to": bare("warc-refers-to"),
        "uri": headers.get("warc-target-uri"),
        "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_length": int(stated[1]) if stated else len(payload),
        "payload": payload,
    }, end + 4


def _unpack(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The contents of the gzip member at ``at`` and the position after it, or None if it is damaged."""
    reader = zlib.decompressobj(31)
    try:
        content = reader.decompress(memoryview(data)[at:])
    except zlib.error:
        return None
    return (content, len(data) - len(reader.unused_data)) if reader.eof else None


def _records(content: bytes) -> Iterator[dict]:
    """The records of a member's content, and a ``gap`` for each damaged stretch between them."""
    at, damaged = 0, False
    while 0 <= at < len(content):
        if record := _parse(content, at):
            yield record[0]
            at, damaged = record[1], False
        else:
            if not damaged:
                yield {"kind": "gap"}
            at, damaged = content.find(b"WARC/1.", at + 1), True


def salvage(data: bytes) -> Iterator[dict]:
    """All records that can be read from an archive's bytes, and a ``gap`` for each damaged stretch.

    start and end are positions in the archive. A record inside a gzip member has
    the member's position, and so has a gap between such records. Bytes in any
    other gap belong to no valid record.
    """
    at, gap = 0, None
    while at < len(data):
        found, after = [], at
        if data.startswith(MEMBER, at):
            if member := _unpack(data, at):
                found, after = list(_records(member[0])), member[1]
        elif record := _parse(data, at):
            found, after = [record[0]], record[1]
        if after > at:
            if gap is not None:
                yield {"kind": "gap", "start": gap, "end": at}
                gap = None
            for record in found:
                yield record | {"start": at, "end": after}
            at = after
        else:
            gap = at if gap is None else gap
            following = [p for p in (data.find(MEMBER, at + 1), data.find(b"WARC/1.", at + 1)) if p >= 0]
            at = min(following, default=len(data))
    if gap is not None:
        yield {"kind": "gap", "start": gap, "end": len(data)}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives below ``path``, one row each.

    ``kind`` is the record's WARC type, or ``gap`` for quarantined bytes from
    start to end. Each task holds one archive in memory. An empty folder gives no
    rows. Without ``payloads`` that column is null.
    """
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                name = batch.column("path")[k].as_py()
                rows: list[dict] = []
                held = 0
                schema = pa.schema([(c, t) for c, t in zip(columns, TYPES)])
                for record in salvage(batch.column("content")[k].as_py()):
                    record["path"] = name
                    if not payloads:
                        record.pop("payload", None)
                    rows.append(record)
                    held += len(record.get("payload") or b"")
                    if len(rows) >= 4096 or held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORD)


TYPES = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary())


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, read the archives back and report each record.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    path = f"{run_folder(spark, 'warc')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path, payloads=False).filter("kind <> 'gap'")
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )
