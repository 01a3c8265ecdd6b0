"""Web archives in ZIP packages: written by Spark tasks, read back record by record.

A package holds two members, both stored as they are: ``archive/data.warc.gz``,
whose records are compressed one by one, and ``indexes/index.cdx`` with a line
for each record. A reader finds the members through the ZIP directory, looks
records up in the index and reads just their bytes; nothing is unpacked.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.llm.frames import join_small
from distresskit.session import materialize, run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
READ_BYTES = 4 << 20  # of neighbouring records that are read at once

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """A stored member of a package: where its bytes begin, and how many there are."""

    start: int
    size: int


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as web archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if an equal one is stored elsewhere."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    block = _HTTP % len(payload) + (payload if refers_to is None else b"")
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The page, type, reference and payload of a record; the payload's size and digest as the record states them."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")

    def page(field: str) -> int | None:
        value = fields.get(field, "").removeprefix("<urn:page:").rstrip(">")
        return int(value) if value else None

    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest,
    }


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0  # another attempt at this task writes another file
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                while batch is not None:
                    html = batch.column("html").cast(pa.binary())
                    for page, url, payload, refers_to in zip(*(c.to_pylist() for c in (batch.column("page_id"), batch.column("url"), html, batch.column("refers_to")))):
                        squeeze = zlib.compressobj(1, wbits=31)
                        record = squeeze.compress(warc_record(page, url, payload or b"", refers_to, date)) + squeeze.flush()
                        data.write(record)
                        index.append(f"{at} {len(record)}\n")
                        at += len(record)
                    batch = next(batches, None)
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [len(index)]})

    return write


def write_archives(pages: DataFrame) -> DataFrame:
    """Write every page to packages in the shared folder and list them: ``archive`` and ``records``.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; null html counts as
    empty. Of pages with equal html, that with the largest ``page_id`` is stored
    and the others refer to it. Rows that repeat this ``page_id``, and rows
    without one, are stored in full. An empty table gives no package.

    Each task writes a package for its rows. Only finished ones are listed, so
    what a lost task leaves behind is never read.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeated = materialize(rows.groupBy("digest").agg(F.max("page_id").alias("last_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "archives")
    marked = join_small(rows, repeated, "digest", "left").select("page_id", "url", "html", F.when(F.col("page_id") < F.col("last_id"), F.col("last_id")).alias("refers_to"))
    return materialize(marked.mapInArrow(_write(run_dir(spark, "archives")), "archive string, records long"), "archives")


def stored_members(file: BinaryIO, size: int) -> dict[str, Member]:
    """Find the stored members of a ZIP file from its central directory, also one in ZIP64 form."""
    tail_start = max(0, size - (1 << 16) - 22 - 20)
    file.seek(tail_start)
    tail = file.read(size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20 : end - 16] == b"PK\x06\x07":  # the locator of a ZIP64 directory
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        entries, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(entries):
        method, packed, full, name_size, extra_size, comment_size, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        wide = _zip64_values(extra)
        full = next(wide) if full == 0xFFFFFFFF else full
        packed = next(wide) if packed == 0xFFFFFFFF else packed
        header = next(wide) if header == 0xFFFFFFFF else header
        if method == zipfile.ZIP_STORED:
            file.seek(header + 26)
            members[name] = Member(header + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def _zip64_values(extra: bytes) -> Iterator[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size


def _read_records(file: BinaryIO, size: int) -> Iterator[list[dict]]:
    """Records of a package, a few megabytes at a time."""
    members = stored_members(file, size)
    data, index = members[DATA], members[INDEX]
    file.seek(index.start)
    ranges = [tuple(map(int, line.split())) for line in io.BytesIO(file.read(index.size))]
    first = 0
    while first < len(ranges):
        start, last = ranges[first][0], first
        while last < len(ranges) and (last == first or ranges[last][0] + ranges[last][1] <= start + READ_BYTES):
            last += 1
        file.seek(data.start + start)
        chunk = file.read(sum(ranges[last - 1]) - start)
        yield [parse_record(zlib.decompress(chunk[at - start : at - start + n], wbits=31)) for at, n in ranges[first:last]]
        first = last


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column("archive").to_pylist():
            store, path = fs.FileSystem.from_uri(archive)
            with store.open_input_file(path) as file:
                for records in _read_records(file, file.size()):
                    yield pa.RecordBatch.from_pylist(records, _RECORD)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read all records of the listed packages, a task for each package.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to`` (the page that has the payload of a revisit), ``payload`` (null
    for a revisit), and ``payload_bytes`` and ``payload_digest`` of the payload.
    A response whose payload doesn't fit its digest is an error.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    return archives.repartition(max(1, archives.count())).mapInArrow(_read, schema)
