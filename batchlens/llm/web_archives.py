"""Web pages as WARC records inside ZIP packages, written by tasks and read back by ranges.

A package holds one WARC member, each record compressed on its own, and an
index of record offsets; both are stored, so a record is read without
unpacking the archive.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.blob_files import LINE_FEED, read_blobs, write_blobs
from batchlens.llm.workspace import Workspace
from batchlens.llm.zip_ranges import ZipRanges

ARCHIVE_BYTES = 8 << 20
"""A package is closed once its records take this many bytes."""

SMALLEST_SHARED = 100
"""Payloads under this many bytes are always written in full."""

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_UNSAFE = re.compile(r"[^\x21-\x7E]")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    revisit = refers_to is not None
    uri = _UNSAFE.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "replace")), url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, index, size = [], [], 0

    def close() -> pa.RecordBatch:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            package.writestr(RECORDS, b"".join(records))
            package.writestr(INDEX, "".join(json.dumps(i) + "\n" for i in index))
            # The writer of the file adds the comment itself.
            package.comment = LINE_FEED
        return pa.RecordBatch.from_arrays([pa.array([out.getvalue()[:-1]], pa.binary())], ["package"])

    for batch in batches:
        for row in zip(*batch.columns):
            page_id, url, payload, digest, length, refers_to = (v.as_py() for v in row)
            record = gzip.compress(_record(page_id, url, payload, digest, length, refers_to), 1, mtime=0)
            index.append({"page": page_id, "offset": size, "length": len(record)})
            records.append(record)
            size += len(record)
            if size >= ARCHIVE_BYTES:
                yield close()
                records, index, size = [], [], 0
    if records:
        yield close()


def write_web_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Writes one record per page; pages with an equal payload refer to the one with the smallest id.

    Null pages have an empty payload.  Payloads under 100 bytes are never
    shared.  Rows that repeat the smallest id of a payload are all written in
    full; rows without an id refer to the smallest id that there is.  An empty
    table writes no package.
    """
    payload = F.coalesce(F.encode(html_col, "utf-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    shared = rows.filter(F.col("size") >= SMALLEST_SHARED).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    named = rows.join(shared.filter("n > 1 and first is not null").select("digest", "first"), "digest", "left")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    packed = named.select("id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "digest", "size", refers_to)
    write_blobs(packed.mapInArrow(_packages, "package binary"), "package", path)


def parse_record(data: bytes) -> dict:
    """Headers and payload of one uncompressed record; a revisit's payload length stands in its HTTP header."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    fields["length"] = int(http.rsplit(b"Content-Length: ", 1)[1])
    return fields | {"payload": payload}


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for content in batch.column(0):
            package = ZipRanges.of_bytes(memoryview(content.as_buffer()))
            rows = []
            for line in package.read_member(INDEX).splitlines():
                entry = json.loads(line)
                record = parse_record(gzip.decompress(package.read_member(RECORDS, entry["offset"], entry["length"])))
                digest = record["WARC-Payload-Digest"].removeprefix("sha256:")
                response = record["WARC-Type"] == "response"
                if response and hashlib.sha256(record["payload"]).hexdigest() != digest:
                    raise ValueError(f"payload of {record['WARC-Record-ID']} differs from its digest")
                page, first = _page_id(record["WARC-Record-ID"]), _page_id(record.get("WARC-Refers-To"))
                rows.append((page, record["length"], digest, record["WARC-Type"], first))
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def describe_web_archives(spark, path: str) -> DataFrame:
    """Every record of the packages under ``path``, with its payload's length and digest, which are verified."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return read_blobs(spark, path).select("content").mapInArrow(_described, schema)


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Writes the ``pages`` table as web archive packages and describes their records."""
    path = Workspace(spark, "web-archives").path("packages")
    write_web_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return describe_web_archives(spark, path)
