"""Web archives in ZIP packages: written as WARC records, read back by ranges.

A package holds a member of gzip-compressed WARC records and an index of where
each record lies. Both are stored in the ZIP without further compression, so a
reader takes the central directory (with its ZIP64 parts) from the end of the
file, finds the members, and fetches single records without unpacking anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.session import scratch_folder, stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 256 << 20
CRAWL_DATE = "2000-01-01T00:00:00Z"
RECORD = "key string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"


class Member(NamedTuple):
    """A stored member of a ZIP file: where its bytes begin, and how many there are."""

    start: int
    size: int


def members(file) -> dict[str, Member]:
    """The stored members of an open ZIP file, from its central directory."""
    size = file.seek(0, 2) or file.tell()
    tail_at = max(0, size - (1 << 16) - 22)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20:end - 16] == b"PK\x06\x07" and end >= 20:
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        packed, header = _large(extra, plain, packed, header)
        at += 46 + name_size + extra_size + note_size
        if method == 0:
            file.seek(header)
            local = struct.unpack_from("<HH", file.read(30), 26)
            found[name] = Member(header + 30 + sum(local), packed)
    return found


def _large(extra: bytes, plain: int, packed: int, header: int) -> tuple[int, int]:
    """Size and header position, from the ZIP64 field where they don't fit 32 bits."""
    full, at = 0xFFFFFFFF, 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = list(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            if plain == full:
                values.pop(0)
            packed = values.pop(0) if packed == full else packed
            header = values.pop(0) if header == full else header
        at += 4 + size
    return packed, header


def warc_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, revisit: bool) -> bytes:
    """One record: a response, or a revisit, which leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{_field(key)}>",
              "WARC-Date": CRAWL_DATE, "WARC-Payload-Digest": f"sha1:{digest}"}
    if url is not None:
        fields["WARC-Target-URI"] = _field(url)
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{_field(refers_to)}>"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _field(value: str | None) -> str:
    """A header value on one line."""
    return (value or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _plain(value: str | None) -> str | None:
    return value and value.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def parsed_record(data: bytes) -> tuple:
    """(key, url, payload bytes, payload digest, type, key referred to) of one record.

    Raises ValueError if a response's payload doesn't have its digest.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    named = [_plain(fields[name][len("<urn:page:"):-1]) or None if name in fields else None
             for name in ("WARC-Record-ID", "WARC-Refers-To")]
    return named[0], _plain(fields.get("WARC-Target-URI")), size, digest, fields["WARC-Type"], named[1]


def write_packages(spark: SparkSession, pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write each row as a WARC record into ZIP packages in ``folder``; returns their paths.

    Of rows with equal payloads of at least ``min_bytes`` bytes, those with the
    largest key are responses and the others revisits of it; rows with null keys
    too, unless all keys are null. Smaller payloads are all responses. A null
    payload is empty. ``folder`` must be open to all executors. Tasks that run
    again write new packages; only the paths returned count.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    last = rows.groupBy("digest").agg(F.max("key").alias("last"))
    rows = rows.join(last, "digest")
    revisit = (F.octet_length("payload") >= min_bytes) & F.col("last").isNotNull() & ~F.col("key").eqNullSafe(F.col("last"))
    rows = rows.select(F.col("key").cast("string"), "url", "payload", F.col("last").cast("string"),
                       revisit.alias("revisit"))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = fs.FileSystem.from_uri(folder if "://" in folder or ":/" in folder else f"file://{folder}")
        store.create_dir(top)
        package = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if package is None:
                    package = _Package(store, f"{top}/{uuid.uuid4().hex}.zip")
                package.add(*row)
                if package.size > PACKAGE_BYTES:
                    yield package.closed()
                    package = None
        if package:
            yield package.closed()

    return stored(spark, rows.mapInPandas(written, "path string, records long"), "packages")


class _Package:
    """A ZIP file that is being written from front to back."""

    def __init__(self, store: fs.FileSystem, path: str) -> None:
        self.path, self.size, self.index = path, 0, []
        self.stream = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(ARCHIVE, "w", force_zip64=True)

    def add(self, key: str | None, url: str | None, payload: bytes, last: str | None, revisit: bool) -> None:
        record = gzip.compress(warc_record(key, url, payload, last, revisit), 6, mtime=0)
        self.index.append(json.dumps({"key": key, "offset": self.size, "length": len(record)}))
        self.member.write(record)
        self.size += len(record)

    def closed(self) -> pd.DataFrame:
        self.member.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.stream.close()
        return pd.DataFrame({"path": [self.path], "records": [len(self.index)]})


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """The records of ZIP packages, each fetched by its range; ``folder`` says in which store they lie.

    Returns the record's ``key``, ``url``, the size and digest of its full
    payload, ``record_type`` and the key that a revisit ``refers_to``.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder or ":/" in folder else f"file://{folder}")
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_file(path) as file:
                    found = members(file)
                    file.seek(found[INDEX].start)
                    index = [json.loads(line) for line in file.read(found[INDEX].size).splitlines()]
                    rows = []
                    for entry in index:
                        file.seek(found[ARCHIVE].start + entry["offset"])
                        rows.append(parsed_record(gzip.decompress(file.read(entry["length"]))))
                    yield pd.DataFrame(rows, columns=[field.split()[0] for field in RECORD.split(", ")])

    # One package to a task: their few paths say nothing about the work.
    return packages.select("path").repartition(max(1, packages.count()), "path").mapInPandas(records, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written to web archives and read back from them."""
    target = scratch_folder(spark, "archives")
    packages = write_packages(spark, spark.read.parquet(f"{folder}/pages.parquet"), target)
    key: Column = F.col("key").cast("long")
    return read_packages(packages, target).select(
        key.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
