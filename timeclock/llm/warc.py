"""Writes pages as WARC 1.1 archives and reads them back.

Pages are range-sorted by id, so the same pages always give the same files.  Of
pages with equal payloads the one with the largest id is stored in full and the
others as ``revisit`` records that refer to it.  Every record is a gzip member of
its own; a file is closed once its compressed size passes a limit.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclock.llm.common import NO_ID, salted_join, text_blocks, write_and_read
from timeclock.sources.files import committed, open_file

FILE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "file string, n_records long, n_bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record_id(page_id: int) -> str:
    """A UUID of the free-form version 8 that carries the page id in its last 8 bytes."""
    bits = page_id & (1 << 64) - 1
    return uuid.UUID(int=8 << 76 | (bits >> 62) << 64 | 2 << 62 | bits & (1 << 62) - 1).urn


def page_of(urn: str) -> int:
    """The page id in a record id made by ``record_id``."""
    number = uuid.UUID(urn.strip("<> ")).int
    bits = (number >> 64 & 3) << 62 | number & (1 << 62) - 1
    return bits - (1 << 64) if bits >> 63 else bits


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def member(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member; control characters in values are percent-encoded."""
    clean = {k: re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", v) if k == "WARC-Target-URI" else v for k, v in fields.items() if v is not None}
    head = "".join(f"{k}: {v}\r\n" for k, v in clean.items())
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A ``response`` with the payload, or a ``revisit`` with the HTTP head only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "WARC-Refers-To": None if refers_to is None else f"<{record_id(refers_to)}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
    }
    return member(fields, block)


def read_records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, one gzip member at a time."""
    data = b""
    while data := data or file.read(1 << 20):
        unzip, parts = zlib.decompressobj(31), []
        while not unzip.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(unzip.decompress(data))
            data = unzip.unused_data if unzip.eof else file.read(1 << 20)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload a page of a larger id has too."""
    keyed = pages.select("page_id", "digest")
    shared = keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    found = salted_join(keyed, shared.filter("n > 1").drop("n"), "digest", F.col("page_id"))
    return found.filter("page_id < refers_to")


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive ``page_id, url, html`` under ``folder``; returns the manifest.

    A null html is an empty payload, a null url leaves its header out.  Repeated
    rows are all written.  An empty table makes no files.  Rows without a
    ``page_id`` come first and are read back without one.  Other columns are ignored.  ``date`` stands in all
    records, as it must not depend on when the job runs.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in ("page_id", "digest", "url", "html", "refers_to")), strict=True) for b in text_blocks(batches, "html"))

        def records() -> Iterator[bytes]:
            known = None
            for page_id, digest, url, html, refers_to in rows:
                if refers_to is not None:  # stands before the page it belongs to
                    known = page_id, digest, refers_to
                else:
                    yield page_record(page_id, url, html, known[2] if known and known[:2] == (page_id, digest) else None, date)

        part, left, n_files = TaskContext.get().partitionId(), records(), 0
        for first in left:
            name = f"pages-{part:06d}-{n_files:05d}.warc.gz"
            info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", "WARC-Date": date, "WARC-Filename": name, "Content-Type": "application/warc-fields"}
            size = n = 0
            with committed(folder, name) as out:
                for record in chain([member(info, b"format: WARC File Format 1.1\r\n"), first], left):
                    out.write(record)
                    size, n = size + len(record), n + 1
                    if size >= file_bytes and n > 1:
                        break
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n - 1], "n_bytes": [size]})
            n_files += 1

    ids = F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID))
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    plain = pages.select(ids.alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    keyed = plain.withColumn("digest", F.unhex(F.sha1("html")))
    both = keyed.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits(keyed), allowMissingColumns=True)
    ordered = both.repartitionByRange("page_id").sortWithinPartitions("page_id", "digest", F.desc("refers_to"), "url")
    return write_and_read(ordered.mapInArrow(write, MANIFEST), f"{folder}/manifest")


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per page record of the archives; digests and sizes come from the payloads.

    A revisit has no payload of its own: its size and digest are those its headers state.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            with open_file(folder, name) as file:
                rows, size = [], 0
                for fields, block in read_records(file):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    row = {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": None}
                    if fields["WARC-Type"] == "revisit":
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        row |= {"refers_to": page_of(fields["WARC-Refers-To"]), "payload_bytes": length, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": None}
                    else:
                        row |= {"payload_bytes": len(payload), "payload_digest": sha1(payload), "payload": payload}
                    rows.append(row)
                    size += len(payload)
                    if size > 4 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(x, pa.int64()) if kind == "long" else (x, pa.string()) if kind == "string" else (x, pa.binary()) for x, kind in map(str.split, RECORDS.split(", "))])
    records = manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, RECORDS)
    return records.withColumn("page_id", F.nullif("page_id", F.lit(NO_ID)))
