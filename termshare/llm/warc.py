"""Web archives: one gzip member per record, written and read in order.

A page whose payload equals that of an earlier page becomes a revisit record,
which keeps the HTTP head but not the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termshare.llm.tables import file_system, stored

CHUNK = 1 << 16
GZIP = 31
PAGE = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(found) -> str:
    return base64.b32encode(found.digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, level: int = 6) -> bytes:
    """One compressed record; with ``refers_to``, a revisit without payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{f'{PAGE}{page_id}' if page_id is not None else uuid.uuid4().urn}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{_digest(hashlib.sha1(payload))}",
        f"WARC-Block-Digest: sha1:{_digest(hashlib.sha1(block))}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    pack = zlib.compressobj(level, zlib.DEFLATED, GZIP)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


class _Members:
    """The gzip members of a stream, each decompressed in small pieces."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.rest = stream, b""

    def open_next(self) -> bool:
        self.rest = self.rest or self.stream.read(CHUNK)
        self.unzip = zlib.decompressobj(GZIP)
        return bool(self.rest)

    def read(self) -> bytes:
        """Some more bytes of the member; none at its end."""
        while not self.unzip.eof:
            data = self.unzip.unconsumed_tail or self.rest or self.stream.read(CHUNK)
            if not data:
                raise ValueError("the archive ends inside a record")
            self.rest = b""
            out = self.unzip.decompress(data, CHUNK)
            if self.unzip.eof:
                self.rest = self.unzip.unused_data
            if out:
                return out
        return b""


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO, with_payload: bool = False) -> Iterator[dict]:
    """Each record's fields, with the length and digest of its payload.

    ``valid`` says whether the block and payload match their digests.  The
    payload itself is only kept if asked for.  A record whose block is cut
    short, or an archive that ends inside one, raises ``ValueError``.
    """
    members = _Members(stream)
    while members.open_next():
        held = b""
        while b"\r\n\r\n" not in held:
            more = members.read()
            if not more:
                raise ValueError("a record has no end of its header")
            held += more
        head, _, held = held.partition(b"\r\n\r\n")
        fields = _fields(head)
        left = int(fields["content-length"])
        block, payload, size, kept = hashlib.sha1(), hashlib.sha1(), 0, []
        http = None if fields.get("content-type", "").startswith("application/http") else b""
        start = b""
        while left:
            piece = held[:left] or members.read()[:left]
            held = b""
            if not piece:
                raise ValueError("a record's block is shorter than its Content-Length")
            left -= len(piece)
            block.update(piece)
            if http is None:
                start += piece
                if b"\r\n\r\n" not in start:
                    continue
                http, _, piece = start.partition(b"\r\n\r\n")
            payload.update(piece)
            size += len(piece)
            if with_payload:
                kept.append(piece)
        while members.read():
            pass
        digest = f"sha1:{_digest(payload)}"
        revisit = fields.get("warc-type") == "revisit"
        valid = fields.get("warc-block-digest") in (None, f"sha1:{_digest(block)}")
        if revisit:
            digest, size = fields.get("warc-payload-digest"), int(_fields(http or b"").get("content-length", 0))
        valid = valid and fields.get("warc-payload-digest") in (None, digest)
        yield {"fields": fields, "payload_bytes": size, "digest": digest, "valid": valid, "payload": b"".join(kept) if with_payload and not revisit else None}


def _writer(folder: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        name, out, records = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if batch.num_rows and out is None:
                files.create_dir(base, recursive=True)
                out = files.open_output_stream(f"{base}/{name}", compression=None)
            for page_id, url, html, refers_to in zip(*batch.columns):
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                out.write(record_bytes(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), level))
                records += 1
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([name]), pa.array([records])], names=["file", "records"])

    return run


def _page(value: str | None) -> int | None:
    value = (value or "").strip("<>")
    return int(value.removeprefix(PAGE)) if value.startswith(PAGE) else None


def _reader(folder: str):
    kinds = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
         ("refers_to", pa.int64()), ("url", pa.string()), ("valid", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                rows = []
                for record in read_records(stream):
                    fields = record["fields"]
                    rows.append(
                        {
                            "page_id": _page(fields.get("warc-record-id")),
                            "payload_bytes": record["payload_bytes"],
                            "payload_digest": (record["digest"] or "").removeprefix("sha1:"),
                            "record_type": fields.get("warc-type"),
                            "refers_to": _page(fields.get("warc-refers-to")),
                            "url": fields.get("warc-target-uri"),
                            "valid": record["valid"],
                        }
                    )
                    if len(rows) == 4096:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return run


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", min_bytes: int = 0, level: int = 6
) -> DataFrame:
    """Write a record for every row of ``pages`` into archives in ``folder``,
    a path or URI that every executor reaches; returns ``file`` and ``records``.

    Of pages with equal payloads of at least ``min_bytes``, those with the
    smallest id are responses and the others revisit it; a row with a null id
    is always a response.  A null html is an empty payload.  Other columns are
    ignored.  Files that the result doesn't name are leftovers of lost tasks.
    """
    html = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), html.alias("html")).withColumn("digest", F.sha1("html"))
    large = rows.where(F.octet_length("html") >= min_bytes)
    first = stored(large.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "first-pages")
    told = rows.join(first, "digest", "left").select("id", "url", "html", F.when(F.col("id") > F.col("first_id"), F.col("first_id")).alias("refers_to"))
    return stored(told.mapInArrow(_writer(folder, level), "file string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """A row for each record of the archives, whose digests were recomputed.

    A revisit has the length and digest of the payload that it leaves out.
    """
    files = archives.select("file").repartition(max(1, archives.count()))
    return files.mapInArrow(
        _reader(folder),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, valid boolean",
    )
