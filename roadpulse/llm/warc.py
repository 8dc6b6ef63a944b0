"""WARC archives: a sequential reader, and the writer that makes archives of pages.

Archives hold one gzip member per record. The reader inflates them piece by
piece, frames records by their content length and checks payload digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

RECORD_ID = "urn:page:"
PIECE = 1 << 20
BLANK_LINE = b"\r\n\r\n"
ARCHIVE_BYTES = 64 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that names the response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{RECORD_ID}{'' if page_id is None else page_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", " ".join(url.split())))
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 5, mtime=0)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write a record for every page into archives of about ``archive_bytes`` in ``folder``; returns their number.

    ``folder`` must be shared by all workers. Of pages with equal html the one
    with the largest page_id is stored, the others refer to it. A file gets its
    name only when complete, and a repeated task writes the same names. Pages
    without page_id are stored too; an empty table gives an empty folder.
    """
    session = pages.sparkSession
    place = session._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(session._jsc.hadoopConfiguration()).mkdirs(place)
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    signed = html.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    stored = signed.groupBy("sha1").agg(F.max("page_id").alias("stored_id"))
    rows = signed.join(stored, "sha1").select("page_id", "url", "html", F.when(
        F.col("page_id").eqNullSafe(F.col("stored_id")), F.lit(None)).otherwise(F.col("stored_id")).cast("long").alias("refers_to"))

    def write(batches):
        place, path = pa.fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        number, out, size = 0, None, 0
        attempt = f"{path}/_{task.partitionId()}-{task.taskAttemptId()}"

        def close():
            out.close()
            place.move(attempt, f"{path}/{task.partitionId():06d}-{number:04d}.warc.gz")

        place.create_dir(path, recursive=True)
        for batch in batches:
            for page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or place.open_output_stream(attempt)
                payload = text.encode()
                size += out.write(record := record_bytes(page_id, url, payload, payload_digest(payload), refers_to)) or len(record)
                if size >= archive_bytes:
                    close()
                    number, out, size = number + 1, None, 0
        if out:
            close()
            number += 1
        yield pa.RecordBatch.from_arrays([pa.array([number])], names=["archives"])

    return rows.mapInArrow(write, "archives long").agg(F.sum("archives")).first()[0] or 0


def inflated(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The content of all gzip members of a file that arrives in pieces, about ``PIECE`` bytes at a time."""
    inflater, begun = zlib.decompressobj(31), False
    for piece in pieces:
        while piece:
            begun = True
            yield inflater.decompress(piece, PIECE)
            piece = inflater.unconsumed_tail
            if inflater.eof:
                piece, inflater, begun = inflater.unused_data, zlib.decompressobj(31), False
    if begun:
        raise ValueError("archive ends within a record")


def read_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and content block of each record, framed by Content-Length.

    At most one record and one inflated piece are held at a time.
    """
    held, fields, size = bytearray(), None, 0
    for piece in inflated(pieces):
        held += piece
        while True:
            if fields is None:
                if (end := held.find(BLANK_LINE)) < 0:
                    break
                first, *lines = held[:end].decode().split("\r\n")
                fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
                size = int(fields.get("content-length", -1))
                if not first.startswith("WARC/") or size < 0:
                    raise ValueError("broken record")
                del held[:end + len(BLANK_LINE)]
            if len(held) < size + len(BLANK_LINE):
                break
            if held[size:size + len(BLANK_LINE)] != BLANK_LINE:
                raise ValueError("record is longer than its content length")
            yield fields, bytes(held[:size])
            del held[:size + len(BLANK_LINE)]
            fields = None
    if held or fields:
        raise ValueError("archive ends within a record")


def _page_number(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, record_type, refers_to, payload and payload_digest of each record in the archives of ``folder``.

    A revisit has no payload of its own. A response whose payload doesn't match
    its digest, and a file that breaks off, raise an error. A folder without
    archives gives no rows.
    """
    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                body, rows = content.as_buffer(), []
                pieces = (body.slice(k, min(PIECE, body.size - k)).to_pybytes() for k in range(0, body.size, PIECE))
                for fields, block in read_records(pieces):
                    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                    if payload is not None and payload_digest(payload) != digest:
                        raise ValueError(f"payload of {fields.get('warc-record-id')} doesn't match its digest")
                    rows.append((_page_number(fields.get("warc-record-id")), fields.get("warc-target-uri"), kind,
                                 _page_number(fields.get("warc-refers-to")), payload, digest))
                    if len(rows) >= 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_digest"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string()]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content")
    return files.mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload binary, payload_digest string")
