"""WARC archives: write records, normalise whole-file gzip streams, read single records.

Many archives are one gzip stream from end to end, so that reading a record means
inflating everything before it. The normaliser inflates such a file once, writes every
record as a gzip member of its own, and keeps an index of where each begins. Each task
works through its files as streams; what it wrote counts only once the task has ended
and named it, so a repeated task leaves no half file in the result.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage
from larder.session import work_dir

#: Payloads of fewer bytes are stored each time.
LEAST_SHARED = 100
_PIECE = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _line(name: str, value: object) -> bytes:
    """A header line; line breaks in a value become spaces. No line for a missing value."""
    return b"" if value is None else f"{name}: {' '.join(str(value).splitlines())}\r\n".encode("utf-8", "replace")


def record_bytes(row: dict, date: str) -> bytes:
    """A response with its payload, or a revisit that names the record holding it."""
    payload, revisit = row["payload"] or b"", row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + _line("Content-Length", len(payload)) + b"\r\n"
    block = http if revisit else http + payload
    head = (b"WARC/1.1\r\n" + _line("WARC-Type", "revisit" if revisit else "response") + _line("WARC-Record-ID", f"<{row['record_id']}>")
            + _line("WARC-Date", date) + _line("WARC-Target-URI", row["uri"]) + _line("WARC-Payload-Digest", f"sha256:{row['digest']}"))
    if revisit:
        head += _line("WARC-Refers-To", f"<{row['refers_to']}>") + _line("WARC-Profile", _REVISIT)
    return head + b"Content-Type: application/http; msgtype=response\r\n" + _line("Content-Length", len(block)) + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write one gzip stream of records per partition under ``folder``; returns their paths.

    ``records`` has record_id (unique), uri and payload (bytes). Of records with equal
    payloads of LEAST_SHARED bytes or more, the first by ``order`` is a response, and the
    others revisit it.
    """
    digested = records.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("digest", F.sha2("payload", 256))
    first = stage(digested.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
                          .agg(F.min(F.struct(F.col("order").isNull(), "order", "record_id"))["record_id"].alias("first"),
                               F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "first"), "shared-payloads")
    linked = (digested.join(first, "digest", "left")
                      .select("record_id", "uri", "digest", "payload", F.when(F.col("first") != F.col("record_id"), F.col("first")).alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _opened(folder)
        system.create_dir(base, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0) as out:
            for batch in batches:
                for i in range(len(batch)):
                    out.write(record_bytes({c: batch.column(c)[i].as_py() for c in batch.schema.names}, date))
                    count += 1
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], names=["path", "records"])
    return stage(linked.mapInArrow(run, "path string, records long").where("records > 0"), "archives")


def _headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The header block as it stands, and its fields by lower-case name; empty at the end of the file."""
    raw = b""
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        raw += line
    if raw and not line:
        raise ValueError("archive ends inside a record's header")
    fields = (part.partition(":") for part in raw.decode("utf-8", "replace").splitlines()[1:])
    return raw and raw + line, {name.strip().lower(): value.strip() for name, _, value in fields}


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive in ``path`` under ``folder`` with one gzip member per record.

    Returns the index: path, offset, length, record_id and record_type of each member. The
    same index stands beside each file as ``<file>.idx``, tab-separated. A truncated
    archive raises an error.
    """
    names = ["path", "offset", "length", "record_id", "record_type"]

    def rewrite(path: str) -> Iterator[tuple[str, int, int, str, str]]:
        system, source = _opened(path)
        target_system, base = _opened(folder)
        target_system.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with (system.open_input_stream(source, compression=None) as raw, gzip.GzipFile(fileobj=raw) as records,
              target_system.open_output_stream(f"{base}/{name}", compression=None) as out,
              target_system.open_output_stream(f"{base}/{name}.idx", compression=None) as sidecar):
            while True:
                head, fields = _headers(records)
                if not head:
                    break
                start = out.tell()
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6, mtime=0) as member:
                    member.write(head)
                    left = int(fields["content-length"]) + 4  # the block and the two line breaks after it
                    while left:
                        piece = records.read(min(left, _PIECE))
                        if not piece:
                            raise ValueError(f"{path} ends inside a record")
                        member.write(piece)
                        left -= len(piece)
                row = (f"{folder}/{name}", start, out.tell() - start, fields["warc-record-id"].strip("<>"), fields["warc-type"])
                sidecar.write("\t".join(map(str, row[1:])).encode() + b"\n")
                yield row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                columns = list(zip(*rewrite(path)))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))], names=names)
    files = archives.select("path").repartition(max(1, archives.count()))
    return stage(files.mapInArrow(run, "path string, offset long, length long, record_id string, record_type string"), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The record at each (path, offset, length): ids, type, payload and the payload's stated size and digest."""
    kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
    names = ["record_id", "record_type", "refers_to", "payload_bytes", "stated_digest", "payload"]

    def read(path: str, offset: int, length: int, open_files: dict) -> tuple:
        if path not in open_files:
            open_files.clear()
            system, source = _opened(path)
            open_files[path] = system.open_input_file(source)
        file = open_files[path]
        file.seek(offset)
        record = io.BytesIO(gzip.decompress(file.read(length)))
        _, fields = _headers(record)
        block = io.BytesIO(record.read(int(fields["content-length"])))
        _, http = _headers(block)
        refers = fields.get("warc-refers-to")
        return (fields["warc-record-id"].strip("<>"), fields["warc-type"], refers and refers.strip("<>"), int(http["content-length"]),
                fields["warc-payload-digest"].partition(":")[2], None if refers else block.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_files: dict = {}
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                rows = [read(*row, open_files) for row in zip(*(part.column(c).to_pylist() for c in ("path", "offset", "length")))]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
    return index.select("path", "offset", "length").mapInArrow(
        run, "record_id string, record_type string, refers_to string, payload_bytes long, stated_digest string, payload binary")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive pages, normalise the archives and read every record back.

    ``pages`` has page_id, url, html and row, a number that tells repeated rows apart. Null
    html is an empty payload. Returns page_id, payload_bytes, payload_digest, record_type
    and refers_to (the page_id whose record holds the payload). A revisit's size and digest
    are the ones its headers state, a response's are taken from its payload.
    """
    named = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.hex("row"))
    records = pages.select(named.alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"), F.col("page_id").alias("order"))
    folder = work_dir(pages.sparkSession, "warc")
    index = normalise(write_archives(records, f"{folder}/whole"), f"{folder}/members")
    page = lambda column: F.split_part(F.col(column), F.lit(":"), F.lit(3)).try_cast("long")
    held = F.col("payload").isNotNull()
    return read_records(index).select(page("record_id").alias("page_id"), F.when(held, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                                      F.when(held, F.sha2("payload", 256)).otherwise(F.col("stated_digest")).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
