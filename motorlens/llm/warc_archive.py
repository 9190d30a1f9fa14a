"""WARC archives of a page table, written in shards and read back.

Records are range-sorted by page id, so the same table always gives the same files. A task
writes its range as gzip members, rolls to the next file at a compressed size, and makes
every header and digest anew. Files appear under their names only when complete, and a
manifest lists those that belong to the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.llm.shared_files import committed_file, locate
from motorlens.session import materialize, new_run_folder

FILE_BYTES = 256 << 20
NEWLINE = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "1970-01-01T00:00:00Z"  # the table holds no capture times

MANIFEST_SCHEMA = "file string, records long, bytes long, first_id long, last_id long"
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(page_id: int | None, note: str = "") -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id} {note}')}>"


def _record(kind: str, identity: str, block: bytes, *fields: tuple[str, object]) -> bytes:
    head = [("WARC-Type", kind), ("WARC-Record-ID", identity), ("WARC-Date", CAPTURED), *fields]
    head += [("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Length", len(block))]
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in head if value is not None)]
    return NEWLINE.join(line.encode("utf-8") for line in lines) + NEWLINE * 2 + block + NEWLINE * 2


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """The response record of a page, or a revisit without the payload when another page's
    response holds it."""
    http = NEWLINE.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}".encode()]) + NEWLINE * 2
    revisit = refers_to is not None
    return _record(
        "revisit" if revisit else "response",
        record_id(page_id, url or ""),
        http if revisit else http + payload,
        ("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}"),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("X-Page-ID", page_id),
        ("X-Refers-To-Page-ID", refers_to),
    )


def _member(record: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(record) + pack.flush()


def _write(folder: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = TaskContext.get().partitionId(), []

        def records() -> Iterator[tuple[int | None, bytes]]:
            about, sources = None, {}  # the page that notes are about; where each noted payload is
            for batch in batches:
                for page_id, payload, url, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                    if page_id != about:
                        about, sources = page_id, {}
                    if refers_to is not None:  # a note with a payload's digest, before the page's rows
                        sources[payload] = refers_to
                    else:
                        yield page_id, _member(page_record(page_id, url, payload, sources.get(hashlib.sha1(payload).digest()) if sources else None))

        waiting = records()
        held = next(waiting, None)
        while held:
            name = f"pages-{part:06d}-{len(rows):05d}.warc.gz"
            with ExitStack() as stack:
                out = stack.enter_context(committed_file(folder, name))
                info = _member(_record("warcinfo", record_id(None, name), b"format: WARC File Format 1.1\r\n", ("WARC-Filename", name), ("Content-Type", "application/warc-fields")))
                out.write(info)
                size, count, first, last = len(info), 0, held[0], held[0]
                while held and (not count or size + len(held[1]) <= file_bytes):
                    out.write(held[1])
                    size, count, last = size + len(held[1]), count + 1, held[0]
                    held = next(waiting, None)
            rows.append((name, count, size, first, last))
        kinds = (pa.string(), *[pa.int64()] * 4)
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["file", "records", "bytes", "first_id", "last_id"])

    return run


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_shared_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to WARC files in ``folder``; returns the manifest.

    Of pages with equal payloads of at least ``least_shared_bytes`` bytes, the smallest id
    holds the response and the others are revisits of it. Null html is an empty payload. A
    page without a url gets a urn. Rows with a null id are responses and come first; rows
    that repeat an id stay beside each other, and each one's payload is kept. Other columns
    are ignored.
    """
    table = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"), F.col("url").alias("url"))
    known = materialize(table.where(F.length("payload") >= least_shared_bytes).select("page_id", F.sha1("payload").alias("digest")), "page-digests")
    shared = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    revisits = materialize(known.join(shared, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct(), "page-revisits")
    notes = revisits.select("page_id", F.unhex("digest").alias("payload"), F.lit(None).cast("string").alias("url"), "refers_to")
    rows = table.withColumn("refers_to", F.lit(None).cast("long")).union(notes)
    placed = rows.repartitionByRange("page_id").sortWithinPartitions("page_id", F.desc_nulls_last("refers_to"), "url", "payload")
    return materialize(placed.mapInArrow(_write(folder, file_bytes), MANIFEST_SCHEMA), "archive-manifests")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an open, decompressed WARC file."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().rstrip(NEWLINE)):
            name, _, value = line.decode("utf-8").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if headers["WARC-Block-Digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        yield headers, block


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = locate(folder)
        number = lambda value: None if value is None else int(value)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in read_records(stream):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(NEWLINE * 2)
                        stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if headers["WARC-Type"] == "response" and digest(payload) != stated:
                            raise ValueError(f"payload of {headers['WARC-Record-ID']} is damaged")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        rows.append((number(headers.get("X-Page-ID")), headers["WARC-Target-URI"], size, stated, headers["WARC-Type"], number(headers.get("X-Refers-To-Page-ID"))))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
                names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    return run


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """The page records of a manifest's files; digests are checked on the way."""
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(_read(folder), RECORD_SCHEMA)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to an archive in the shared folder and read its records back."""
    folder = new_run_folder(pages.sparkSession, "archives")
    return read_archive(write_archive(pages, folder), folder)
