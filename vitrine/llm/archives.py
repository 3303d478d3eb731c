"""Web archives as seekable Zstandard bundles of WARC records.

An archive file is a row of independent Zstandard frames, each holding some
records, followed by a seek table in a skippable frame (the Zstandard seekable
format), so any Zstandard reader can unpack the whole file and a reader that
knows a record's place can fetch one frame. The index says where each record
lies: archive, frame and offset within the unpacked frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.plans.lineage import checkpointed
from vitrine.sources import storage_of

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
# Magic numbers of the Zstandard seekable format.
SKIPPABLE_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"

INDEX = "page_id long, archive string, frame_start long, frame_size long, record_start long, record_size long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its capture and leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = f"{RECORD_ID}{'' if page_id is None else page_id}"
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": name if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        header |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page_id(record_id: str) -> int | None:
    digits = record_id.strip("<>").removeprefix(RECORD_ID)
    return int(digits) if digits else None


def parse_record(record: bytes) -> tuple:
    """The :data:`RECORDS` values of one record; a payload that disagrees with its stated digest is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = block[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page_id, url = _page_id(warc["WARC-Record-ID"]), warc["WARC-Target-URI"]
    url = None if url.startswith(RECORD_ID) else url
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc["WARC-Type"] == "revisit":
        size = int(_fields(http)["Content-Length"])
        return page_id, url, size, digest, "revisit", _page_id(warc["WARC-Refers-To"]), None
    if base32_sha1(payload) != digest:
        raise ValueError(f"record {warc['WARC-Record-ID']} is damaged: its payload does not match its digest")
    return page_id, url, len(payload), digest, "response", None, payload


class _Archive:
    """Writes frames and, on closing, the seek table."""

    def __init__(self, folder: str):
        # A new name for each attempt: a task that is run again never touches the files of a lost one.
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = storage_of(self.uri)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.size, self.frames = files.open_output_stream(path, compression=None), 0, []
        self.compressor = zstandard.ZstdCompressor()

    def add_frame(self, records: list[tuple[int | None, bytes]]) -> list[tuple]:
        """Write the records as one frame; their :data:`INDEX` rows."""
        raw = b"".join(r for _, r in records)
        packed = self.compressor.compress(raw)
        self.out.write(packed)
        rows, start = [], 0
        for page_id, record in records:
            rows.append((page_id, self.uri, self.size, len(packed), start, len(record)))
            start += len(record)
        self.frames.append((len(packed), len(raw)))
        self.size += len(packed)
        return rows

    def close(self) -> None:
        entries = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(entries) + len(footer)) + entries + footer)
        self.out.close()


def _arrow(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of the pages that repeat the payload of a page with a smaller id."""
    seen = checkpointed(pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest"))
    first = checkpointed(seen.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("page_id").alias("n"))
                         .where("n > 1").drop("n"))
    return seen.join(first, "digest").where("page_id > refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str | None = None,
                   frame_bytes: int = FRAME_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) under ``folder``; the index of the records.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the smallest page_id is stored whole and the others as revisits of it.
    Rows that repeat both its page_id and payload, smaller payloads and pages
    without an id are all stored whole. A NULL html is an empty payload; a NULL
    url is read back as NULL. An empty table gives an empty index.

    Each task writes files of its own under ``folder``, which must be shared
    storage. The index lists the files of the attempts that succeeded; what a
    lost task left behind is never read. The index is checkpointed, so the
    archives are written once.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    records = payload.join(_revisits(payload, least_revisit_bytes), ["page_id", "digest"], "left").select(
        "page_id", "url", "payload", "refers_to")
    schema = pa.schema([(f, pa.string() if f == "archive" else pa.int64()) for f in
                        ("page_id", "archive", "frame_start", "frame_size", "record_start", "record_size")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, frame, size = None, [], 0
        for batch in batches:
            for row in zip(*(c for c in batch.columns), strict=True):
                page_id, url, body, refers_to = (v.as_py() for v in row)
                record = _record(page_id, url, body, refers_to, date)
                frame.append((page_id, record))
                size += len(record)
                if size >= frame_bytes:
                    archive = archive or _Archive(folder)
                    yield _arrow(archive.add_frame(frame), schema)
                    frame, size = [], 0
                    if archive.size >= archive_bytes:
                        archive.close()
                        archive = None
        if frame:
            archive = archive or _Archive(folder)
            yield _arrow(archive.add_frame(frame), schema)
        if archive:
            archive.close()

    return checkpointed(records.mapInArrow(write, INDEX))


def read_records(index: DataFrame, payload: bool = True) -> DataFrame:
    """The records that ``index`` lists, all of an archive or a chosen few.

    Only the frames that hold them are fetched, each once for neighbouring index
    rows. Returns page_id, url, payload_bytes and payload_digest (both of the
    full payload), record_type (response or revisit), refers_to and, unless
    ``payload`` is False, the payload; a revisit's is NULL.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, types[f.split()[1]]) for n, f in zip(names, RECORDS.split(", "), strict=True)])
    width = len(names) - (not payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, at, frame, rows, size = zstandard.ZstdDecompressor(), None, b"", [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if at != (row["archive"], row["frame_start"]):
                    at = (row["archive"], row["frame_start"])
                    files, path = storage_of(row["archive"])
                    with files.open_input_file(path) as archive:
                        archive.seek(row["frame_start"])
                        frame = unpack.decompressobj().decompress(archive.read(row["frame_size"]))
                record = frame[row["record_start"]:row["record_start"] + row["record_size"]]
                rows.append(parse_record(record)[:width])
                size += len(record)
                if size >= FRAME_BYTES:
                    yield _arrow(rows, pa.schema(list(schema)[:width]))
                    rows, size = [], 0
        yield _arrow(rows, pa.schema(list(schema)[:width]))

    return index.mapInArrow(read, ", ".join(RECORDS.split(", ")[:width]))
