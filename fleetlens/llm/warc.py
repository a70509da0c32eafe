"""WARC archives as seekable Zstandard bundles, written and read by Spark tasks.

Records are packed into independent frames, and a seek table at the end of each file (the public seekable
format: a skippable frame that lists the frames' sizes) lets a reader open any frame alone.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import store

# Uncompressed bytes of a frame, and compressed bytes of a file, after which the next one begins.
FRAME_BYTES, FILE_BYTES = 1 << 20, 1 << 28
# Payloads below this size are stored whole however often they occur.
LEAST_SHARED = 100

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, file string, frame long, frame_offset long, record_offset long, record_bytes long"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that names the response with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Target-URI": "".join(c for c in url or "" if c >= " "), "WARC-Payload-Digest": f"sha256:{digest}", "X-Payload-Length": size,
            "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + payload + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of an uncompressed frame, with the digest of the payload as it is stored."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        body = data[end + 4:end + 4 + int(head["Content-Length"])]
        payload = body[body.index(b"\r\n\r\n") + 4:]
        number = lambda key: int(head[key].rpartition(":")[2].rstrip(">")) if key in head else None
        if head["WARC-Type"] == "response":
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        else:
            size, digest, payload = int(head["X-Payload-Length"]), head["WARC-Payload-Digest"].rpartition(":")[2], None
        yield number("WARC-Record-ID"), size, digest, head["WARC-Type"], number("WARC-Refers-To"), payload
        at = end + 4 + len(body) + 4


def _record_batch(records: Iterator[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in _RECORD.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*records), types)], names)


class BundleWriter:
    """Appends records to a stream frame by frame, and the seek table when closed."""

    def __init__(self, stream):
        self.stream, self.frames, self.open = stream, [], bytearray()
        self.packer = zstandard.ZstdCompressor(level=3)
        self.offset = 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Number and offset of the record's frame, and the record's offset in it."""
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self.end_frame()
        place = len(self.frames), self.offset, len(self.open)
        self.open += record
        return place

    def end_frame(self) -> None:
        if self.open:
            packed = self.packer.compress(bytes(self.open))
            self.stream.write(packed)
            self.frames.append((len(packed), len(self.open)))
            self.offset += len(packed)
            self.open = bytearray()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


def read_seek_table(stream: io.IOBase, size: int) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame of a bundle of ``size`` bytes."""
    stream.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    stream.seek(size - 9 - 8 * frames)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", stream.read(8 * frames))]
    return [(sum_before, packed) for sum_before, packed in zip(_running(sizes), sizes)]


def _running(sizes: list[int]) -> Iterator[int]:
    total = 0
    for size in sizes:
        yield total
        total += size


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (``page_id, url, payload, digest, size, refers_to``) as bundles below ``folder``.

    Returns the index: for each record its file, frame, the frame's offset and the record's offset in it.
    ``folder`` is any location that executors share and pyarrow's file systems reach.  Each attempt of a task
    writes files of its own; the stored index names those of the attempts that counted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        writer, index, path = None, [], ""

        def entries() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(index, schema=pa.schema(
                [(n, pa.string() if n == "file" else pa.int64()) for n in ("page_id", "file", "frame", "frame_offset", "record_offset", "record_bytes")]))

        for batch in batches:
            for row in range(len(batch)):
                page_id, url, payload, digest, size, refers_to = (c[row].as_py() for c in batch.columns)
                if writer is None:
                    system.create_dir(root, recursive=True)
                    path = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(system.open_output_stream(f"{root}/{path}", compression=None))
                record = warc_record(page_id, url, payload or b"", digest, size, refers_to)
                frame, offset, at = writer.add(record)
                index.append({"page_id": page_id, "file": path, "frame": frame, "frame_offset": offset, "record_offset": at, "record_bytes": len(record)})
                if writer.offset >= FILE_BYTES:
                    writer.close()
                    writer = None
                    yield entries()
                    index.clear()
        if writer is not None:
            writer.close()
            yield entries()

    return store(records.select("page_id", "url", "payload", "digest", "size", "refers_to").mapInArrow(write, _INDEX), "warc-index")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """All records of the bundles that ``files`` (column ``file``) names; frames are read independently.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``,
    ``refers_to`` and ``payload`` (null for a revisit).
    """
    def list_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_file(f"{root}/{name}") as stream:
                    frames = read_seek_table(stream, stream.size())
                yield pa.RecordBatch.from_pylist([{"file": name, "offset": o, "size": s} for o, s in frames])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for frame in batch.to_pylist():
                with system.open_input_file(f"{root}/{frame['file']}") as stream:
                    stream.seek(frame["offset"])
                    data = zstandard.ZstdDecompressor().decompress(stream.read(frame["size"]))
                yield _record_batch(parse_records(data))

    frames = files.select("file").distinct().mapInArrow(list_frames, "file string, offset long, size long")
    return frames.repartition("file", "offset").mapInArrow(read, _RECORD)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, such as a few rows of what ``archive_pages`` returns; columns as in ``read_archives``.

    Of each file only the frames that hold these records are read, and each of them only up to its last one.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, offset, places in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_file(f"{root}/{file}") as stream:
                    stream.seek(offset)
                    with zstandard.ZstdDecompressor().stream_reader(stream, closefd=False) as frame:
                        data = frame.read(max(p["record_offset"] + p["record_bytes"] for p in places))
                for place in places:
                    yield _record_batch(parse_records(data[place["record_offset"]:place["record_offset"] + place["record_bytes"]]))

    frames = index.groupBy("file", "frame_offset").agg(F.collect_set(F.struct("record_offset", "record_bytes")).alias("places"))
    return frames.mapInArrow(read, _RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` (``page_id, url, html``) to archives below ``folder``; returns the index.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the smallest id is stored
    as a response and the others as revisits of it.  A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    shared = pages.where(F.col("size") >= LEAST_SHARED).select("page_id", "digest")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = shared.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    return write_archives(pages.join(revisits, ["page_id", "digest"], "left"), folder)
