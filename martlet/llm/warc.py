"""Web pages as WARC records in seekable Zstandard bundles.

Records are packed into frames that can be decompressed on their own.  A bundle
ends in a skippable frame with the seek table: the compressed and the plain size
of each frame.  An index maps every record to its bundle, frame and place in the
frame, so reading one record costs one frame.

Each task writes bundles of its own under new names and reports them in the
index.  Only bundles in the index count: what a lost task left behind is never
read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import new_run_dir

FRAME_BYTES = 1 << 20  # plain size at which a frame ends
BUNDLE_BYTES = 256 << 20  # compressed size at which a bundle ends
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id {id}, bundle string, frame int, at int, size int"


def record_id(page: object, digest: str, copy: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}/{copy}')}>"


def format_record(page: object, url: str | None, payload: bytes, first: object, revisit: bool, copy: int, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has the HTTP head only, whose length is that of the full payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page, digest, copy),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": record_id(first, digest), "X-Refers-To-Page": str(first)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, length of the full payload, and the payload (empty in a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b": ")[2]), payload


class BundleWriter:
    """Packs records into frames of a new file."""

    def __init__(self, folder: str) -> None:
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.open, self.written = bytearray(), 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Bundle, frame, place in the frame and size of the record."""
        spot = (self.name, len(self.frames), len(self.open), len(record))
        self.open += record
        if len(self.open) >= FRAME_BYTES:
            self._end_frame()
        return spot

    def _end_frame(self) -> None:
        if self.open:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
            self.out.write(packed)
            self.frames.append((len(packed), len(self.open)))
            self.written += len(packed)
            self.open = bytearray()

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str) -> None:
        system, path = fs.FileSystem.from_uri(folder)
        self.file = system.open_input_file(f"{path}/{name}")
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, plain in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the index.

    Of equal payloads with ``least_bytes`` or more, the smallest page_id's is a
    response and the others are revisits of it.  A null html is an empty payload,
    a null url an empty one.  Rows that repeat a page_id with the same payload
    are a response and revisits of itself.  ``date`` is that of the capture.
    ``folder`` is one that all executors can reach.
    """
    spark = pages.sparkSession
    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", "url", F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    keys = rows.where(F.length("payload") >= least_bytes).groupBy("page_id", "digest").agg(F.count("*").alias("copies"))
    first = keys.groupBy("digest").agg(F.min("page_id").alias("first"))
    # Pages that are a plain response need no entry.  Written first, a short list goes to the tasks.
    notes = keys.join(first, "digest").where("copies > 1 or not page_id <=> first")
    notes.write.parquet(f"{folder}/notes")
    notes = spark.read.schema(notes.schema).parquet(f"{folder}/notes").alias("n")
    same = F.col("r.page_id").eqNullSafe(F.col("n.page_id")) & (F.col("r.digest") == F.col("n.digest"))
    noted = rows.alias("r").join(notes, same, "left").select("r.*", F.coalesce("copies", F.lit(1)).alias("copies"), "first")
    short = F.length("payload") < least_bytes
    once = noted.where((F.col("copies") == 1) | short)
    again = noted.where((F.col("copies") > 1) & ~short).dropDuplicates(["page_id", "digest"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            spots = []
            for page, url, payload, copies, first in zip(*(c for c in batch.columns), strict=True):
                page, first = page.as_py(), first.as_py()
                for copy in range(copies.as_py()):
                    bundle = bundle or BundleWriter(f"{folder}/bundles")
                    revisit = copy > 0 or first not in (None, page)
                    target = page if first is None else first
                    record = format_record(page, url.as_py(), payload.as_py(), target, revisit, copy, date)
                    spots.append((page, *bundle.add(record)))
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
            columns = zip(*spots, strict=True) if spots else [[]] * 5
            types = [batch.schema.field(0).type, pa.string(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["page_id", "bundle", "frame", "at", "size"])
        if bundle:
            bundle.close()

    schema = INDEX.format(id=kind)
    for part in (once, again):
        part.select("page_id", "url", "payload", "copies", "first").mapInArrow(pack, schema).write.mode("append").parquet(f"{folder}/index")
    return spark.read.schema(schema).parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``index`` back, each frame once.

    Returns page_id, payload_bytes, payload_digest (base32 SHA-1), record_type and
    refers_to (page_id of the response that a revisit repeats).  A response whose
    payload does not match its digest is an error.
    """
    kind = index.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, number, bundle, frame = None, None, None, b""
        for batch in batches:
            found = []
            for bundle_name, frame_number, at, size in zip(*(batch.column(i).to_pylist() for i in range(1, 5)), strict=True):
                if bundle_name != name:
                    name, number, bundle = bundle_name, None, BundleReader(f"{folder}/bundles", bundle_name)
                if frame_number != number:
                    number, frame = frame_number, bundle.frame(frame_number)
                fields, length, payload = parse_record(frame[at : at + size])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{fields['WARC-Record-ID']} in {name} does not match its digest")
                found.append((length, digest, fields["WARC-Type"], fields.get("X-Refers-To-Page")))
            columns = zip(*found, strict=True) if found else [[]] * 4
            types = [pa.int64(), pa.string(), pa.string(), pa.string()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)

    frames = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "at")
    shape = f"page_id {kind}, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return frames.mapInArrow(read, shape).withColumn("refers_to", F.expr(f"try_cast(refers_to as {kind})"))


def page_archives(spark: SparkSession, path: str) -> DataFrame:
    """Archive the table ``pages`` in the shared work folder and report what its records say."""
    folder = new_run_dir(spark, "warc")
    return read_archives(write_archives(spark.read.parquet(f"{path}/pages.parquet"), folder), folder)
