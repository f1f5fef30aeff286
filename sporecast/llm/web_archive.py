"""WARC archives compressed record by record with a Zstandard dictionary.

An archive may begin with a skippable frame that holds the dictionary; one frame
per record follows. ``read_archives`` takes whole archives from Spark's
binaryFile source, decodes frame after frame and checks each record: the version
line, the mandatory headers, the declared length and the closing line breaks. A
record that fails keeps its place and says why in ``error``. An archive must fit
a Spark binary value (2 GB).

``write_archives`` stores one record per page. Of pages with equal payloads the
one with the smallest page_id is a response, and the others are revisit records
that refer to it and leave the payload out. Null html is an empty payload. Pages
without an id are not stored. Each partition becomes one archive, written to a
temporary name and renamed, so a repeated task replaces its own archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporecast.llm.batches import small_batches
from sporecast.session import work_path
from sporecast.sources.tables import read_table

SKIPPABLE = 0x184D2A5D
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS = 200
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string,"
    " payload_bytes long, payload binary, error string"
)


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: an HTTP response, or a revisit of the page ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """An archive of one frame per record, led by a dictionary if the first records allow one to be built."""
    first = list(islice(records, SAMPLE_RECORDS))
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, first)
    except zstandard.ZstdError:
        dictionary = None
    if dictionary is not None:
        content = dictionary.as_bytes()
        yield SKIPPABLE.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
    yield from map(compressor.compress, chain(first, records))


def archive_frames(archive: bytes) -> Iterator[bytes]:
    """Decode the archive's frames one by one, with the dictionary of the leading skippable frame."""
    at, dictionary = 0, None
    if int.from_bytes(archive[:4], "little") == SKIPPABLE:
        at = 8 + int.from_bytes(archive[4:8], "little")
        content = archive[8:at]
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    decompressor, view = zstandard.ZstdDecompressor(dict_data=dictionary), memoryview(archive)
    while at < len(archive):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof and at < len(archive):
            piece = view[at : at + (64 << 10)]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        if not frame.eof:
            raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """Fields of one record; ``error`` says what is wrong with it, if anything."""
    out = dict.fromkeys(name.split()[0] for name in RECORD.split(","))
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _headers(lines)
    out["record_id"], out["record_type"] = fields.get("warc-record-id"), fields.get("warc-type")
    out["target_uri"], out["refers_to"] = fields.get("warc-target-uri"), fields.get("warc-refers-to")
    out["payload_digest"] = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    missing = [name for name in REQUIRED if not fields.get(name)]
    length = fields.get("content-length", "")
    if not version.startswith(b"WARC/1.") or not gap:
        out["error"] = "not a WARC record"
    elif missing:
        out["error"] = "missing " + ", ".join(missing)
    elif not length.isascii() or not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        out["error"] = "the content length is wrong"
    if out["error"]:
        return out
    payload, declared = rest[:-4], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        declared = _headers(http.split(b"\r\n")[1:]).get("content-length")
    if out["record_type"] == "revisit":
        out["payload_bytes"] = int(declared) if declared and declared.isdigit() else None
        return out
    out["payload"], out["payload_bytes"] = payload, len(payload)
    digest = payload_digest(payload)
    if out["payload_digest"] not in (None, digest):
        out["error"] = "the payload does not match its digest"
    out["payload_digest"] = digest
    return out


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the ``.warc.zst`` files in a folder, one row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for frame in archive_frames(archive.as_py()):
                    row = parse_record(frame)
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    size += len(frame)
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    return files.select("content").mapInArrow(run, RECORD)


_ARROW = pa.schema(
    [
        *((name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def _store(uri: str):
    """Write each partition's pages as one archive, named for the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            page_record(page_id, url, html.encode(), refers_to)
            for batch in small_batches(batches, "html")
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns))
        )
        first = next(records, None)
        if first is None:
            return
        files, folder = fs.FileSystem.from_uri(uri)
        name, size = f"pages-{TaskContext.get().partitionId():06d}.warc.zst", 0
        partial = f"{folder}/_{uuid.uuid4().hex}.partial"
        with files.open_output_stream(partial) as out:
            for frame in compress_records(chain([first], records)):
                size += out.write(frame)
        files.move(partial, f"{folder}/{name}")
        yield pa.RecordBatch.from_pydict({"name": [name], "bytes": [size]})

    return run


def write_archives(pages: DataFrame, path: str, smallest_shared: int = 0) -> int:
    """Archive the pages (page_id, url, html) in a new folder that all executors reach; give the bytes written.

    Only payloads of at least ``smallest_shared`` bytes are stored once for all
    pages that have them.
    """
    html = F.coalesce("html", F.lit(""))
    stored = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    digests = stored.select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("size"))
    shared = (
        digests.where(F.col("size") >= smallest_shared)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last_id"))
        .where("refers_to < last_id")
    )
    revisits = digests.join(shared, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    referring = work_path(pages.sparkSession, "revisits")
    revisits.write.parquet(referring)
    revisits = pages.sparkSession.read.parquet(referring)
    size = stored.agg(F.coalesce(F.sum(F.octet_length("html")), F.lit(0))).first()[0]
    spread = stored.repartition(size // ARCHIVE_BYTES + 1, "page_id")
    uri = re.sub("^file:/+", "file:///", path)
    files, folder = fs.FileSystem.from_uri(uri)
    files.create_dir(folder, recursive=True)
    written = spread.join(revisits, "page_id", "left").mapInArrow(_store(uri), "name string, bytes long")
    return written.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list the records read back from the archives."""
    path = work_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    number = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    return read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "error",
    )
