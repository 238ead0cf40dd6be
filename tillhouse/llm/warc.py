"""Build, write and read WARC 1.1 records (ISO 28500).

A record is a row with two binary columns: ``head``, which holds the WARC header and any HTTP header, and
``payload``. Concatenated, they reproduce the record exactly as stored in the file.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.llm.documents import as_build_side, whole_text
from tillhouse.llm.tasks import (
    BLOCK_SIZE,
    Columns,
    iter_blocks,
    derive_columns,
    map_partitions,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import BINARY, LONG, STRING, columns
from tillhouse.storage import glob, materialize, move

# Smaller payloads are not deduplicated, as a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = columns(file=STRING, position=LONG, head=BINARY, payload=BINARY)

_RECORD_END = b"\r\n\r\n"
# Splits a file into chunks no larger than a record. It can also occur in payloads, so it does not delimit records.
_SPLIT_DELIMITER = b"\nWARC/"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def header_field(name: str) -> Column:
    """Extract a WARC header field from ``head``, or null if it is missing."""
    header = F.substring_index(F.decode("head", "ISO-8859-1"), "\r\n\r\n", 1)
    return F.nullif(
        F.rtrim(
            F.regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
        ),
        F.lit(""),
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    url = F.regexp_replace(
        F.replace(whole_text(F.col("url")), F.lit(" "), F.lit("%20")), r"\p{Cntrl}", ""
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    # Derive a deterministic version 8 UUID from the capture, so that a retried task writes the same bytes.
    capture_hash = F.sha2(F.concat_ws(" ", "page_id", "url", "digest"), 256)
    record_id = F.regexp_replace(
        capture_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )
    return captures.withColumn("record_id", record_id)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``record_id`` of each capture with a duplicate payload, and the ``original`` capture that stores it."""
    capture = F.struct("page_id", "record_id", "url").alias("capture")
    candidates_df = materialize(
        captures.filter(F.length("payload") >= min_bytes).select("digest", capture)
    )
    digests_df = candidates_df.groupBy("digest").agg(
        F.max("capture").alias("original"), F.count("*").alias("captures")
    )
    originals_df = materialize(
        digests_df.filter(F.col("captures") > 1).drop("captures")
    )
    duplicates_df = lookup_join(
        candidates_df, originals_df, ["digest"], spread_by=["capture"]
    ).filter(F.col("capture") != F.col("original"))
    return duplicates_df.select("capture.record_id", "original").distinct()


def build_page_records(
    pages: DataFrame,
    captured_at: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``); other columns are ignored.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest id becomes a
    response record and the rest become revisit records. Null ids sort lowest, and ties go to the larger record id.
    Duplicate rows produce identical records. Null html is treated as empty, a null url becomes ``about:blank``,
    and control characters are stripped from urls to prevent header injection.
    """
    captures = _build_captures(pages)
    captures = captures.join(
        as_build_side(_find_revisits(captures, min_revisit_bytes)), "record_id", "left"
    )
    is_revisit = F.isnotnull("original")
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(stored_payload),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return captures.select(
        head.cast("binary").alias("head"), stored_payload.alias("payload")
    )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte. If the last byte is non-zero, append an empty member first."""
    member = gzip.compress(record, compresslevel=4, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _compress_records(records: pa.BinaryArray) -> Columns:
    return {"member": [_gzip_without_last_byte(record) for record in records.tolist()]}


def write_warc(
    records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``.warc.gz`` files, with one gzip member per record, to ``folder``, which must not already exist.

    Uses Spark's text writer, so any file system works and only successful tasks commit files.
    The writer copies bytes unchanged, and its line separator supplies each member's last byte.
    """
    serialized_df = records.select(
        F.concat("head", "payload", F.lit(_RECORD_END)).alias("record")
    )
    members_df = derive_columns(
        serialized_df, "record", _compress_records, columns(member=BINARY)
    ).select(F.col("member").cast("string"))
    members_df.write.option("maxRecordsPerFile", records_per_file).text(
        folder, compression="none", lineSep="\0"
    )
    for path in glob(records.sparkSession, f"{folder}/part-*.txt"):
        move(records.sparkSession, path, f"{path.removesuffix('.txt')}.warc.gz")


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's head and payload. Blocks are delimited by Content-Length, never by their content."""
    for version in filter(bytes.strip, stream):
        lines = [version]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not version.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{header[:40]!r} is not a record's header")
        block = stream.read(int(length_match[1]))
        if (
            len(block) < int(length_match[1])
            or stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise ValueError("a record does not end where its header says")
        http_header_end = _HTTP_CONTENT_TYPE_PATTERN.search(
            header
        ) and _BLANK_LINE_PATTERN.search(block)
        payload_offset = http_header_end.end() if http_header_end else 0
        yield header + block[:payload_offset], block[payload_offset:]


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on ``_SPLIT_DELIMITER``."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._piece = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._piece.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._piece = io.BytesIO(_SPLIT_DELIMITER + chunk)
        return bytes_read


def _read_file_records(path: str, chunks: Iterator[bytes]) -> Iterator[Columns]:
    stream = io.BufferedReader(_ReassembledStream(chunks))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    batch, batch_bytes = [], 0
    try:
        for position, (head, payload) in enumerate(_parse_records(stream)):
            batch.append((path, position, head, payload))
            batch_bytes += len(head) + len(payload)
            if batch_bytes >= BLOCK_SIZE:
                yield dict(zip(RECORD_SCHEMA.names, zip(*batch)))
                batch, batch_bytes = [], 0
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise DataError(f"{path} is damaged: {error}") from error
    if batch:
        yield dict(zip(RECORD_SCHEMA.names, zip(*batch)))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        row
        for block in iter_blocks(batches, "piece")
        for row in zip(block["path"].tolist(), block["piece"].tolist())
    )
    for path, file_rows in groupby(rows, itemgetter(0)):
        yield from _read_file_records(path, map(itemgetter(1), file_rows))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files in ``folder``, returning each record with its ``file`` and ``position``.

    A ``.warc.gz`` file of any size is streamed in order by a single task. An uncompressed file is loaded into memory
    and must be under 2 GB. A corrupt file fails the job and is named in the error. An empty folder returns no rows.
    """
    compressed_df = spark.read.text(
        folder, lineSep=_SPLIT_DELIMITER.decode(), pathGlobFilter="*.warc.gz"
    )
    compressed_df = compressed_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").cast("binary").alias("piece"),
    )
    uncompressed_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc"
    ).select("path", "content")
    return map_partitions(
        compressed_df.union(uncompressed_df), _read_files, RECORD_SCHEMA
    )
