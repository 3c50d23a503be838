"""Read and write WARC archives of pages, storing duplicate payloads as revisit records.

Tasks stream the files through Arrow's file systems (local or mounted folders, HDFS, S3, GCS), so
only one record is held in memory at a time, regardless of archive size.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    struct,
    unhex,
    unix_micros,
    when,
)

from clickreel.llm.batches import map_rows
from clickreel.llm.frames import broadcast_if_small
from clickreel.llm.warc_format import (
    REVISIT_PROFILE,
    WarcRecord,
    compute_digest,
    encode_record,
    build_http_header,
    format_digest,
    read_records,
)
from clickreel.session import parallelism
from clickreel.storage.files import Folder

CAPTURE_SCHEMA = (
    "page_id long, url string, date string, record_type string, record_id string, "
    "refers_to string, payload_digest string, payload_bytes long, "
    "path string, offset long, length long"
)

_MANIFEST_FILE = "manifest.parquet"
_PLACEHOLDER_URL = "about:blank"
_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class ArchiveOptions:
    """The input columns, minimum payload size for deduplication, and file rollover size.

    Pages without a fetch time, or all pages if ``time_col`` is None, are dated at the Unix epoch.
    """

    id_col: str = "page_id"
    url_col: str = "url"
    html_col: str = "html"
    time_col: str | None = None
    min_revisit_bytes: int = 0
    file_bytes: int = 1 << 30


def write_archives(
    pages: DataFrame, folder: str, options: ArchiveOptions = ArchiveOptions()
) -> DataFrame:
    """Write one record per row to new files in ``folder`` and return their (path, records, bytes).

    Among pages with identical payloads, the one with the largest id becomes the response record
    and the others become revisits; rows with the same id, URL and time as it are also responses.
    Null html is written as an empty payload, and invalid URL characters are percent-encoded.

    Each task attempt uses unique file names, and the returned manifest lists only the files of
    committed attempts. The manifest is also stored in the folder, so a second write there fails.
    """
    output_folder = Folder(pages.sparkSession, folder)
    output_folder.create()
    output_uri = output_folder.qualified()
    manifest = map_rows(
        _deduplicate_payloads(pages, options),
        lambda rows: _write_files(rows, output_uri, options.file_bytes),
        "path string, records long, bytes long",
    )
    manifest.write.parquet(f"{folder}/{_MANIFEST_FILE}")
    return list_archives(pages.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest that ``write_archives`` stored in a folder."""
    return spark.read.parquet(f"{folder}/{_MANIFEST_FILE}")


def _deduplicate_payloads(pages: DataFrame, options: ArchiveOptions) -> DataFrame:
    """Return (capture, original, sha1, size, payload); revisits have an original and no payload.

    Digests are aggregated map-side, and only duplicated ones are joined back to the pages.
    """
    payload = coalesce(col(options.html_col), lit("")).cast("binary")
    fetch_time = col(options.time_col) if options.time_col else lit(None)
    capture = struct(
        col(options.id_col).cast("long").alias("page_id"),
        col(options.url_col).cast("string").alias("url"),
        coalesce(unix_micros(fetch_time.cast("timestamp")), lit(0)).alias("micros"),
    )
    captures = pages.select(
        capture.alias("capture"),
        unhex(F.sha1(payload)).alias("sha1"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    by_digest = captures.filter(col("size") >= options.min_revisit_bytes).groupBy(
        "sha1"
    )
    duplicates = by_digest.agg(
        F.max("capture").alias("original"), count("*").alias("copies")
    )
    duplicates = duplicates.filter(col("copies") > 1).drop("copies")
    duplicates = broadcast_if_small(
        duplicates, coalesce(octet_length("original.url"), lit(0)) + 128
    )
    is_revisit = col("original") != col("capture")
    return captures.join(duplicates, "sha1", "left").withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )


def _write_files(rows: Iterator[dict], folder: str, file_bytes: int) -> Iterator[dict]:
    for first_row in rows:
        filename = f"{uuid4().hex}.warc.gz"
        record_count = 0
        filesystem, path = _resolve_filesystem(f"{folder}/{filename}")
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            size = stream.write(
                _build_warcinfo_record(filename, first_row["capture"]["micros"])
            )
            for row in chain([first_row], rows):
                size += stream.write(_build_page_record(**row))
                record_count += 1
                if size >= file_bytes:
                    break
        yield {"path": f"{folder}/{filename}", "records": record_count, "bytes": size}


def _build_warcinfo_record(filename: str, micros: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": _format_warc_date(micros),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        fields, b"software: clickreel\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    capture: dict, original: dict | None, sha1: bytes, size: int, payload: bytes
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _derive_record_id(capture, sha1),
        "WARC-Date": _format_warc_date(capture["micros"]),
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Payload-Digest": format_digest(sha1),
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _derive_record_id(original, sha1),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["micros"]),
        }
    return encode_record(fields, build_http_header(size) + payload)


def _derive_record_id(capture: dict, sha1: bytes) -> str:
    """Derive a deterministic id, so a revisit can reference a record written by another task."""
    digest = hashlib.sha1(sha1 + repr(list(capture.values())).encode()).digest()
    return f"<{UUID(bytes=digest[:16], version=5).urn}>"


def _format_warc_date(micros: int) -> str:
    return f"{(_EPOCH + timedelta(microseconds=micros)).isoformat()}Z"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def read_archives(files: DataFrame) -> DataFrame:
    """Read response and revisit records from the files in a ``path`` column, a few files per task.

    The result has the columns of CAPTURE_SCHEMA and ``payload``. A response's digest and size are
    computed from the payload as read, while a revisit has a null payload and size. A corrupt file
    fails the job.
    """

    def read(rows: Iterable[dict]) -> Iterator[dict]:
        return chain.from_iterable(iter_captures(row["path"]) for row in rows)

    return map_rows(repartition_paths(files), read, f"{CAPTURE_SCHEMA}, payload binary")


def fetch_records(locations: DataFrame) -> DataFrame:
    """Read the records at the given (path, offset) index rows, in the ``read_archives`` schema."""

    def fetch(rows: Iterable[dict]) -> Iterator[dict]:
        return (next(iter_captures(**row)) for row in rows)

    return map_rows(
        locations.select("path", "offset"), fetch, f"{CAPTURE_SCHEMA}, payload binary"
    )


def repartition_paths(files: DataFrame) -> DataFrame:
    """Repartition the ``path`` column evenly, since each small row represents a whole file."""
    return files.select("path").repartitionByRange(
        parallelism(files.sparkSession), "path"
    )


def iter_captures(path: str, offset: int = 0) -> Iterator[dict[str, Any]]:
    """Yield the captures in a file, starting at ``offset``, as ``read_archives`` rows."""
    filesystem, resolved_path = _resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as stream:
        stream.seek(offset)
        buffered = pa.input_stream(stream, compression=None, buffer_size=1 << 20)
        for record in read_records(buffered, offset):
            if record.fields.get("warc-type") in ("response", "revisit"):
                yield _record_to_capture(record, path)


def _record_to_capture(record: WarcRecord, path: str) -> dict[str, Any]:
    fields = record.fields
    payload = record.payload() if fields["warc-type"] == "response" else None
    digest = (
        fields.get("warc-payload-digest", "")
        if payload is None
        else compute_digest(payload)
    )
    url = fields.get("warc-target-uri", _PLACEHOLDER_URL)
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": None if url == _PLACEHOLDER_URL else url,
        "date": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest.partition(":")[2],
        "payload_bytes": None if payload is None else len(payload),
        "path": path,
        "offset": record.offset,
        "length": record.length,
        "payload": payload,
    }
