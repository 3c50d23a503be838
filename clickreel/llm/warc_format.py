"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_READ_BUFFER_BYTES = 16 << 10


class WarcRecord(NamedTuple):
    """A record's byte range in its file, header fields by lower-case name, and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content after the HTTP header."""
        return self.block.partition(_BLANK_LINE)[2]


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def compute_digest(content: bytes) -> str:
    """Compute the digest of the content in ``sha1:<base32>`` format."""
    return format_digest(hashlib.sha1(content).digest())


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP response header for an HTML payload."""
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + _BLANK_LINE
    )


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise and compress one record, omitting fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        _BLANK_LINE.join([header, block, b""]), _COMPRESSION_LEVEL, mtime=0
    )


def read_records(stream: BinaryIO, offset: int = 0) -> Iterator[WarcRecord]:
    """Yield records from the stream's current position, holding one in memory at a time.

    Raises ValueError if a record is truncated, is corrupt or does not match its block digest.
    """
    pending = stream.read(_READ_BUFFER_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError(f"the record at byte {offset} is cut off")
            try:
                chunks.append(decompressor.decompress(pending))
            except zlib.error as error:
                raise ValueError(f"the record at byte {offset} is damaged") from error
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(_READ_BUFFER_BYTES)
        yield _parse_record(b"".join(chunks), offset, length)
        offset += length


def _parse_record(content: bytes, offset: int, length: int) -> WarcRecord:
    header, _, rest = content.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    block = rest.removesuffix(_BLANK_LINE)
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise ValueError(f"the gzip member at byte {offset} is not one WARC record")
    expected_digest = fields.get("warc-block-digest", "")
    if expected_digest.startswith("sha1:") and expected_digest != compute_digest(block):
        raise ValueError(f"the record at byte {offset} does not match its digest")
    return WarcRecord(offset, length, fields, block)
