"""Streaming record-level I/O for ARC (versions 1 and 2) and WARC 1.1 files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from ratecast.sources.raw_files import BUFFER_BYTES, resolve_uri

# Record header patterns by ARC version. Legacy crawlers left spaces in URLs, so the other fields anchor the match.
_ARC_START = rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<type>\S.*?) "
_ARC_HEADERS = {
    1: re.compile(_ARC_START + rb"(?P<length>\d+)\s*"),
    2: re.compile(
        _ARC_START
        + rb"(?P<status>\d+|-) (?P<sum>\S+) (?P<location>.+?) (?:\d+|-) \S+ (?P<length>\d+)\s*"
    ),
}
_ARC_VERSION_BLOCK = re.compile(rb"filedesc:.* (?P<length>\d+)\s*")
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)


class Capture(NamedTuple):
    """An ARC record. ``head`` holds the HTTP status line and headers, if any, and ``payload`` holds the body."""

    version: int
    url: str
    ip_address: str
    date: str
    content_type: str
    head: bytes
    payload: bytes


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a plain or gzipped file as a binary stream. Read errors are re-raised as ``ValueError`` with the URI."""
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        is_gzipped = file.read(2) == b"\x1f\x8b"
        file.seek(0)
        try:
            yield io.BufferedReader(
                pa.CompressedInputStream(file, "gzip") if is_gzipped else file,
                BUFFER_BYTES,
            )
        except (ValueError, OSError) as error:
            raise ValueError(f"{uri} is damaged or unreadable: {error}") from error


def read_arc(stream: BinaryIO) -> Iterator[Capture]:
    """Yield captures, delimited by their declared lengths. Each version block sets the format of subsequent records."""
    version = None
    while line := _next_line(stream):
        if version_match := _ARC_VERSION_BLOCK.fullmatch(line):
            version = int(
                _read_exactly(stream, int(version_match["length"])).partition(b" ")[0]
            )
            continue
        header = (
            _ARC_HEADERS[version].fullmatch(line) if version in _ARC_HEADERS else None
        )
        if not header:
            raise ValueError(
                f"{line[:200]!r} is no record header of ARC version {version}"
            )
        url, ip_address, content_type = (
            _escape_non_printable(header[field]) for field in ("url", "ip", "type")
        )
        block = _read_exactly(stream, int(header["length"]))
        head, payload = (
            split_http(block) if url.lower().startswith("http") else (b"", block)
        )
        date = _to_iso_date(header["date"])
        yield Capture(
            version,
            url.replace(" ", "%20"),
            ip_address,
            date,
            content_type,
            head,
            payload,
        )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block, verifying SHA-1 block digests."""
    while line := _next_line(stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{line[:200]!r} does not start a WARC record")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        block = _read_exactly(stream, int(fields.get("content-length", "")))
        digest_match = re.fullmatch(
            r"sha1:([A-Z2-7]{32})", fields.get("warc-block-digest", "")
        )
        if digest_match and digest_match[1] != digest(block):
            raise ValueError(
                f"the block of {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def build_warc_member(
    fields: Mapping[str, str | None], block: bytes, gzip_level: int
) -> bytes:
    """Serialize a WARC record as one gzip member, adding the block digest and length and omitting empty fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", gzip_level, mtime=0
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into the HTTP status line and headers (including the trailing blank line) and the raw payload."""
    head_match = _HTTP_HEAD.match(block)
    return (head_match[0], block[head_match.end() :]) if head_match else (b"", block)


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*key_parts: object) -> str:
    """Return a deterministic UUIDv5 URN so record IDs are stable across repeated conversions."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _next_line(stream: BinaryIO) -> bytes:
    while (line := stream.readline(BUFFER_BYTES)).isspace():
        pass
    return line


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    chunks = []
    while length > 0:
        if not (chunk := stream.read(min(length, BUFFER_BYTES))):
            raise ValueError(f"a record lacks {length} of its declared bytes")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _escape_non_printable(field: bytes) -> str:
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], field).decode()


def _to_iso_date(arc_date: bytes) -> str:
    """Convert an ARC date (``YYYYMMDDhhmmss``, UTC) to ISO 8601. Some crawlers truncate it or append milliseconds."""
    padded = arc_date.decode().ljust(14, "0")
    return f"{datetime.fromisoformat(f'{padded[:8]}T{padded[8:14]}').isoformat()}Z"
