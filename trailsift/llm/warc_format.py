"""Parse and serialize WARC 1.1 records (ISO 28500) and their HTTP messages (RFC 9112)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_MAX_LINE_BYTES = 16 << 20
_READ_BYTES = 16 << 20
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


class FormatError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def compute_payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body without chunk framing. Content encodings are not decoded."""
    header_end = _HEAD_END.search(message)
    if not header_end:
        raise FormatError("unfinished HTTP header")
    offset = header_end.end()
    if not _IS_CHUNKED.search(message, 0, offset):
        return message[offset:]
    chunks = []
    while chunk_header := _CHUNK_START.match(message, offset):
        data_end = min(chunk_header.end() + int(chunk_header[1], 16), len(message) + 1)
        if data_end == chunk_header.end():
            return b"".join(chunks)
        if not (terminator := _CHUNK_END.match(message, data_end)):
            break
        chunks.append(message[chunk_header.end() : data_end])
        offset = terminator.end()
    raise FormatError("broken chunk framing")


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding header control characters."""
    fields = [*headers.items(), ("Content-Length", len(block))]
    lines = (
        f"{name}: {_escape_header_value(value)}"
        for name, value in fields
        if value is not None
    )
    return _LINE_END.join([b"WARC/1.1", *map(str.encode, lines), b"", block, _LINE_END])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a stream, with header names lowercased."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("no record where one should begin")
        headers = _read_headers(stream)
        content_length = parse_int_header(headers, "content-length")
        if content_length is None:
            raise FormatError("record without a length")
        yield headers, _read_block(stream, content_length)


def parse_int_header(headers: Mapping[str, str], name: str) -> int | None:
    """Parse a header as a non-negative integer, or return ``None`` if it is absent."""
    value = headers.get(name)
    if value is not None and not (
        value.isascii() and value.isdigit() and len(value) < 19
    ):
        raise FormatError(f"{name} is not a number")
    return None if value is None else int(value)


def _escape_header_value(value: object) -> str:
    text = str(value)
    if text.isprintable():
        return text
    return re.sub(r"[\x00-\x1F]", lambda match: f"%{ord(match[0]):02X}", text)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline(_MAX_LINE_BYTES).rstrip().decode(errors="replace"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.lstrip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.lstrip(" \t")
    return headers


def _read_block(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes in bounded chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _READ_BYTES)))
        if not chunks[-1]:
            raise FormatError("record is cut short")
        size -= len(chunks[-1])
    return b"".join(chunks)
