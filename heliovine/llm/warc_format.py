"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

LINE_END = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"

HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
CHUNK_START_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
CHUNK_END_PATTERN = re.compile(rb"\r?\n")
UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f<>]")

# Read blocks in bounded chunks so that a bogus Content-Length cannot trigger an oversized allocation.
READ_BYTES = 1 << 24


class MalformedRecordError(ValueError):
    """Raised when the input is not valid WARC or HTTP."""


def escape_uri(uri: str) -> str:
    """Percent-encode the characters that could break out of a header line."""
    return UNSAFE_URI_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", uri)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return (2 * LINE_END).join([header, block, b""])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped file, lowercasing field names."""
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                yield fields, _read_block(
                    stream, parse_unsigned_int(fields.get("content-length"))
                )
            elif line.strip():
                raise MalformedRecordError("no record starts here")
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("damaged compression") from error


def parse_unsigned_int(value: str | None) -> int | None:
    """Parse an unsigned integer of up to 18 digits, returning None for any other value."""
    return int(value) if value and value.isdecimal() and len(value) < 19 else None


def format_response(payload: bytes, media_type: str, chunk_bytes: int) -> bytes:
    """Serialize an HTTP 200 response, using chunked encoding if the payload exceeds ``chunk_bytes``."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\n".encode()
    if len(payload) <= chunk_bytes:
        return b"%bContent-Length: %d\r\n\r\n%b" % (header, len(payload), payload)
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    framed_chunks = [b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]]
    return b"".join([header, b"Transfer-Encoding: chunked\r\n\r\n", *framed_chunks])


def extract_response_payload(message: bytes) -> bytes:
    """Return an HTTP message body with chunked framing removed. Content-Encoding is not decoded."""
    header_end = HEADER_END_PATTERN.search(message)
    if not header_end:
        raise MalformedRecordError("HTTP headers do not end")
    if not CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, position = [], header_end.end()
    while chunk_start := CHUNK_START_PATTERN.match(message, position):
        size = int(chunk_start[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunk_end = CHUNK_END_PATTERN.match(
            message, min(chunk_start.end() + size, len(message))
        )
        if not chunk_end:
            break
        chunks.append(message[chunk_start.end() : chunk_end.start()])
        position = chunk_end.end()
    raise MalformedRecordError("broken chunk framing")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    for line in stream:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return fields
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip(" \t")
    raise MalformedRecordError("record is cut short")


def _read_block(stream: BinaryIO, length: int | None) -> bytes:
    if length is None:
        raise MalformedRecordError("record has no length")
    chunks = []
    while length:
        chunks.append(stream.read(min(length, READ_BYTES)))
        if not chunks[-1]:
            raise MalformedRecordError("record is cut short")
        length -= len(chunks[-1])
    return b"".join(chunks)
