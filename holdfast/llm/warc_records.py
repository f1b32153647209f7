"""Parse and serialize individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_BYTES = 1 << 20


class MalformedRecord(ValueError):
    """Raised when the next record in a stream is invalid or truncated."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize header fields and a content block as a complete WARC record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict with lowercase keys, skipping the first line."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def declared_length(fields: Mapping[str, str]) -> int | None:
    """Return the Content-Length, or None if it is missing, invalid or longer than 18 digits."""
    length = fields.get("content-length", "")
    return int(length) if length.isdecimal() and len(length) <= 18 else None


def read_header(stream: BinaryIO) -> bytes | None:
    """Read the next record's header, including its trailing blank line. Return None at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedRecord(f"expected a record, found {line[:40]!r}")
    lines = [line]
    while lines[-1] not in (b"\r\n", b"\n"):
        lines.append(stream.readline())
        if not lines[-1]:
            raise MalformedRecord("the stream ends inside a header")
    return b"".join(lines)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block following a header in chunks of up to 1 MiB."""
    if (remaining := declared_length(fields)) is None:
        raise MalformedRecord("a header has no usable Content-Length")
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise MalformedRecord("the stream ends inside a content block")
        remaining -= len(chunk)
        yield chunk
