"""Parse and serialize individual WARC records, and decode the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"
# Bodies that decompress beyond this limit are reported as malformed to avoid exhausting task memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


class MalformedRecord(ValueError):
    """Raised when a record cannot be parsed or its payload cannot be decoded."""


class Message(NamedTuple):
    """A WARC record or HTTP response: a start line, headers in their original order and case, and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )


def parse_message(data: bytes) -> Message:
    header_bytes, *body = _HEADER_END.split(data, maxsplit=1)
    try:
        header_text = header_bytes.decode()
    except UnicodeDecodeError:
        header_text = header_bytes.decode("latin-1")
    first_line, *lines = _HEADER_CONTINUATION.sub(
        " ", header_text.replace("\r\n", "\n")
    ).split("\n")
    headers = [line.split(":", 1) for line in lines if ":" in line]
    return Message(
        first_line,
        [(name.strip(" \t"), value.strip(" \t")) for name, value in headers],
        b"".join(body),
    )


def get_content_length(record: Message) -> int | None:
    length = record.get("Content-Length") or ""
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming its body to the declared Content-Length."""
    record = parse_message(data)
    length = get_content_length(record)
    if not record.first_line.startswith("WARC/") or length is None:
        raise MalformedRecord("not a WARC record")
    if len(record.body) < length:
        raise MalformedRecord("the block is shorter than its Content-Length")
    return record._replace(body=record.body[:length])


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding Content-Length."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers if value),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(
        [
            "\r\n".join(line.replace("\r", "%0D") for line in lines).encode(),
            RECORD_END,
            block,
            RECORD_END,
        ]
    )


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(expected_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a base32 or hex digest. Return None for a missing digest or unknown algorithm."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def decode_http_body(response: Message) -> bytes:
    """Return the dechunked and decompressed body of an HTTP response.

    Crawlers often store a decoded body with the original headers, so each step is applied only if
    the body appears to be encoded.
    """
    body = response.body
    if "chunked" in (
        response.get("Transfer-Encoding") or ""
    ).lower() and _CHUNK_SIZE.match(body):
        chunks, position = [], 0
        while (chunk_header := _CHUNK_SIZE.match(body, position)) and (
            size := int(chunk_header[1], 16)
        ):
            position = min(chunk_header.end() + size, len(body))
            chunks.append(body[chunk_header.end() : position])
        body = b"".join(chunks)
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding not in ("identity", "gzip", "x-gzip", "deflate"):
        raise MalformedRecord(f"unsupported content encoding {encoding}")
    return (
        _decompress(body)
        if encoding != "identity" and body.startswith((b"\x1f\x8b", b"\x78"))
        else body
    )


def _decompress(body: bytes) -> bytes:
    try:
        decompressed = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
            body, MAX_DECOMPRESSED_BYTES + 1
        )
    except zlib.error as error:
        raise MalformedRecord("the compressed body is damaged") from error
    if len(decompressed) > MAX_DECOMPRESSED_BYTES:
        raise MalformedRecord(
            f"the body unpacks to over {MAX_DECOMPRESSED_BYTES} bytes"
        )
    return decompressed
