"""Format and parse WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\A|\r?\n)([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_URL_PARTS_PATTERN = re.compile(r"[^:]*://(?:www\.)?([^/?#]*)/?([^#]*)")


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, payload)`` for each record, with lowercased header names.

    For HTTP messages, the payload is the body with chunked transfer encoding removed and content
    encoding left intact. For other records, it is the content block.
    """
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("expected the start of a WARC record")
        headers = _parse_headers(stream)
        length = int(headers.get("content-length", ""))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("a WARC record is cut off")
        if headers.get("content-type", "").startswith("application/http"):
            block = _extract_http_body(block)
        yield headers, block


def _extract_http_body(message: bytes) -> bytes:
    body_start = _HTTP_HEADER_END_PATTERN.search(message).end()
    body = message[body_start:]
    return (
        _decode_chunked(body)
        if _CHUNKED_ENCODING_PATTERN.search(message, 0, body_start)
        else body
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it lacks valid chunk framing.

    Some crawlers decode the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return body


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def format_index_line(captured_at: datetime, fields: Mapping[str, object]) -> bytes:
    """Format a CDXJ line with a SURT-style key (host reversed), so a site's URLs sort together."""
    key = str(fields["url"]).lower()
    if parts := _URL_PARTS_PATTERN.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(fields)}\n".encode()


def parse_index(stream: BinaryIO) -> Iterator[dict]:
    """Yield the JSON fields of each CDXJ line, skipping metadata lines and lines without JSON."""
    for line in stream:
        fields = line.split(b" ", 2)[-1]
        if fields.startswith(b"{") and not line.startswith(b"!"):
            yield json.loads(fields)
