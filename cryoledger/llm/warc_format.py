"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

GZIP_WBITS = zlib.MAX_WBITS | 16

# Exceptions that indicate a corrupt archive, as opposed to unreachable storage.
CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error)

_DOUBLE_CRLF = b"\r\n\r\n"
_MAX_HEADER_BYTES = _BYTES_PER_READ = 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARS)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_target_uri(url)} {page_id} {digest}').urn}>"


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record with no payload if ``original`` is set."""
    digest = payload_digest(payload)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _format_header("WARC/1.1", fields) + block + _DOUBLE_CRLF


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name."""
    unfolded = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").decode(errors="replace")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse_int(text: str | None) -> int | None:
    digits = (text or "").removeprefix("-")
    is_int64 = digits.isdecimal() and len(digits) < 20 and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def parse_record(record: bytes) -> dict:
    """Parse a record's page metadata and payload, recomputing size and digest except for revisits."""
    header, _, body = record.partition(_DOUBLE_CRLF)
    fields = _parse_header_fields(header)
    payload = body[: int(fields["content-length"])]
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_DOUBLE_CRLF)
        http_fields = _parse_header_fields(http_header)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(http_fields.get("content-length"))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "url": fields.get("warc-target-uri"),
        "payload": payload,
    }


def split_into_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and a separate gzip member for each record in a decompressed stream."""
    while header := _read_header(stream):
        fields = _parse_header_fields(header)
        remaining = _parse_int(fields.get("content-length"))
        if remaining is None or remaining < 0:
            raise ValueError("A record does not state its length.")
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        member_chunks = [compressor.compress(header)]
        while remaining and (chunk := stream.read(min(remaining, _BYTES_PER_READ))):
            member_chunks.append(compressor.compress(chunk))
            remaining -= len(chunk)
        if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise ValueError("A record does not end where its length says.")
        yield fields, b"".join(
            [*member_chunks, compressor.compress(_DOUBLE_CRLF), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("A record does not begin with a WARC version.")
    lines = [line]
    while line and line != b"\r\n":
        lines.append(line := stream.readline())
    return b"".join(lines)
