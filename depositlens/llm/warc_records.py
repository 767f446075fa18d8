"""Serialise WARC 1.1 records and parse them from a byte stream."""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Values defined by the WARC 1.1 standard.
_WARC_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 << 20
_COPY_BUFFER_BYTES = 1 << 20


class WarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


def build_page_record(page: Mapping, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record if `refers_to` is set."""
    digest = page["digest"]
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += f"Content-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], digest, None) if is_revisit else None
        ),
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        ["\r\n".join([_WARC_VERSION, *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _make_record_id(page_id: int | None, digest: bytes, copy_id: int | None) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest.hex()}/{copy_id}').urn}>"
    )


def split_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields, keyed by lower-case name, and its bytes in bounded chunks.

    Record boundaries are determined only by Content-Length, since the content may itself look like
    WARC. Callers must exhaust a record's chunks before advancing to the next record.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.strip():
            header = _read_header(line, stream)
            fields = _parse_fields(header)
            if not fields.get("content-length", "").isdecimal():
                raise WarcError("a record has no valid Content-Length")
            yield fields, _iter_record_chunks(
                header, stream, int(fields["content-length"])
            )


def _read_header(line: bytes, stream: BinaryIO) -> bytes:
    if not line.startswith(b"WARC/"):
        raise WarcError(f"expected a record, found {line[:40]!r}")
    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise WarcError("a record's header does not end")
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    text = header.decode("utf-8", "replace").replace("\r\n", "\n")
    unfolded = text.replace("\n ", " ").replace("\n\t", " ")
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _iter_record_chunks(
    header: bytes, stream: BinaryIO, remaining: int
) -> Iterator[bytes]:
    yield header
    while remaining:
        chunk = stream.read(min(remaining, _COPY_BUFFER_BYTES))
        if not chunk:
            raise WarcError("a record is shorter than its Content-Length")
        remaining -= len(chunk)
        yield chunk
    yield _BLANK_LINE


def extract_payload(fields: Mapping[str, str], chunks: Iterator[bytes]) -> bytes:
    """Return a record's content, stripping the HTTP header if present."""
    _, *content, _ = chunks
    block = b"".join(content)
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block
