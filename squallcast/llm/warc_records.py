"""Serialization and parsing of WARC 1.1 response and revisit records, and formatting of their CDXJ index lines."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header, since WARC has no standard field for the source row's ID.
_PAGE_ID_FIELD = "WARC-Page-ID"
_UNKNOWN_URL = "urn:unknown"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_SCAN_BLOCK_BYTES = 1 << 16
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)[^\r\n]*\r\n")


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have no ``payload`` and use the digest declared in their headers."""

    record_id: str | None
    record_type: str | None
    page_id: int | None
    url: str | None
    captured_at: str | None
    refers_to_record: str | None
    payload: bytes | None
    payload_digest: str | None


RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, refers_to_record string, "
    "payload binary, payload_digest string"
)


def encode_base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def format_record(
    page_id: int | None,
    url: str | None,
    date: str,
    digest: str,
    payload: bytes | None,
    original_id: int | None,
) -> bytes:
    """Serialize a gzipped response record, or a revisit of page ``original_id``'s response if ``payload`` is None."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + _BLANK_LINE
        + (payload or b"")
    )
    headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _build_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if payload is None else None,
        "WARC-Refers-To": (
            _build_record_id(original_id, digest) if payload is None else None
        ),
        _PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP_WINDOW
    )


def format_index_line(
    url: str | None, date: str, digest: str, filename: str, offset: int, length: int
) -> str:
    """Format a record's CDXJ index line, keyed by a SURT-style URL so that lines sort by domain."""
    host, _, url_path = (
        _format_target_uri(url)
        .lower()
        .partition("#")[0]
        .split("//", 1)[-1]
        .partition("/")
    )
    entry = {
        "url": _format_target_uri(url),
        "digest": f"sha1:{digest}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{','.join(reversed(host.split('.')))})/{url_path} {''.join(filter(str.isdigit, date))} {json.dumps(entry)}\n"


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped record. Raises ``ValueError`` on truncation or a payload digest mismatch."""
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, _GZIP_WINDOW)
        except zlib.error as error:
            raise ValueError(f"The record cannot be decompressed: {error}") from error
    headers, remainder = _split_headers(data)
    content_length = int(headers.get("content-length", -1))
    if not data.startswith(b"WARC/") or not 0 <= content_length <= len(remainder):
        raise ValueError("Not a whole WARC record")
    if remainder[content_length:].lstrip().startswith(b"WARC/"):
        raise ValueError("Several records are compressed or indexed as one")
    record_type = headers.get("warc-type")
    payload = remainder[:content_length]
    algorithm, _, declared = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    digest = (
        (encode_base32(bytes.fromhex(declared)) if len(declared) == 40 else declared)
        if algorithm == "SHA1"
        else None
    )
    if record_type == "revisit":
        payload = None
    else:
        http_headers, body = (
            _split_headers(payload)
            if "application/http" in headers.get("content-type", "")
            else ({}, payload)
        )
        payload = (
            _decode_chunked_body(body)
            if "chunked" in http_headers.get("transfer-encoding", "").lower()
            else body
        )
        # Crawlers differ on whether the digest includes the chunked encoding's size lines, so accept either form.
        computed_digest = encode_base32(hashlib.sha1(payload).digest())
        if digest not in (None, computed_digest) and digest != encode_base32(
            hashlib.sha1(body).digest()
        ):
            raise ValueError("The payload does not match its digest")
        digest = computed_digest
    page_id = headers.get(_PAGE_ID_FIELD.lower(), "")
    url = headers.get("warc-target-uri")
    return Record(
        record_id=headers.get("warc-record-id"),
        record_type=record_type,
        page_id=int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        url=None if url == _UNKNOWN_URL else url,
        captured_at=headers.get("warc-date"),
        refers_to_record=headers.get("warc-refers-to"),
        payload=payload,
        payload_digest=digest,
    )


def scan_records(
    read: Callable[[int, int], bytes], start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset and size of each record in an unindexed archive. ``read`` takes an offset and a size.

    The end of a corrupt record cannot be determined, so the scan stops there. Its first block is yielded as the
    final range so that parsing it reports the error.
    """
    while start < end:
        size = _record_size(
            read(pos, min(_SCAN_BLOCK_BYTES, end - pos))
            for pos in range(start, end, _SCAN_BLOCK_BYTES)
        )
        if size is None or start + size > end:
            yield start, min(_SCAN_BLOCK_BYTES, end - start)
            return
        yield start, size
        start += size


def _record_size(blocks: Iterator[bytes]) -> int | None:
    """Return the size of the first record in ``blocks``, or None if it cannot be determined."""
    first_block = next(blocks)
    if first_block.startswith(b"WARC/"):
        headers, remainder = _split_headers(first_block)
        length = headers.get("content-length", "")
        return (
            len(first_block) - len(remainder) + int(length) + len(_BLANK_LINE)
            if length.isdecimal()
            else None
        )
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    size = 0
    for block in chain([first_block], blocks):
        try:
            decompressor.decompress(block)
        except zlib.error:
            break
        size += len(block)
        if decompressor.eof:
            return size - len(decompressor.unused_data)
    return None


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and the remaining bytes."""
    header_bytes, _, remainder = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, remainder


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, pos = [], 0
    while (match := _CHUNK_SIZE_PATTERN.match(body, pos)) and (
        size := int(match[1], 16)
    ):
        pos = min(match.end() + size, len(body))
        chunks.append(body[match.end() : pos])
    return b"".join(chunks) if chunks or match else body


def _build_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:sha1:{digest}#{page_id}').urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else _UNKNOWN_URL
    )
