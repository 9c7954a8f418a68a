"""Encode and decode individual records in the WARC 1.1 web archive format (ISO 28500)."""

import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_LEVEL = 4
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"


def encode_warcinfo(file_name: str, date: str) -> bytes:
    """Encode the ``warcinfo`` record that starts an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: triplint\r\nformat: WARC File Format 1.1\r\n"
    )


def encode_capture(capture: Mapping, date: str) -> bytes:
    """Encode a capture as a full response, or as a revisit with only the HTTP headers if ``original`` is set."""
    original = capture["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture["page_id"], capture["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], capture["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['size']}"
    return _encode_record(
        headers,
        http_headers.encode() + _BLANK_LINE + (b"" if original else capture["payload"]),
    )


def _record_id(*parts: object) -> str:
    """Build a deterministic record id, so task retries write the same id and revisits can reference their original."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a separate gzip member, so readers can start at any record."""
    fields = {**headers, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, _GZIP_WBITS
    )


def decode_captures(stream: BinaryIO, file_name: str) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed stream. A malformed record raises an error naming the file."""
    while version := stream.readline():
        headers = {}
        while line := stream.readline().decode(errors="replace").strip():
            field, _, value = line.partition(":")
            headers[field.lower()] = value.strip()
        if (
            not version.startswith(b"WARC/")
            or not headers.get("content-length", "").isdigit()
        ):
            raise ValueError(f"{file_name} has a record without a valid header")
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"{file_name} has a record that does not end where its header says"
            )
        if headers.get("warc-type") in ("response", "revisit"):
            is_http = headers.get("content-type", "").startswith("application/http")
            payload = block.partition(_BLANK_LINE)[2] if is_http else block
            yield {
                "record_id": headers.get("warc-record-id"),
                "record_type": headers["warc-type"],
                "page_id": (
                    int(headers["warc-page-id"]) if "warc-page-id" in headers else None
                ),
                "url": headers.get("warc-target-uri"),
                "declared_digest": headers.get("warc-payload-digest"),
                "original_id": headers.get("warc-refers-to"),
                "payload": payload if headers["warc-type"] == "response" else None,
            }
