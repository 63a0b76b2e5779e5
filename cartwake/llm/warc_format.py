"""Encode and decode WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Standard profile URI for a revisit whose payload is identical to the referenced record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Maps each column stored as text to its WARC header field. The page id is a custom extension.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_GZIP_MAGIC = b"\x1f\x8b"


class WarcError(ValueError):
    """Raised when an archive is truncated, is malformed, or fails digest verification."""


def encode_record(record: dict) -> bytes:
    """Serialize a record, recomputing its content length and block digest.

    A revisit's block contains only the HTTP headers.
    """
    block = record["http_head"] + (record["payload"] or b"")
    fields = {
        field: _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), str(record[column])
        )
        for column, field in _HEADER_FIELDS.items()
        if record[column] is not None
    }
    if record["record_type"] == REVISIT:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = _format_digest(
            bytes.fromhex(record["payload_digest"])
        )
    fields["WARC-Block-Digest"] = _format_digest(hashlib.sha1(block).digest())
    fields["Content-Type"] = "application/http;msgtype=response"
    fields["Content-Length"] = len(block)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def decode_records(archive: bytes) -> Iterator[dict]:
    """Yield the responses and revisits in a plain or gzipped archive, skipping other record types.

    A response's digest and size are computed from its payload. A revisit takes its digest from
    the header and has no size.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        while fields := _read_header(stream):
            block = stream.read(int(fields["content-length"]))
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError("a record does not end where its length says")
            if fields["warc-type"] in (RESPONSE, REVISIT):
                yield _parse_record(fields, block)
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise WarcError(f"Unreadable archive: {error!r}") from error


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Return the next record's header fields keyed by lowercase name, or an empty dict at EOF."""
    version = stream.readline()
    if version and not version.startswith(b"WARC/"):
        raise ValueError("a record does not start with its version")
    fields, name = {}, b""
    while line := stream.readline().rstrip(b"\r\n"):
        if line.startswith((b" ", b"\t")):
            fields[name] += b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            fields[name] = value.strip()
    if version and not fields:
        raise ValueError("a record has no header")
    return {
        key.decode().lower(): value.decode(errors="replace")
        for key, value in fields.items()
    }


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    record = {
        column: fields.get(field.lower()) for column, field in _HEADER_FIELDS.items()
    }
    record["page_id"] = record["page_id"] and int(record["page_id"])
    if _digest_to_hex(fields.get("warc-block-digest")) not in (
        None,
        hashlib.sha1(block).hexdigest(),
    ):
        raise ValueError(f"record {record['record_id']} does not match its digest")
    payload_start = _END_OF_HTTP_HEAD.search(block).end()
    if record["record_type"] == RESPONSE:
        payload = block[payload_start:]
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    else:
        payload = None
        size = None
        digest = _digest_to_hex(fields.get("warc-payload-digest"))
    payload_fields = {
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
    return record | payload_fields | {"http_head": block[:payload_start]}


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _digest_to_hex(header_value: str | None) -> str | None:
    """Convert a SHA-1 digest header to hex. Return None if it is missing or uses another algorithm."""
    algorithm, _, digest = (header_value or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        digest.lower()
        if len(digest) == 40
        else base64.b32decode(digest, casefold=True).hex()
    )
