"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from tierhouse.llm.files import DamagedFile

# Profile URI that the WARC standard defines for revisits with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"

_BLANK_LINE = b"\r\n\r\n"


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def sha1_base32(content: bytes) -> str:
    return encode_base32(hashlib.sha1(content).digest())


def format_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters in a URL, or return ``about:blank`` if it is missing."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_http_header(content_type: str, payload_bytes: int) -> bytes:
    return (
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {payload_bytes}".encode()
        + _BLANK_LINE
    )


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and content block."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise DamagedFile(f"expected a record, found {version[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise DamagedFile("a record does not state its length")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise DamagedFile(f"the record {fields.get('warc-record-id')} is cut short")
        yield fields, block
