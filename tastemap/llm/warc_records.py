"""Serialization and fault-tolerant parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + rb"|WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[!-9;-~]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)++)\r\n"
)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_INFLATE_CHUNK_BYTES = 16 << 10


class Record(NamedTuple):
    """A WARC record with lowercase header names. If gzipped, ``start`` and ``end`` refer to the enclosing member."""

    start: int
    end: int
    headers: dict[str, str]
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record. ``damage`` describes the first validation failure."""

    start: int
    end: int
    damage: str


class _CorruptRecordError(ValueError):
    pass


def serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Headers set to None are omitted."""
    headers = headers | {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def format_sha1_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def recover_records(
    data: bytes, max_member_bytes: int, inflated: bool = False
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive, which together cover every byte.

    After a validation failure, parsing resumes at the next gzip member or WARC version line that passes all checks.
    """
    offset, corrupt_range = 0, None
    while offset < len(data):
        try:
            if data.startswith(_GZIP_MAGIC, offset) and not inflated:
                content, end = _inflate(data, offset, max_member_bytes)
                items = recover_records(content, max_member_bytes, inflated=True)
            else:
                record = _parse_record(data, offset)
                items, end = [record], record.end
        except _CorruptRecordError as error:
            next_match = _RECORD_START_PATTERN.search(data, offset + 1)
            end = next_match.start() if next_match else len(data)
            corrupt_range = (
                corrupt_range._replace(end=end)
                if corrupt_range
                else CorruptRange(offset, end, str(error))
            )
        else:
            if corrupt_range:
                yield corrupt_range
            yield from (item._replace(start=offset, end=end) for item in items)
            corrupt_range = None
        offset = end
    if corrupt_range:
        yield corrupt_range


def _inflate(data: bytes, start: int, max_bytes: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``start``, verify its checksum and length, and return its content and end offset."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    content = bytearray()
    offset = start
    while not decompressor.eof:
        chunk = data[offset : offset + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("oversized gzip member")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(data: bytes, start: int) -> Record:
    header_match = _HEADER_PATTERN.match(data, start)
    if not header_match:
        raise _CorruptRecordError("no record header")
    lines = re.sub(r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = [
        (name.lower(), value.strip())
        for name, value in (line.split(":", 1) for line in lines)
    ]
    headers = dict(fields)
    names = [name for name, _ in fields]
    # A truncated header can merge with the next record's header, producing duplicate fields.
    if any(names.count(name) != 1 for name in _REQUIRED_HEADERS) or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise _CorruptRecordError("bad mandatory field")
    end = header_match.end() + int(headers["content-length"])
    if not data.startswith(_BLANK_LINE, end):
        raise _CorruptRecordError("wrong content length")
    payload = block = data[header_match.end() : end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    # WARC writers disagree on what the payload digest covers, so verify it only when there is no block digest.
    should_verify_payload = (
        headers["warc-type"] == "response"
        and not {"warc-block-digest", "warc-truncated"} & headers.keys()
    )
    if should_verify_payload and not _digest_matches(
        headers.get("warc-payload-digest", ""), payload
    ):
        raise _CorruptRecordError("wrong payload digest")
    return Record(start, end + len(_BLANK_LINE), headers, payload)


def _digest_matches(digest_header: str, content: bytes) -> bool:
    """Check ``content`` against a base32 or hex digest. Return True for a missing digest or unknown algorithm."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
