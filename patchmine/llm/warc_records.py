"""Read and write web archive records (WARC 1.1, ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """A record could not be read or failed validation. The message gives the reason."""


def digest(data: bytes) -> str:
    """Return the digest in the conventional WARC format: ``sha1:`` followed by uppercase Base32."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def message(start_line: str, fields: Mapping[str, object], body: bytes = b"") -> bytes:
    """Serialize a WARC or HTTP message: start line, header fields, blank line and body. Null fields are omitted."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding headers for the block's length and digest."""
    block_headers = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    return zlib.compress(
        message("WARC/1.1", {**fields, **block_headers}, block) + _BLANK_LINE,
        level,
        _GZIP_FRAMING,
    )


def iter_gzip_members(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, int, bytes | CorruptRecordError]]:
    """Yield the offset, compressed length and content of each member, decompressing in chunks in a single pass.

    If a member is corrupt, truncated or larger than ``max_bytes``, an error is yielded in place of its content and
    reading resumes at the next gzip header.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        content = bytearray()
        end = offset
        error = "the gzip member is cut off"
        try:
            while pending:
                end += len(pending)
                decompressed = decompressor.decompress(pending)
                if len(content) <= max_bytes:
                    content += decompressed
                pending = b"" if decompressor.eof else stream.read(_CHUNK_BYTES)
        except zlib.error:
            error = "the gzip member is corrupt"
        if decompressor.eof:
            pending = decompressor.unused_data
            end -= len(pending)
            error = (
                f"the record is larger than {max_bytes} bytes"
                if len(content) > max_bytes
                else None
            )
        else:
            pending = b""
            end = _seek_next_member(stream, offset + 1)
        yield offset, end - offset, (
            CorruptRecordError(error) if error else bytes(content)
        )
        offset = end


def parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a record into WARC fields, HTTP fields and payload, validating its length and digests.

    Field names are lowercased. If the block is not an HTTP message, the entire block is the payload.
    """
    if not content.startswith(b"WARC/"):
        raise CorruptRecordError("the member is no WARC record")
    fields, rest = _split_message(content)
    length = parse_int64(fields.get("content-length"))
    if length is None or length < 0 or rest[length:] != _BLANK_LINE:
        raise CorruptRecordError("Content-Length does not frame the block")
    block = rest[:length]
    _verify_digest(block, fields.get("warc-block-digest"), "block")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = _split_message(block) if is_http else ({}, block)
    if fields.get("warc-type") != "revisit":
        _verify_digest(
            payload,
            fields.setdefault("warc-payload-digest", digest(payload)),
            "payload",
        )
    return fields, http_fields, payload


def parse_int64(text: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer. Return None if it is missing, invalid or out of range."""
    try:
        number = int(text)
    except (TypeError, ValueError):
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def _split_message(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def _verify_digest(data: bytes, expected: str | None, part: str) -> None:
    if expected is None:
        return
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in _ALGORITHMS:
        raise CorruptRecordError(f"the {part} digest is of an unknown kind")
    actual = hashlib.new(algorithm, data).digest()
    if value != actual.hex() and value.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("="):
        raise CorruptRecordError(f"the {part} digest does not match")


def _seek_next_member(stream: BinaryIO, position: int) -> int:
    """Seek to the first gzip header at or after ``position``, or to EOF if there is none, and return the offset."""
    while True:
        stream.seek(position)
        chunk = stream.read(_CHUNK_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < _CHUNK_BYTES:
            return stream.seek(
                position + (magic_index if magic_index >= 0 else len(chunk))
            )
        position += len(chunk) - len(_GZIP_MAGIC) + 1
