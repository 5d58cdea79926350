"""Serialization and bounded-memory streaming reads of WARC 1.1 (ISO 28500) records stored as gzip members."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_READ_BYTES = 1 << 16
_MAX_LINE_BYTES = 1 << 24


class Record(NamedTuple):
    """A WARC record parsed from the gzip member at byte ``offset``. Header field names are lowercased.

    If the record wraps an HTTP message, ``http`` holds its headers and ``payload`` its body, with any chunked
    encoding removed. ``problem`` is the parsing or validation error message, or ``None`` for a valid record.
    """

    offset: int
    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes | None
    problem: str | None


class _FramingError(ValueError):
    """Raised when a gzip member cannot be parsed as WARC records."""


def format_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the WARC ``sha1:<base32>`` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a base32 or hex ``algorithm:value`` digest into its algorithm and bytes, or raise ``ValueError``."""
    name, _, value = labelled_digest.partition(":")
    algorithm = hashlib.new(name.lower().replace("-", ""))
    if not algorithm.digest_size:
        raise ValueError(f"{name} has no fixed length")
    value = value.rstrip("=")
    if len(value) == 2 * algorithm.digest_size:
        return algorithm.name, bytes.fromhex(value)
    return algorithm.name, base64.b32decode(
        value + "=" * (-len(value) % 8), casefold=True
    )


def compress_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, adding the content length and block digest headers."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_fields.items())]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A corrupt gzip member yields a record with ``problem`` set, and reading resumes at the next member.
    """
    member_reader = _GzipMemberReader(stream)
    while member_reader.advance():
        decompressed = io.BufferedReader(member_reader)
        try:
            while decompressed.peek(1):
                fields, block = _read_framed_record(decompressed, max_record_bytes)
                # Peek so that zlib verifies the member's checksum before the record is yielded.
                decompressed.peek(1)
                yield _verify_record(member_reader.offset, fields, block)
        except (_FramingError, zlib.error) as error:
            yield Record(member_reader.offset, {}, {}, None, str(error))
            member_reader.skip_damage()
        finally:
            decompressed.detach()


class _GzipMemberReader(io.RawIOBase):
    """Reader that decompresses one gzip member at a time, returning EOF at its end until ``advance`` is called."""

    def __init__(self, stream: BinaryIO) -> None:
        self.offset = 0
        self._stream = stream
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def advance(self) -> bool:
        """Advance to the next member. Return ``False`` if the stream is exhausted."""
        self._pending = self._pending or self._stream.read(_READ_BYTES)
        self.offset, self._inflater = self._stream.tell() - len(
            self._pending
        ), zlib.decompressobj(_GZIP_WBITS)
        return bool(self._pending)

    def skip_damage(self) -> None:
        """Scan forward from the current member's offset to the next member that starts with a WARC record."""
        position = self.offset + 1
        while True:
            self._stream.seek(position)
            self._pending = self._stream.read(_READ_BYTES)
            if not self._pending or _starts_record(self._pending):
                return
            magic_offset = self._pending.find(_GZIP_MAGIC, 1)
            position += (
                magic_offset
                if magic_offset > 0
                else max(len(self._pending) - len(_GZIP_MAGIC), 1)
            )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._pending or self._stream.read(_READ_BYTES)
            data = self._inflater.decompress(compressed, len(buffer))
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise _FramingError("the archive ends inside a gzip member")
        return 0


def _starts_record(compressed: bytes) -> bool:
    try:
        return zlib.decompressobj(_GZIP_WBITS).decompress(compressed, 5) == b"WARC/"
    except zlib.error:
        return False


def _read_framed_record(
    stream: io.BufferedReader, max_record_bytes: int
) -> tuple[dict[str, str], bytes]:
    """Read one record. Only ``Content-Length`` delimits its block, which may contain any bytes, even WARC records."""
    if not stream.readline(_MAX_LINE_BYTES).startswith(b"WARC/"):
        raise _FramingError("no WARC version line")
    fields = _read_fields(stream)
    length = parse_content_length(fields.get("content-length"))
    if length is None:
        raise _FramingError("no valid Content-Length")
    if length > max_record_bytes:
        raise _FramingError(f"a record of {length} bytes is over the limit")
    block = stream.read(length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _FramingError("the block does not end where Content-Length says")
    return fields, block


def parse_content_length(value: str | None) -> int | None:
    """Parse a ``Content-Length`` value, returning ``None`` if it is missing or invalid."""
    return int(value) if value and value.isdecimal() and len(value) < 19 else None


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip(" \t")
    return fields


def _verify_record(offset: int, fields: dict[str, str], block: bytes) -> Record:
    http_headers, body = {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        message = io.BytesIO(block)
        message.readline()
        http_headers = _read_fields(message)
        body = message.read()
    payload = (
        _decode_chunked_body(body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else body
    )
    digest_inputs = {"warc-block-digest": [block]}
    # Skip the payload digest for revisit, truncated and segmented records, as it covers bytes they don't contain.
    if fields.get("warc-type") != "revisit" and fields.keys().isdisjoint(
        {"warc-truncated", "warc-segment-number"}
    ):
        # The spec hashes the de-chunked payload, but many crawlers hash the raw body, so accept either.
        digest_inputs["warc-payload-digest"] = [payload, body]
    mismatches = [
        name
        for name, candidates in digest_inputs.items()
        if name in fields and not _digest_matches(fields[name], candidates)
    ]
    return Record(
        offset,
        fields,
        http_headers,
        payload,
        f"{mismatches[0]} does not match" if mismatches else None,
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Undo HTTP's chunked coding. A body that is no whole run of chunks, such as one already joined, stays as it is."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEAD.match(body, position):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[chunk_header.end() : end])
        position = end + 2
    return body


def _digest_matches(labelled_digest: str, candidates: list[bytes]) -> bool:
    try:
        algorithm, expected_digest = parse_digest(labelled_digest)
    except ValueError:
        return False
    return any(
        hashlib.new(algorithm, data).digest() == expected_digest for data in candidates
    )
