"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record.

Headers are parsed eagerly and the content block is read lazily. An unread block is skipped with a
seek, using its content length in an uncompressed file, or the member size from the gzip extra field
``sl`` (skip lengths) in a compressed one. Only members without that field have to be decompressed
to find their end.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with a 12-byte extra field: "sl", the member size and the uncompressed record size.
_MEMBER_HEAD = "<10s6sII"
_MEMBER_HEAD_BYTES = struct.calcsize(_MEMBER_HEAD)
_WITH_EXTRA = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff"
_SKIP_LENGTHS = b"\x0c\0sl\x08\0"
_BLANK_LINE = b"\r\n\r\n"
_HEAD_STEP, _BLOCK_STEP = 1024, 256 << 10
_MAX_HEAD_BYTES = 1 << 20
_HTTP_HEAD_END = re.compile(rb"\n\r?\n|\Z")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[ \t]*chunked")
_CHUNK_HEAD = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?\r?\n")


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialise a record, omitting None headers and percent-encoding control characters in values."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        f"{name}: {_escape_control_chars(value)}"
        for name, value in fields.items()
        if value is not None
    )
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    if not compress:
        return record
    deflater = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
    body = deflater.compress(record) + deflater.flush()
    body += struct.pack("<II", zlib.crc32(record), len(record))
    size = _MEMBER_HEAD_BYTES + len(body)
    return (
        struct.pack(_MEMBER_HEAD, _WITH_EXTRA, _SKIP_LENGTHS, size, len(record)) + body
    )


def _escape_control_chars(value: object) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value))


class WarcRecord:
    """A WARC record at a given file offset, with ``headers`` keyed by lowercase name.

    Raises ``ValueError`` if the file is truncated or the data is not a valid WARC record.
    """

    def __init__(self, source: BinaryIO, offset: int) -> None:
        self.offset = offset
        self._source = source
        self._position = offset
        self._data = bytearray()
        source.seek(offset)
        prefix = source.read(_MEMBER_HEAD_BYTES).ljust(_MEMBER_HEAD_BYTES)
        source.seek(offset)
        gzip_header, extra, size, _ = struct.unpack(_MEMBER_HEAD, prefix)
        is_compressed = gzip_header.startswith(_GZIP_MAGIC)
        self._inflater = (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if is_compressed else None
        )
        self._member_size = (
            size
            if is_compressed and gzip_header[3] & 4 and extra == _SKIP_LENGTHS
            else None
        )

        while (header_end := self._data.find(_BLANK_LINE)) < 0 and len(
            self._data
        ) < _MAX_HEAD_BYTES:
            self._data += self._more(_HEAD_STEP)
        if header_end < 0 or not self._data.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {offset}")
        header_text = re.sub(
            r"\r\n[ \t]+", " ", self._data[:header_end].decode(errors="replace")
        )
        fields = (line.partition(":") for line in header_text.split("\r\n")[1:])
        self.headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError(f"the record at byte {offset} has no valid length")
        self._block_start = header_end + len(_BLANK_LINE)
        self._block_end = self._block_start + int(self.headers["content-length"])

    def payload(self) -> bytes:
        """Return the content block, or only its body if it is an HTTP message."""
        while (remaining := self._block_end - len(self._data)) > 0:
            self._data += self._more(min(remaining, _BLOCK_STEP))
        if self._inflater:
            self._member_size = self._finish_member()
        block = bytes(self._data[self._block_start : self._block_end])
        if self.headers.get("content-type", "").startswith("application/http"):
            return _extract_http_body(block)
        return block

    def end(self) -> int:
        """Return the offset of the next record. The payload cannot be read after this call."""
        if self._inflater is None:
            return self.offset + self._block_end + len(_BLANK_LINE)
        return self.offset + (self._member_size or self._finish_member())

    def _finish_member(self) -> int:
        """Decompress the rest of the gzip member, verifying its checksum, and return its size."""
        remaining = self._block_end + len(_BLANK_LINE) - len(self._data)
        while remaining >= 0 and not self._inflater.eof:
            remaining -= len(self._more(16 * _HEAD_STEP))
        if remaining < 0:
            raise ValueError(
                f"the gzip member at byte {self.offset} holds more than one record"
            )
        return self._position - len(self._inflater.unused_data) - self.offset

    def _more(self, num_bytes: int) -> bytes:
        data = self._source.read(num_bytes)
        if not data or (self._inflater and self._inflater.eof):
            raise ValueError(f"the record at byte {self.offset} is cut off")
        self._position += len(data)
        try:
            return self._inflater.decompress(data) if self._inflater else data
        except zlib.error as exc:
            raise ValueError(
                f"the record at byte {self.offset} is damaged: {exc}"
            ) from exc


def _extract_http_body(message: bytes) -> bytes:
    """Return the HTTP body, decoding chunked transfer encoding up to any truncation.

    Some crawlers de-chunk the body but keep the ``Transfer-Encoding`` header; such a body is
    returned unchanged.
    """
    body_start = _HTTP_HEAD_END.search(message).end()
    body = message[body_start:]
    if not (_CHUNKED.search(message, 0, body_start) and _CHUNK_HEAD.match(body)):
        return body
    chunks, position = [], 0
    while (chunk_header := _CHUNK_HEAD.match(body, position)) and (
        size := int(chunk_header[1], 16)
    ):
        position = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : position])
    return b"".join(chunks)


def records(source: BinaryIO, start: int, end: int) -> Iterator[WarcRecord]:
    """Yield the records between two record boundaries. Each is valid until the iterator advances."""
    while start < end:
        record = WarcRecord(source, start)
        yield record
        start = record.end()
        if start > end:
            raise ValueError(f"the record at byte {record.offset} is cut off")
