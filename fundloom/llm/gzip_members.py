"""Read a gzip file one member at a time, so that a corrupt member does not affect the others."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

# Every member starts with the gzip magic number followed by the deflate compression method ID.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 14


class GzipMemberStream(io.RawIOBase):
    """Stream of decompressed members from offset ``start`` until EOF or the first corrupt member.

    On corruption, ``damage`` holds the error message, and ``is_suspect`` is true from the first
    byte salvaged from that member.
    """

    def __init__(self, source: BinaryIO, start: int):
        self.member_start, self.is_suspect = start, False
        self.damage: str | None = None
        self._source, self._pieces, self._unread = (
            source,
            self._inflate(),
            memoryview(b""),
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if not self._unread:
            self._unread = memoryview(next(filter(None, self._pieces), b""))
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size

    def next_sound_member(self) -> int | None:
        """Return the offset of the first valid member after the corrupt one, or ``None``."""
        return _find_valid_member(self._source, self.member_start + 1)

    def _inflate(self) -> Iterator[bytes]:
        while first_chunk := _read_chunk(self._source, self.member_start):
            if padding := len(first_chunk) - len(first_chunk.lstrip(b"\0")):
                self.member_start += padding
                continue
            member = _Member(self._source, self.member_start)
            yield from member.pieces()
            if member.damage:
                self.damage, self.is_suspect = member.damage, True
                yield member.salvage
                return
            self.member_start = member.end


class _Member:
    """A gzip member. Consuming ``pieces`` sets its ``end`` offset, or ``damage`` on failure."""

    def __init__(self, source: BinaryIO, start: int):
        self.end = start
        self.damage = None
        self.salvage = b""
        self._source = source

    def pieces(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        snapshot = None
        while chunk := _read_chunk(self._source, self.end):
            try:
                yield decompressor.decompress(chunk)
            except zlib.error as error:
                self.damage = str(error)
                self.salvage = _inflate_until_error(
                    snapshot or zlib.decompressobj(_GZIP_WBITS), chunk
                )
                return
            self.end += len(chunk) - len(decompressor.unused_data)
            if decompressor.eof:
                return
            snapshot = decompressor.copy()
        self.damage = "the file ends within a member"


def is_gzipped(filename: str, source: BinaryIO) -> bool:
    """Check for a gzip header, or a ``.gz`` name and a valid later member. Rewinds ``source``."""
    has_magic = _read_chunk(source, 0).startswith(_GZIP_MAGIC)
    is_gzip = has_magic or (
        filename.endswith(".gz") and _find_valid_member(source, 0) is not None
    )
    source.seek(0)
    return is_gzip


def _find_valid_member(source: BinaryIO, start: int) -> int | None:
    while len(chunk := _read_chunk(source, start)) >= len(_GZIP_MAGIC):
        if (magic_offset := chunk.find(_GZIP_MAGIC)) < 0:
            start += len(chunk) - len(_GZIP_MAGIC) + 1
            continue
        member = _Member(source, start + magic_offset)
        if sum(map(len, member.pieces())) and not member.damage:
            return start + magic_offset
        start += magic_offset + 1
    return None


def _inflate_until_error(decompressor, chunk: bytes) -> bytes:
    """Decompress ``chunk`` byte by byte until an error; a single call would lose partial output."""
    recovered = bytearray()
    with suppress(zlib.error):
        for offset in range(len(chunk)):
            recovered += decompressor.decompress(chunk[offset : offset + 1])
    return bytes(recovered)


def _read_chunk(source: BinaryIO, start: int) -> bytes:
    source.seek(start)
    return source.read(_CHUNK_BYTES)
