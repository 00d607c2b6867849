"""Parsing and serialization of web archive records: legacy ARC (versions 1 and 2) and WARC 1.1."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO, NamedTuple

from fundloom.llm.gzip_members import GzipMemberStream, is_gzipped


class WarcRecord(NamedTuple):
    """A WARC record whose content block is ``http_head`` (empty if not HTTP) plus ``payload``.

    ``payload_digest`` is the hex SHA-256 of the payload; a revisit record keeps the digest of the
    omitted payload. ``truncated`` holds the truncation reason if the block is incomplete.
    """

    record_id: str | None
    record_type: str | None
    date: str | None
    target_uri: str | None = None
    ip_address: str | None = None
    content_type: str | None = None
    refers_to: str | None = None
    refers_to_uri: str | None = None
    refers_to_date: str | None = None
    truncated: str | None = None
    payload_digest: str | None = None
    http_head: bytes | None = b""
    payload: bytes | None = b""


# WARC header names for the leading text fields of WarcRecord, in field order.
_HEADERS = (
    "WARC-Record-ID",
    "WARC-Type",
    "WARC-Date",
    "WARC-Target-URI",
    "WARC-IP-Address",
    "Content-Type",
    "WARC-Refers-To",
    "WARC-Refers-To-Target-URI",
    "WARC-Refers-To-Date",
    "WARC-Truncated",
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# ARC header fields: URL, IP address, date, content type, then (version 2 only) result code,
# checksum, location, offset and file name, and finally length. Old crawlers left spaces in URLs.
_ARC_HEADER_PATTERNS = {
    version: re.compile(
        rb"(\w[\w+.-]*:.*?) (\S+) (\d{8,17}) (\S+(?:(?<=;) \S+)*)%s (\d{1,15})\r?\n"
        % extra_fields
    )
    for version, extra_fields in ((1, b""), (2, rb" \S+ \S+ \S+ \S+ \S+"))
}
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_LINE_BREAK = re.compile(r"[\r\n]")
_READ_CHUNK_BYTES = 1 << 20


@dataclass
class ParserState:
    """A parser's file ``name``, current ``offset`` and active ARC ``version``."""

    name: str
    offset: int = 0
    version: int | None = None


Parser = Callable[[ParserState, BinaryIO], Iterator[WarcRecord]]


def parse_archive(
    file_name: str, content: bytes | BinaryIO, parser: Parser
) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped archive, given as bytes or a seekable stream.

    A corrupt gzip member doesn't affect other members. Records recovered from it are marked
    ``truncated``, a metadata record reports the error, and parsing resumes at the next member.
    """
    source = io.BytesIO(content) if isinstance(content, bytes) else content
    state = ParserState(file_name)
    if not is_gzipped(file_name, source):
        yield from parser(state, source)
        return
    start = 0
    while start is not None:
        members = GzipMemberStream(source, start)
        for record in parser(state, io.BufferedReader(members)):
            if not members.is_suspect:
                yield record
            elif record.record_type != "metadata":
                yield record._replace(truncated="unspecified")
        if members.damage is None:
            return
        message = f"{file_name} is damaged at byte {members.member_start}: {members.damage}".encode()
        yield _make_unparsed_record(file_name, -1, message)._replace(
            truncated="unspecified"
        )
        start = members.next_sound_member()


def arc_records(place: ParserState, stream: BinaryIO) -> Iterator[WarcRecord]:
    """Read each ARC record by its declared length and yield its WARC equivalent.

    A ``filedesc`` record sets the version for subsequent headers. Unparseable lines found where a
    header is expected are emitted as a metadata record, and parsing resumes at the next header.
    """
    unparsed_lines = []
    while line := stream.readline():
        is_filedesc = line.startswith(b"filedesc:")
        header = _match_arc_header(line, None if is_filedesc else place.version)
        if header:
            if unparsed_lines:
                yield _make_unparsed_record(
                    place.name, place.offset, b"".join(unparsed_lines)
                )
            block = _read_chunked(stream, int(header[5]))
            unparsed_lines = []
            if is_filedesc:
                place.version = 2 if block.startswith(b"2") else 1
            yield _arc_to_warc_record(place.name, place.offset, header, block)
            place.offset += len(block)
        elif unparsed_lines or line.strip():
            unparsed_lines.append(line)
        place.offset += len(line)
    if unparsed_lines:
        yield _make_unparsed_record(place.name, place.offset, b"".join(unparsed_lines))


def warc_records(place: ParserState, stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a WARC file, recomputing payload digests except for revisit records."""
    unparsed_lines = []
    while line := stream.readline():
        place.offset += len(line)
        if not line.startswith(b"WARC/"):
            unparsed_lines += [line] if unparsed_lines or line.strip() else []
            continue
        if unparsed_lines:
            yield _make_unparsed_record(
                place.name, place.offset, b"".join(unparsed_lines)
            )
        headers, unparsed_lines = _read_headers(stream), []
        declared_length = headers.get("content-length", "")
        length = (
            int(declared_length) if re.fullmatch(r"[0-9]{1,15}", declared_length) else 0
        )
        block = _read_chunked(stream, length)
        record = WarcRecord(*(headers.get(header.lower()) for header in _HEADERS))
        is_http = "application/http" in (record.content_type or "")
        http_head, payload = _split_http(block) if is_http else (b"", block)
        declared_digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
        yield record._replace(
            truncated=record.truncated
            or ("unspecified" if len(block) < length else None),
            payload_digest=(
                declared_digest
                if record.record_type == "revisit"
                else _sha256_hex(payload)
            ),
            http_head=http_head,
            payload=payload,
        )
    if unparsed_lines:
        yield _make_unparsed_record(place.name, place.offset, b"".join(unparsed_lines))


def warc_bytes(record: WarcRecord) -> bytes:
    """Serialize a record as WARC 1.1, omitting null headers and percent-encoding header CR/LF."""
    block = (record.http_head or b"") + (record.payload or b"")
    headers = [
        *zip(_HEADERS, record),
        ("WARC-Profile", _REVISIT_PROFILE if record.record_type == "revisit" else None),
        ("WARC-Block-Digest", f"sha256:{_sha256_hex(block)}"),
        ("Content-Length", str(len(block))),
    ]
    if record.payload_digest and record.record_type not in ("warcinfo", "metadata"):
        headers.append(("WARC-Payload-Digest", f"sha256:{record.payload_digest}"))
    lines = "".join(
        f"{name}: {_escape_line_breaks(value)}\r\n" for name, value in headers if value
    )
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (lines.encode(), block)


def _match_arc_header(line: bytes, version: int | None) -> re.Match | None:
    """Match an ARC header line of the given version, or of either version if it is unknown."""
    patterns = [
        _ARC_HEADER_PATTERNS[candidate]
        for candidate in ([version] if version else (2, 1))
    ]
    return next(filter(None, (pattern.fullmatch(line) for pattern in patterns)), None)


def _arc_to_warc_record(
    file_name: str, offset: int, header: re.Match, block: bytes
) -> WarcRecord:
    fields = [field.decode(errors="replace") for field in header.groups()]
    url, ip_address, date, media_type, length = fields
    http_head, payload = _split_http(block)
    if url.startswith("filedesc:"):
        record_type, url = "warcinfo", ""
    else:
        record_type = "response" if http_head or url.startswith("dns:") else "resource"
    digest = _sha256_hex(payload)
    return WarcRecord(
        record_id=_make_record_id(file_name, offset, url, digest),
        record_type=record_type,
        date=_to_iso_date(date),
        target_uri=url.replace(" ", "%20") or None,
        ip_address=None if ip_address in ("-", "0", "0.0.0.0") else ip_address,
        content_type=_HTTP_RESPONSE if http_head else media_type,
        truncated="unspecified" if len(block) < int(length) else None,
        payload_digest=digest,
        http_head=http_head,
        payload=payload,
    )


def _make_unparsed_record(file_name: str, offset: int, content: bytes) -> WarcRecord:
    digest = _sha256_hex(content)
    return WarcRecord(
        _make_record_id(file_name, offset, digest),
        "metadata",
        _UNKNOWN_DATE,
        content_type="application/octet-stream",
        payload_digest=digest,
        payload=content,
    )


def _make_record_id(*key_parts: str | int) -> str:
    """Derive a deterministic ID from a record's source, so reruns produce the same IDs."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _to_iso_date(arc_date: str) -> str:
    """Convert an ARC date (YYYYMMDDhhmmss, UTC) to ISO 8601.

    The time part may be truncated or include milliseconds.
    """
    try:
        return (
            datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]:0<6}").isoformat()
            + "Z"
        )
    except ValueError:
        return _UNKNOWN_DATE


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _read_chunked(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length can't exhaust memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _escape_line_breaks(value: str) -> str:
    return _LINE_BREAK.sub(lambda match: f"%{ord(match[0]):02X}", value)


def _sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
