"""Read and validate the members in one byte range of a WARC archive.

A member is a gzip member, or a single record in an uncompressed archive.
"""

import hashlib
import math
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MANDATORY_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_BLANK_LINE = b"\r\n\r\n"

_CHUNK_BYTES = 2**13

# A member's first bytes can happen to complete the last record of a preceding truncated stream.
_OVERRUN_BYTES = 16


class CorruptDataError(Exception):
    """Raised when a validation check fails. The message is the reason code."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP headers stripped."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Member(NamedTuple):
    """A member's byte range, valid records (iterate only once) and corruption reason, if any."""

    start: int
    end: int
    records: Iterable[Record]
    damage: str | None = None


class _GzipMemberStream:
    """A buffered stream over a decompressed gzip member, seekable back to the last ``release``.

    Once exhausted, ``damage`` holds the failure reason, if any; otherwise ``end`` is the member's
    end offset.
    """

    def __init__(self, file: BinaryIO, start: int):
        self.end, self.damage = start, None
        self._pieces = _inflate(file, start)
        self._held = bytearray()
        self._released = self._at = 0

    def tell(self) -> int:
        return self._released + self._at

    def seek(self, position: int) -> None:
        self._at = position - self._released

    def release(self) -> None:
        del self._held[: self._at]
        self._released, self._at = self.tell(), 0

    def exhausted(self) -> bool:
        return self._at == len(self._held) and not self._fill()

    def read(self, size: int) -> bytes:
        while len(self._held) < self._at + size and self._fill():
            pass
        data = bytes(memoryview(self._held)[self._at : self._at + size])
        self._at += len(data)
        return data

    def readline(self, size: int) -> bytes:
        while (newline_index := self._held.find(b"\n", self._at, self._at + size)) < 0:
            if len(self._held) >= self._at + size or not self._fill():
                return self.read(size)
        return self.read(newline_index + 1 - self._at)

    def skip_to_version_line(self) -> None:
        while not (match := _VERSION_LINE.search(self._held, self._at)):
            self._at = max(self._at, len(self._held) - len(b"WARC/1.1\r"))
            self.release()
            if not self._fill():
                break
        self._at = match.start() if match else len(self._held)

    def _fill(self) -> bool:
        try:
            for chunk, self.end in self._pieces:
                if chunk:
                    self._held += chunk
                    return True
        except CorruptDataError as error:
            self.damage = str(error)
        return False


def recover_members(
    file: BinaryIO, start: int, end: int, max_bytes: int
) -> Iterator[Member]:
    """Yield the readable members that start in a byte range, skipping over corrupt data."""
    while start < end:
        try:
            member = read_member(file, start, max_bytes)
        except CorruptDataError:
            start = _find_next_member_start(file, start + 1, end)
        else:
            yield member
            start = member.end


def get_corruption_reason(file: BinaryIO, start: int, max_bytes: int) -> str | None:
    """Return the reason no member can be read at ``start``, or None if one can."""
    try:
        read_member(file, start, max_bytes)
    except CorruptDataError as error:
        return str(error)
    return None


def read_member(file: BinaryIO, start: int, max_bytes: int) -> Member:
    """Read the member at ``start``. Raise ``CorruptDataError`` if corruption leaves no records."""
    file.seek(start)
    is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(start)
    if not is_compressed:
        record = _read_record(file, max_bytes)
        return Member(start, file.tell(), [record])
    return _read_gzip_member(file, start, max_bytes)


def _read_gzip_member(file: BinaryIO, start: int, max_bytes: int) -> Member:
    """Read and validate a whole gzip member.

    Multi-record members are not kept in memory; they are decompressed again on iteration.
    """
    stream = _GzipMemberStream(file, start)
    count = 0
    first_error = None
    last_valid_end = 0
    last_digest_end = 0
    for result in _scan_records(stream, max_bytes):
        count += 1
        if isinstance(result, Record):
            last_valid_end = stream.tell()
            last_digest_end = last_valid_end if _has_digest(result) else last_digest_end
        else:
            first_error = first_error or result
    reason = stream.damage or first_error
    if count <= 1 and not reason:
        return Member(start, stream.end, [result] if count else [])
    # A gzip error invalidates a single-record member. With several records, keep only those
    # verified by their own digest.
    is_bad_gzip = stream.damage == "bad_gzip"
    content_end = last_digest_end if is_bad_gzip else last_valid_end
    if count <= 1 or not content_end:
        raise CorruptDataError(reason)
    end = stream.end
    if stream.damage:
        # The decompressor may have read into later members, so end this one at its last record.
        end = max(position for _, position in _inflate(file, start, content_end))
        end = min(
            end,
            _find_next_member_start(file, max(start + 1, end - _OVERRUN_BYTES), end),
        )
    records = (
        result
        for result in _scan_records(
            _GzipMemberStream(file, start), max_bytes, content_end
        )
        if isinstance(result, Record) and (not is_bad_gzip or _has_digest(result))
    )
    return Member(start, end, records, reason)


def _scan_records(
    stream: _GzipMemberStream, max_bytes: int, end: float = math.inf
) -> Iterator[Record | str]:
    """Yield each record or its failure reason, resuming at the next version line on failure."""
    while (start := stream.tell()) < end and not stream.exhausted():
        try:
            result = _read_record(stream, max_bytes)
        except CorruptDataError as error:
            result = str(error)
            stream.seek(start + 1)
            stream.skip_to_version_line()
        stream.release()
        yield result


def _find_next_member_start(file: BinaryIO, start: int, end: int) -> int:
    for position in range(start, end, _CHUNK_BYTES):
        file.seek(position)
        if match := _MEMBER_START.search(file.read(_CHUNK_BYTES + len(b"WARC/1.1\r"))):
            return position + match.start()
    return end


def _inflate(
    file: BinaryIO, position: int, remaining_bytes: float = math.inf
) -> Iterator[tuple[bytes, int]]:
    """Yield ``(data, file offset)`` for a gzip member until ``remaining_bytes`` are decompressed.

    A chunk that fails or reaches the limit is replayed byte by byte to stop at the exact offset.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    read_size = _CHUNK_BYTES
    while remaining_bytes > 0 and not decompressor.eof:
        file.seek(position)
        if not (chunk := file.read(read_size)):
            raise CorruptDataError("truncated")
        checkpoint = decompressor.copy() if read_size > 1 else None
        try:
            data = decompressor.decompress(chunk)
        except zlib.error as error:
            if read_size == 1:
                raise CorruptDataError("bad_gzip") from error
            data = None
        if read_size > 1 and (data is None or len(data) >= remaining_bytes):
            decompressor, read_size = checkpoint, 1
        else:
            position += len(chunk) - len(decompressor.unused_data)
            remaining_bytes -= len(data)
            yield data, position


def _read_record(stream: BinaryIO | _GzipMemberStream, max_bytes: int) -> Record:
    if not _VERSION_LINE.fullmatch(stream.read(len(b"WARC/1.1\r\n"))):
        raise CorruptDataError("no_version_line")
    fields = _read_header_fields(stream, max_bytes)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptDataError("bad_length")
    if (length := int(fields["content-length"])) > max_bytes:
        raise CorruptDataError("too_large")
    block = stream.read(length)
    trailer = stream.read(len(_BLANK_LINE))
    if trailer != _BLANK_LINE:
        raise CorruptDataError(
            "truncated" if len(trailer) < len(_BLANK_LINE) else "bad_length"
        )
    if not _digest_matches(fields, block):
        raise CorruptDataError("bad_digest")
    return Record(fields, block)


def _read_header_fields(
    stream: BinaryIO | _GzipMemberStream, remaining_bytes: int
) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        # A version line here means the header is truncated and the next record has started.
        if not text.endswith("\r\n") or _VERSION_LINE.search(line):
            raise CorruptDataError("bad_header")
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
        else:
            raise CorruptDataError("bad_header")
    if not _MANDATORY_FIELDS <= fields.keys():
        raise CorruptDataError("bad_header")
    return fields


def _parse_declared_digest(fields: dict[str, str]) -> tuple[str, str]:
    digest_header = fields.get("warc-block-digest", "")
    algorithm, _, value = digest_header.lower().replace("-", "").partition(":")
    return algorithm, value


def _has_digest(record: Record) -> bool:
    return _parse_declared_digest(record.fields)[0] in _DIGEST_ALGORITHMS


def _digest_matches(fields: dict[str, str], block: bytes) -> bool:
    """Check the block against its hex or base32 digest. Missing or unsupported digests pass."""
    algorithm, value = _parse_declared_digest(fields)
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.strip("=") in (
        digest.hex(),
        b32encode(digest).decode().lower().strip("="),
    )
