"""Streaming conversion between WARC file bytes and chunk rows, one chunk at a time. Runs on executors."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import takewhile

# Headers are buffered in memory, so a file with a header that doesn't end within this limit is treated as corrupt.
MAX_HEADER_BYTES = 1 << 24

_END_OF_RECORD = b"\r\n\r\n"
# The first bytes of a gzip member: the magic number, then the compression method (deflate).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_READ_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when a file is not a valid sequence of WARC records."""


class _GzipMemberReader(io.RawIOBase):
    """Decompress a file's gzip members, tracking the `offset` of the member most recently read from."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.offset = file, file.tell()
        self._member, self._packed = None, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while compressed := self._packed or self.file.read(_READ_BYTES):
            if self._member is None:
                self._packed = compressed = compressed.lstrip(b"\0")
                if not compressed:
                    continue
                self._member, self.offset = zlib.decompressobj(
                    _GZIP_WBITS
                ), self.file.tell() - len(compressed)
            data, self._packed = (
                self._member.decompress(compressed, len(buffer)),
                self._member.unconsumed_tail,
            )
            if self._member.eof:
                self._member, self._packed = None, self._member.unused_data
            if data:
                buffer[: len(data)] = data
                return len(data)
        if self._member is not None:
            raise CorruptArchiveError("The file ends within a gzip member.")
        return 0


def pack_records(chunks: Iterable[dict], level: int) -> Iterator[bytes]:
    """Yield the bytes of an archive with one gzip member per record. Chunks must be grouped by record and in order."""
    expected_key = None
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk_no"]) != (
            expected_key or (chunk["record_id"], 0)
        ):
            raise ValueError(
                f"The chunks of {chunk['record_id']} are incomplete or out of order."
            )
        if expected_key is None:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            yield compressor.compress(
                chunk["warc_header"].encode() + chunk["http_header"]
            )
        yield compressor.compress(chunk["data"])
        if chunk["is_last"]:
            yield compressor.compress(_END_OF_RECORD) + compressor.flush()
        expected_key = (
            None if chunk["is_last"] else (chunk["record_id"], chunk["chunk_no"] + 1)
        )
    if expected_key:
        raise ValueError(
            f"The chunks of {expected_key[0]} are incomplete or out of order."
        )


def split_at_zero_bytes(compressed_blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Split a gzip stream into segments that reconstruct it when each is written with a zero-byte terminator."""
    pending = b""
    for data in compressed_blocks:
        segment, separator, pending = (pending + data).rpartition(b"\0")
        if separator:
            yield segment
    if pending:
        # Only a member of 16 MiB or more ends in a non-zero byte. Append an empty member, which ends in zero.
        yield pending + gzip.compress(b"", mtime=0)[:-1]


def unpack_records(
    file: io.BufferedReader, chunk_bytes: int, is_gzipped: bool = False
) -> Iterator[dict]:
    """Yield the chunks of a plain or gzipped archive from the current position, each with its record's `offset`.

    Each corrupt region yields one row with only a `problem` and the `offset` of the last record
    started. A gzipped archive then resumes at the next member that starts a record. A plain archive
    stops, because a real record is indistinguishable from one embedded in a payload. A file is read as
    gzip if it starts with the gzip magic bytes, or if `is_gzipped` is set (based on the file name) and
    it doesn't start with a record.
    """
    offset = file.tell()
    prefix = _read_bytes_at(file, file.tell(), len(_VERSION_PREFIX))
    is_gzipped = prefix.startswith(_GZIP_MAGIC) or (
        is_gzipped and prefix != _VERSION_PREFIX
    )
    error_reported = False
    while offset is not None:
        file.seek(offset)
        stream = (
            io.BufferedReader(_GzipMemberReader(file), 4 * _READ_BYTES)
            if is_gzipped
            else file
        )
        try:
            while first_line := stream.readline(MAX_HEADER_BYTES):
                if first_line.startswith(_VERSION_PREFIX):
                    offset = (
                        stream.raw.offset
                        if is_gzipped
                        else file.tell() - len(first_line)
                    )
                    header = first_line + _read_header(stream, MAX_HEADER_BYTES)
                    for chunk in _read_record_chunks(
                        stream, header.decode(errors="replace"), chunk_bytes
                    ):
                        yield chunk | {"offset": offset}
                    error_reported = False
                elif first_line.strip():
                    raise CorruptArchiveError(
                        "A record doesn't start with its version."
                    )
            return
        except (CorruptArchiveError, zlib.error) as error:
            if not error_reported:
                yield {"offset": offset, "problem": str(error)}
            offset, error_reported = (
                _find_next_record_offset(file, offset + 1) if is_gzipped else None
            ), True


def unpack_record(
    file: io.BufferedReader, chunk_bytes: int, offset: int, record_id: str | None
) -> Iterator[dict]:
    """Yield the chunks of one record, ending with a `problem` row if it is missing or incomplete.

    Earlier records in the same gzip member are read and skipped.
    """
    if _read_bytes_at(file, offset, 1):
        file.seek(offset)
        for chunk in takewhile(
            lambda chunk: chunk["offset"] == offset and "data" in chunk,
            unpack_records(file, chunk_bytes),
        ):
            if chunk["record_id"] == record_id:
                yield chunk
                if chunk["is_last"]:
                    return
    yield {"problem": "The record is not whole at this place."}


def _find_next_record_offset(file: io.BufferedReader, start: int) -> int | None:
    """Return the offset of the first gzip member at or after `start` that begins with a WARC record."""
    while block := _read_bytes_at(file, start, _READ_BYTES + len(_GZIP_MAGIC) - 1):
        for match in re.finditer(_GZIP_MAGIC, block):
            compressed = _read_bytes_at(file, start + match.start(), _READ_BYTES)
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(_GZIP_WBITS).decompress(
                        compressed, len(_VERSION_PREFIX)
                    )
                    == _VERSION_PREFIX
                ):
                    return start + match.start()
        start += _READ_BYTES
    return None


def _read_bytes_at(file: io.BufferedReader, offset: int, size: int) -> bytes:
    file.seek(min(offset, file.seek(0, io.SEEK_END)))
    return file.read(size)


def _read_record_chunks(
    stream: io.BufferedIOBase, header: str, chunk_bytes: int
) -> Iterator[dict]:
    fields = {
        name.lower(): value.strip()
        for name, value in re.findall(r"(?m)^([\w-]+):(.*(?:\n[ \t].*)*)", header)
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptArchiveError("A record has no length.")
    length = int(fields["content-length"])
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header = (
        _read_header(stream, min(length, MAX_HEADER_BYTES)) if is_http else b""
    )
    length -= len(http_header)
    record = {
        "record_id": fields.get("warc-record-id"),
        "warc_header": header,
        "http_header": http_header,
    }
    hasher = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, length)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise CorruptArchiveError(f"The file ends within {record['record_id']}.")
        hasher.update(data)
        yield record | {
            "chunk_no": chunk_no,
            "is_last": stop == length,
            "data": data,
            "payload_bytes": stop,
            "payload_digest": base64.b32encode(hasher.digest()).decode(),
            "problem": (
                _check_digest(fields, hasher.digest()) if stop == length else None
            ),
        }


def _read_header(stream: io.BufferedIOBase, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `max_bytes`."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            return bytes(header)
    if len(header) < max_bytes or max_bytes == MAX_HEADER_BYTES:
        raise CorruptArchiveError("A header doesn't end.")
    return bytes(header)


def _check_digest(fields: dict[str, str], digest: bytes) -> str | None:
    """Return an error message if `digest` doesn't match the declared SHA-1 payload digest.

    Revisit, segmented and truncated records are exempt, because their declared digest covers more data
    than they contain.
    """
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    is_partial = fields.get("warc-type") == "revisit" or fields.keys() & {
        "warc-segment-number",
        "warc-truncated",
    }
    is_match = declared_digest in (
        base64.b32encode(digest).decode(),
        digest.hex().upper(),
    )
    return (
        None
        if is_match or is_partial or algorithm != "SHA1"
        else "The payload doesn't have its declared digest."
    )
