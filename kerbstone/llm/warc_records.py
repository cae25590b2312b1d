"""Encode and decode individual WARC 1.1 records (ISO 28500)."""

import io
import re
import zlib
from collections.abc import Generator, Iterator, Mapping
from itertools import groupby
from typing import BinaryIO, NamedTuple

COMPRESSION_LEVEL = 4

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_GZIP_PADDING_PATTERN = re.compile(rb"\0*")
_BYTES_PER_STEP = 8 << 10
# Number of trailing bytes of a gzip member to buffer until its checksum is verified.
_BUFFER_BYTES = 1 << 20
_BLANK_LINES = (b"\r\n", b"\n")


class WarcRecord(NamedTuple):
    """A record's header `fields` and content `block`, or an `error` describing a corrupt byte range."""

    fields: dict[str, str]
    block: bytes = b""
    error: str | None = None


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a separate gzip member, so that other tools can seek to it."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return zlib.compress(record, COMPRESSION_LEVEL, _GZIP_WBITS)


def decode_records(archive: bytes) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped archive, decompressing incrementally.

    Parsing resumes at the next version line after a malformed record, and at the next gzip member after a
    decompression error. With one member per record, only the corrupt records are lost.
    """
    if not archive.startswith(_GZIP_MAGIC):
        yield from _records(io.BytesIO(archive))
        return
    for is_corrupt, chunks in groupby(
        _decompress_archive(archive), lambda chunk: chunk is None
    ):
        if is_corrupt:
            yield WarcRecord({}, error="broken compression")
        else:
            yield from _records(io.BufferedReader(_ChunkReader(chunks)))


def parse_fields(lines: bytes) -> dict[str, str]:
    """Parse "Name: value" lines into a dict keyed by lowercase name.

    Folded lines are joined with a space, and the values of repeated names with a comma.
    """
    fields, name = {}, None
    for line in lines.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")) and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decompress_archive(archive: bytes) -> Iterator[bytearray | None]:
    """Yield the decompressed content of all gzip members in bounded chunks, with None for each corrupt member."""
    start = 0
    while 0 <= start < len(archive):
        try:
            end = yield from _decompress_member(archive, start)
            start = _GZIP_PADDING_PATTERN.match(archive, end).end()
        except (EOFError, zlib.error):
            yield None
            start = archive.find(_GZIP_MAGIC, start + 1)


def _decompress_member(archive: bytes, offset: int) -> Generator[bytearray, None, int]:
    """Yield the decompressed content of the gzip member at `offset`, and return its end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    buffer = bytearray()
    while not decompressor.eof:
        if not (compressed := archive[offset : offset + _BYTES_PER_STEP]):
            raise EOFError
        buffer += decompressor.decompress(compressed)
        offset += len(compressed)
        if len(buffer) > 2 * _BUFFER_BYTES:
            yield buffer[:-_BUFFER_BYTES]
            del buffer[:-_BUFFER_BYTES]
    yield buffer
    return offset - len(decompressor.unused_data)


class _ChunkReader(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytearray]):
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        n_bytes = min(len(buffer), len(remaining))
        buffer[:n_bytes], self._rest = remaining[:n_bytes], remaining[n_bytes:]
        return n_bytes


def _records(stream: BinaryIO) -> Iterator[WarcRecord]:
    is_resyncing = False
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            record = _read_record(stream)
            is_resyncing = record.error is not None
            yield record
        elif line not in _BLANK_LINES and not is_resyncing:
            is_resyncing = True
            yield WarcRecord({}, error="bytes outside a record")


def _read_record(stream: BinaryIO) -> WarcRecord:
    lines = []
    while (line := stream.readline()) and line not in _BLANK_LINES:
        lines.append(line)
    fields = parse_fields(b"".join(lines))
    length = fields.get("content-length", "")
    if not (length.isdecimal() and len(length) < 10):
        return WarcRecord(fields, error="unusable Content-Length")
    block = stream.read(int(length))
    return WarcRecord(
        fields, block, None if len(block) == int(length) else "cut-off block"
    )
