"""List the members of a ZIP or ZIP64 archive and read byte ranges without extracting it."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

STORED, DEFLATED = 0, 8

# Signatures and layouts of the ZIP format's records; fields that are not needed are skipped.
_EOCD = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<16xI12xQQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 20


class Member(NamedTuple):
    """An archive member's name, compression method and byte range."""

    name: str
    method: int
    offset: int
    length: int


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def list_members(file: pa.NativeFile) -> list[Member]:
    """Read the central directory. A truncated, split or encrypted archive raises ``ValueError``."""
    num_entries, size, offset = _find_directory(file)
    directory = open_range(file, offset, size)
    members = []
    for _ in range(num_entries):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            *field_sizes,
            header_offset,
        ) = _parse_record(_DIRECTORY_ENTRY, directory)
        name, extra, _comment = (directory.read(size) for size in field_sizes)
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _parse_zip64_extra(extra)
        _, compressed_size, header_offset = (
            next(zip64_values) if value == _SEE_ZIP64 else value
            for value in (uncompressed_size, compressed_size, header_offset)
        )
        # The local header repeats the name, and its extra field may differ from the directory's.
        fixed_size = _LOCAL_HEADER[1].size
        variable_size = sum(
            _parse_record(_LOCAL_HEADER, open_range(file, header_offset, fixed_size))
        )
        members.append(
            Member(
                name,
                method,
                header_offset + fixed_size + variable_size,
                compressed_size,
            )
        )
    return members


def open_range(
    file: pa.NativeFile, offset: int, length: int, method: int = STORED
) -> BinaryIO:
    """Open a stream that lazily reads a byte range of ``file``, decompressing it if needed."""
    if method not in (STORED, DEFLATED):
        raise ValueError(f"ZIP compression method {method} is not supported")
    end = offset + length
    starts = range(offset, end, _READ_BYTES)
    blocks = (file.read_at(min(_READ_BYTES, end - start), start) for start in starts)
    return io.BufferedReader(
        _BlockStream(_inflate(blocks) if method == DEFLATED else blocks)
    )


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    signature, layout = _EOCD
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)

    # The signature can also occur inside a comment; the real EOCD record's comment ends at EOF.
    for match in re.finditer(signature, tail[: 4 - layout.size]):
        disk, num_entries, size, offset, comment_size = layout.unpack_from(
            tail, match.start()
        )
        if match.start() + layout.size + comment_size != len(tail):
            continue
        locator = tail[: match.start()][-locator_size:]
        if locator.startswith(_ZIP64_LOCATOR[0]):
            (eocd_offset,) = _parse_record(_ZIP64_LOCATOR, io.BytesIO(locator))
            disk, num_entries, size, offset = _parse_record(
                _ZIP64_EOCD, open_range(file, eocd_offset, _ZIP64_EOCD[1].size)
            )
        if disk:
            raise ValueError("the archive is split over several files")
        return num_entries, size, offset
    raise ValueError("no ZIP directory: the file is cut off or is no archive")


def _parse_record(
    record_format: tuple[bytes, struct.Struct], stream: BinaryIO
) -> tuple[int, ...]:
    signature, layout = record_format
    data = stream.read(layout.size)
    if len(data) < layout.size or not data.startswith(signature):
        raise ValueError("the ZIP directory is damaged")
    return layout.unpack(data)


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]
    raise ValueError("a ZIP64 size is missing")


def _inflate(blocks: Iterator[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for block in blocks:
        while block:
            yield decompressor.decompress(block, _READ_BYTES)
            block = decompressor.unconsumed_tail
    yield decompressor.flush()


class _BlockStream(io.RawIOBase):
    def __init__(self, blocks: Iterator[bytes]):
        self._blocks = filter(None, blocks)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        block = self._unread or memoryview(next(self._blocks, b""))
        size = min(len(buffer), len(block))
        buffer[:size], self._unread = block[:size], block[size:]
        return size
