"""Locate the members of a ZIP or ZIP64 file using range reads, so that stored members can be read in place."""

from collections.abc import Iterator
from dataclasses import dataclass
from struct import calcsize, unpack_from

import pyarrow as pa


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return calcsize(self.fields)

    def read(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError("The ZIP directory is damaged")
        return unpack_from(self.fields, data, offset)


# Signatures and struct formats of the ZIP records. Unused fields are skipped as padding.
_END_RECORD = _RecordLayout(b"PK\x05\x06", "<4x6xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4x4xQ4x")
_ZIP64_END_RECORD = _RecordLayout(b"PK\x06\x06", "<4x28xQQQ")
_CENTRAL_ENTRY = _RecordLayout(b"PK\x01\x02", "<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4x22xHH")

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11

STORED, DEFLATED = 0, 8


@dataclass(frozen=True)
class Member:
    """A ZIP member with its compression ``method``, data offset (``start``) and compressed ``size`` in bytes."""

    name: str
    method: int
    start: int
    size: int


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in central directory order. Raises ``ValueError`` if the file is corrupt or encrypted."""
    num_entries, size, offset = _locate_central_directory(file)
    directory, pos = read_range(file, offset, size), 0
    for _ in range(num_entries):
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _CENTRAL_ENTRY.read(directory, pos)
        )
        pos += _CENTRAL_ENTRY.size
        name = directory[pos : pos + lengths[0]].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        zip64_values = _parse_zip64_extra(
            directory[pos + lengths[0] : pos + lengths[0] + lengths[1]]
        )
        _, compressed_size, header_offset = [
            next(zip64_values, n) if n == _ZIP64_SENTINEL else n
            for n in (uncompressed_size, compressed_size, header_offset)
        ]
        pos += sum(lengths)
        if flags & _ENCRYPTED:
            raise ValueError(f"Member {name} is encrypted")
        # The name and extra field lengths in the local header may differ from those in the central directory.
        local_lengths = _LOCAL_HEADER.read(
            read_range(file, header_offset, _LOCAL_HEADER.size)
        )
        start = header_offset + _LOCAL_HEADER.size + sum(local_lengths)
        if start + compressed_size > file.size():
            raise ValueError(f"Member {name} reaches beyond the file")
        yield Member(name, method, start, compressed_size)


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    """Read exactly ``size`` bytes at offset ``start``. Raises ``ValueError`` if the range is out of bounds."""
    if not 0 <= start <= start + size <= file.size():
        raise ValueError(f"Bytes {start} to {start + size} lie outside the file")
    return file.read_at(size, start)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    signature = _END_RECORD.signature
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + _END_RECORD.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature, so accept only an end record whose comment ends at EOF.
    pos = max(len(tail) - _END_RECORD.size + 1, 0)
    while pos and (pos := tail.rfind(signature, 0, pos + len(signature) - 1)) >= 0:
        num_entries, size, offset, comment_size = _END_RECORD.read(tail, pos)
        if pos + _END_RECORD.size + comment_size != len(tail):
            continue
        if pos >= locator_size and tail.startswith(
            _ZIP64_LOCATOR.signature, pos - locator_size
        ):
            (zip64_end_offset,) = _ZIP64_LOCATOR.read(tail, pos - locator_size)
            return _ZIP64_END_RECORD.read(
                read_range(file, zip64_end_offset, _ZIP64_END_RECORD.size)
            )
        return num_entries, size, offset
    raise ValueError("No ZIP directory at the end of the file")


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit values for an entry's size and offset fields that overflowed 32 bits."""
    pos = 0
    while pos + 4 <= len(extra):
        header_id, size = unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA_ID:
            yield from unpack_from(
                f"<{min(size, len(extra) - pos - 4) // 8}Q", extra, pos + 4
            )
        pos += 4 + size
