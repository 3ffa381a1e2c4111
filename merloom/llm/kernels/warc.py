"""Locate and parse WARC records in a byte range of an uncompressed or per-record gzipped file."""

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_BYTES = 2**13
MAX_HEADER_BYTES = 2**22

RangeReader = Callable[[int, int], bytes]


def parse_record_at(
    read: RangeReader, offset: int
) -> tuple[dict[str, str], int, int] | None:
    """Parse the record at ``offset`` into its header fields and content block start and end.

    Return None if no well-formed record starts there.
    """
    header = read(offset, READ_BYTES)
    if not PLAIN_MAGIC.match(header):
        return None
    if BLANK_LINE not in header:
        header = read(offset, MAX_HEADER_BYTES)
    header, separator, _ = header.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    field_parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    if not separator or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        return None
    start = offset + len(header) + len(separator)
    end = start + int(fields["content-length"])
    return (fields, start, end) if read(end, len(BLANK_LINE)) == BLANK_LINE else None


class Split:
    """The byte range ``[start, stop)`` of ``file``. A record belongs to the split it starts in."""

    def __init__(self, file: pa.NativeFile, is_gzipped: bool, start: int, stop: int):
        self._file = file
        self._is_gzipped = is_gzipped
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._bytes = file.read_at(stop - start + READ_BYTES, start)

    def candidates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate record offsets, with the successor and exit offset of each.

        The exit offset is where the chain of successors leaves the split or hits an invalid
        record. Pointer jumping computes all exit offsets at once.
        """
        magic = GZIP_MAGIC if self._is_gzipped else PLAIN_MAGIC
        starts = (self._start + match.start() for match in magic.finditer(self._bytes))
        links = [
            (pos, end)
            for pos in starts
            if pos < self._stop and (end := self._successor(pos))
        ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        next_idx = offsets.searchsorted(successors).clip(max=len(offsets) - 1)
        jumps = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        while (jumps != jumps[jumps]).any():
            jumps = jumps[jumps]
        return offsets, successors, successors[jumps]

    def records(self) -> Iterator[tuple[int, dict[str, str], bytes]]:
        """Yield each record's offset, fields and block. The split must start at a record."""
        offset = self._start
        while offset < self._stop:
            if self._is_gzipped:
                content = bytearray()
                successor = self._inflate(offset, content.extend)
                parsed = _parse_records(bytes(content)) if successor else []
            elif record := parse_record_at(self._read, offset):
                fields, start, end = record
                parsed, successor = [
                    (fields, self._read(start, end - start))
                ], end + len(BLANK_LINE)
            else:
                parsed = []
            if not parsed:
                raise ValueError(f"no whole WARC record at byte {offset}")
            yield from ((offset, fields, block) for fields, block in parsed)
            offset = successor

    def _successor(self, offset: int) -> int | None:
        if self._is_gzipped:
            return self._inflate(offset, len)
        record = parse_record_at(self._read, offset)
        return record and record[2] + len(BLANK_LINE)

    def _inflate(self, offset: int, consume: Callable[[bytes], object]) -> int | None:
        """Decompress the gzip member at ``offset``, passing each chunk to ``consume``.

        Return the member's end offset, or None if it is corrupt or truncated.
        """
        decompressor = zlib.decompressobj(GZIP_WBITS)
        try:
            while not decompressor.eof and (data := self._read(offset, READ_BYTES)):
                consume(decompressor.decompress(data))
                offset += len(data)
        except zlib.error:
            return None
        return offset - len(decompressor.unused_data) if decompressor.eof else None

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_offset = offset - self._start
        if size <= 0 or buffer_offset + size <= len(self._bytes):
            return self._bytes[buffer_offset : buffer_offset + max(size, 0)]
        return self._file.read_at(size, offset)


def _parse_records(content: bytes) -> list[tuple[dict[str, str], bytes]]:
    """Parse all records in ``content``. Return an empty list if any bytes fail to parse."""
    records, offset = [], 0
    while record := parse_record_at(
        lambda pos, size: content[pos : pos + size], offset
    ):
        fields, start, end = record
        records.append((fields, content[start:end]))
        offset = end + len(BLANK_LINE)
    return records if offset == len(content) else []
