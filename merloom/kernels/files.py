"""File I/O for tasks: listing, byte-range reads and retry-safe writes that leave one complete copy.

Locations are full URIs on any file system Arrow supports: local, mounted, HDFS, S3, GCS or Azure.
"""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

COMPRESSED_SUFFIXES = (".gz", ".bz2", ".lz4", ".zst")

_LINE_END = re.compile(rb"\r\n?|\n")
_SEEK_BYTES = 2**16
_BATCH_CHARS = 2**22


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``uri`` to a file system and path. Accepts Hadoop's s3a and s3n schemes."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def list_folder_files(file_system: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """List the files in ``folder`` in one non-recursive call. Returns ``[]`` if it is missing."""
    entries = file_system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [entry for entry in entries if entry.is_file]


def open_file(uri: str) -> pa.NativeFile:
    """Open ``uri`` for random-access reads."""
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success."""
    file_system, path = resolve_uri(uri)
    temp_path = posixpath.join(
        posixpath.dirname(path), f"_unfinished-{uuid.uuid4().hex}"
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def read_line_batches(
    file_system: fs.FileSystem, path: str, start: int, stop: int
) -> Iterator[pa.Array]:
    """Yield batches of the UTF-8 lines that begin in the byte range ``[start, stop)``.

    Lines end in CRLF, LF or CR. Compressed files are not splittable and are read in full.
    """
    if path.endswith(COMPRESSED_SUFFIXES):
        with file_system.open_input_stream(path) as stream:
            yield from _read_stream_lines(stream, "utf-8-sig")
        return
    with file_system.open_input_file(path) as file:
        if (offset := _find_line_start(file, start, stop)) < stop:
            stream = file.get_stream(
                offset, _find_line_start(file, stop, file.size()) - offset
            )
            yield from _read_stream_lines(stream, "utf-8" if offset else "utf-8-sig")


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start in ``[offset, limit)``, or a value >= ``limit`` if none."""
    if offset == 0:
        return 0
    for position in range(offset - 1, limit, _SEEK_BYTES):
        match = _LINE_END.search(file.read_at(_SEEK_BYTES + 1, position))
        if match and match.start() < _SEEK_BYTES:
            return position + match.end()
    return limit


def _read_stream_lines(stream: pa.NativeFile, encoding: str) -> Iterator[pa.Array]:
    reader = io.TextIOWrapper(stream, encoding, errors="replace")
    while batch := reader.read(_BATCH_CHARS) + reader.readline():
        yield pc.split_pattern(pa.array([batch.removesuffix("\n")]), "\n").values
