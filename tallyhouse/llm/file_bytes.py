"""Random access to a large file from within a task, which Spark's readers do not support."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Maps Spark URI schemes to their Arrow equivalents, for the file systems that Arrow supports.
ARROW_SCHEMES = {"file": "file", "gs": "gs", "hdfs": "hdfs", "s3": "s3", "s3a": "s3"}

WINDOW_BYTES = 8 << 20


class FileBytes:
    """A bytes-like file view that supports slicing and search, buffering one window at a time."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = WINDOW_BYTES) -> None:
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._start, self._window = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._window):
            self._window = self._file.read_at(
                max(stop - start, self._window_bytes), start
            )
            self._start = start
        return self._window[start - self._start : stop - self._start]

    def find(self, pattern: bytes, start: int) -> int:
        """Return the offset of the first occurrence of `pattern` at or after `start`, or -1."""
        # Scan in steps much smaller than the window so that most reads hit the buffer.
        step = max(1, self._window_bytes // 128)
        for offset in range(start, self._size, step):
            if (
                index := self[offset : offset + step + len(pattern) - 1].find(pattern)
            ) >= 0:
                return offset + index
        return -1


@contextmanager
def open_bytes(uri: str) -> Iterator[FileBytes]:
    """Open a URI as listed by Spark, in which only ASCII characters are percent-encoded."""
    scheme, _, rest = quote(uri, safe=string.punctuation).partition(":")
    file_system, path = FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{rest}")
    with file_system.open_input_file(path) as file:
        yield FileBytes(file)
