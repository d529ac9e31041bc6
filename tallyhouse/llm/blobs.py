"""Blob files that tasks write and read by byte range, on any file system that Arrow supports."""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyarrow import NativeFile, fs


class BlobStore:
    """A shared directory of blobs, identified by a URI."""

    def __init__(self, uri: str):
        self.system, self.path = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )

    def open(self, name: str) -> NativeFile:
        """Open a file for random access with `read_at(length, offset)`."""
        return self.system.open_input_file(f"{self.path}/{name}")


class BlobWriter:
    """Writes to a hidden temporary file and renames it to its content hash when complete.

    A failed task therefore leaves no visible partial file, and a duplicate task attempt never
    changes a file that another attempt has reported.
    """

    def __init__(self, folder: BlobStore, suffix: str):
        self.size = 0
        self._folder = folder
        self._suffix = suffix
        self._digest = hashlib.sha1()
        self._draft = f"{folder.path}/.{uuid4().hex}.open"
        folder.system.create_dir(folder.path)
        self._stream = folder.system.open_output_stream(
            self._draft, None, buffer_size=2**20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Append `content` and return its offset and length."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content), len(content)

    def publish(self) -> str:
        """Close the file, move it to its content-addressed name and return that name."""
        self._stream.close()
        name = self._digest.hexdigest() + self._suffix
        self._folder.system.move(self._draft, f"{self._folder.path}/{name}")
        return name
