"""Multipart uploads in which each task writes a byte range. An object becomes visible only once it is complete."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from curarium.sources.object_store import (
    Fingerprint,
    StoreClient,
    consume_and_fingerprint,
)


class Part(NamedTuple):
    """An uploaded byte range, its checksum, and whether the current run wrote it."""

    offset: int
    size_bytes: int
    content_md5: str
    is_new: bool


@dataclass(frozen=True)
class SharedFile:
    """A multipart upload to a mounted file system. Tasks write to one staging file, which is renamed on completion."""

    client: StoreClient
    path: str

    def begin(self) -> None:
        """Create the staging file if needed, preserving any parts already written."""
        self.client.system.create_dir(self.client.staging)
        Path(self.path).touch()

    def write(self, offset: int, chunks: Iterable[bytes]) -> Fingerprint:
        """Write one part. This is idempotent, even when the same part is written concurrently."""
        with open(self.path, "r+b") as file:
            file.seek(offset)
            fingerprint = consume_and_fingerprint(chunks, file.write)
            file.flush()
            os.fsync(file.fileno())
        return fingerprint

    def read(self, offset: int, size: int) -> Iterator[bytes]:
        """Stream the content of a staged part."""
        return self.client.read_file(self.path, offset, size)

    def is_staged(self, parts: Sequence[Part]) -> bool:
        """Return whether the staging file exists and its size matches the total size of the parts."""
        return self.client.system.get_file_info(self.path).size == sum(
            part.size_bytes for part in parts
        )

    def finish(self, parts: Sequence[Part], bucket: str, key: str) -> None:
        """Complete the upload by moving the staging file to the object's path."""
        self.client.move_file(self.path, self.client.path(bucket, key))


@dataclass(frozen=True)
class StagedMultipartUpload:
    """A multipart upload to a store without random writes. Parts are staged separately and concatenated on completion.

    Has the same interface as :class:`SharedFile`. Parts staged by a previous run are left to the store's lifecycle rules.
    """

    client: StoreClient
    path: str

    def begin(self) -> None:
        pass

    def write(self, offset: int, chunks: Iterable[bytes]) -> Fingerprint:
        return self.client.write_file(f"{self.path}.{offset}", chunks)

    def read(self, offset: int, size: int) -> Iterator[bytes]:
        return self.client.read_file(f"{self.path}.{offset}", 0, size)

    def is_staged(self, parts: Sequence[Part]) -> bool:
        paths = [f"{self.path}.{part.offset}" for part in parts]
        return all(info.is_file for info in self.client.system.get_file_info(paths))

    def finish(self, parts: Sequence[Part], bucket: str, key: str) -> None:
        self.client.write(
            bucket,
            key,
            (
                chunk
                for part in parts
                for chunk in self.read(part.offset, part.size_bytes)
            ),
        )
        for part in parts:
            if part.is_new:
                self.client.system.delete_file(f"{self.path}.{part.offset}")


def open_upload(client: StoreClient, name: str) -> SharedFile | StagedMultipartUpload:
    """Return a handle to the named upload in the store's staging directory."""
    upload_cls = (
        SharedFile if client.system.type_name == "local" else StagedMultipartUpload
    )
    return upload_cls(client, posixpath.join(client.staging, name))
