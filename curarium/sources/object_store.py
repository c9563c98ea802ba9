"""Read and write stored objects from Spark tasks. Contents are streamed in chunks."""

from __future__ import annotations

import hashlib
import posixpath
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curarium.model import OBJECT_KEY_COLUMNS
from curarium.runtime.filesystem import as_uri, open_uri
from curarium.runtime.session import get_shuffle_partitions

CHUNK_BYTES = 8 * 1024 * 1024
# Remote store requests are I/O-bound, so each task runs several concurrently.
REQUESTS_PER_TASK = 4
FLAT_NAMESPACE_FILESYSTEMS = ("s3", "gcs")
# Backoff delay in seconds before each attempt of a retryable request.
RETRY_PAUSES = (0, 0.1, 1)


class Fingerprint(NamedTuple):
    """An object's size in bytes and its MD5 checksum in lowercase hex."""

    size_bytes: int
    content_md5: str


FINGERPRINT_SCHEMA = "size_bytes bigint, content_md5 string"


@dataclass(frozen=True)
class ObjectStore:
    """The location and layout of a set of buckets.

    Attributes:
        root: A URI or absolute path accessible to every executor. Objects are stored at ``root/bucket/key``.
        hashed: Name each file by a hash of its bucket and key instead. Use this to store arbitrary
            keys on a hierarchical file system, where ``a`` and ``a/b`` cannot both be files.
        staging: A directory on the same file system for in-progress writes. Defaults to a sibling of ``root``.
    """

    root: str
    hashed: bool = False
    staging: str | None = None

    def connect(self) -> StoreClient:
        """Create a client for the store. Called once per task."""
        filesystem, root = open_uri(self.root)
        staging = (
            open_uri(self.staging)[1]
            if self.staging
            else f"{root.rstrip('/')}.incoming"
        )
        return StoreClient(filesystem, root, staging, self.hashed)


def resolve_stores(
    spark: SparkSession,
    source_root: str,
    destination_root: str,
    hashed: bool = False,
    staging: str | None = None,
) -> tuple[ObjectStore, ObjectStore]:
    """Return the source and destination stores. Paths without a scheme resolve to Spark's default file system."""
    source = as_uri(spark, source_root)
    destination = as_uri(spark, destination_root)
    return ObjectStore(source, hashed), ObjectStore(
        destination, hashed, staging and as_uri(spark, staging)
    )


@dataclass(frozen=True)
class StoreClient:
    """A client for an :class:`ObjectStore`. All per-object failures are raised as ``OSError``."""

    system: fs.FileSystem
    root: str
    staging: str
    hashed: bool

    def path(self, bucket: str, key: str) -> str:
        """Return the object's file path. Raise ``FileNotFoundError`` if the bucket or key could allow path traversal."""
        if self.hashed:
            digest = hashlib.sha256(
                f"{len(bucket)}:{bucket}/{key}".encode()
            ).hexdigest()
            return posixpath.join(self.root, digest[:2], digest)
        if (
            "/" in bucket
            or "\0" in bucket + key
            or {"", ".", ".."} & {bucket, *key.split("/")}
        ):
            raise FileNotFoundError(f"no file can have the address {bucket!r}, {key!r}")
        return posixpath.join(self.root, bucket, key)

    def info(self, bucket: str, key: str) -> fs.FileInfo:
        """Return the object's metadata: whether it exists and, if so, its size and modification time."""
        try:
            return self.system.get_file_info(self.path(bucket, key))
        except FileNotFoundError:
            return fs.FileInfo(f"{bucket}/{key}", fs.FileType.NotFound)

    def exists(self, bucket: str, key: str) -> bool:
        """Return whether the object exists."""
        return self.info(bucket, key).is_file

    def read(self, bucket: str, key: str) -> Iterator[bytes]:
        """Stream the object's content in chunks."""
        return self.read_file(self.path(bucket, key))

    def fingerprint(self, bucket: str, key: str) -> Fingerprint:
        """Read the entire object and return its size and checksum."""
        return consume_and_fingerprint(self.read(bucket, key), len)

    def write(self, bucket: str, key: str, chunks: Iterable[bytes]) -> Fingerprint:
        """Write an object atomically, so that it becomes visible only once complete."""
        return self.write_file(self.path(bucket, key), chunks)

    def copy_from(
        self, source: StoreClient, source_location: Sequence[str], bucket: str, key: str
    ) -> Fingerprint:
        """Copy an object into this store. Within one file system, use a native copy and read it back for the checksum."""
        if not self.system.equals(source.system):
            return self.write(bucket, key, source.read(*source_location))
        if self.system.type_name in FLAT_NAMESPACE_FILESYSTEMS:
            self.system.copy_file(source.path(*source_location), self.path(bucket, key))
        else:
            with self._staged(self.path(bucket, key)) as staging_path:
                self.system.copy_file(source.path(*source_location), staging_path)
        return self.fingerprint(bucket, key)

    def read_file(
        self, path: str, offset: int = 0, size: int | None = None
    ) -> Iterator[bytes]:
        """Stream a file, or a byte range of it, in chunks."""
        with self.system.open_input_file(path) as file:
            stop = file.size() if size is None else min(offset + size, file.size())
            for start in range(offset, stop, CHUNK_BYTES):
                yield file.read_at(min(CHUNK_BYTES, stop - start), start)

    def write_file(self, path: str, chunks: Iterable[bytes]) -> Fingerprint:
        """Write a file atomically, so that it becomes visible only once complete."""
        with self._staged(path) as staging_path, self.system.open_output_stream(
            staging_path, compression=None
        ) as file:
            return consume_and_fingerprint(chunks, file.write)

    def move_file(self, staging_path: str, path: str) -> None:
        """Move a staged file to its final path."""
        if self.system.type_name not in FLAT_NAMESPACE_FILESYSTEMS:
            self.system.create_dir(posixpath.dirname(path))
        self.system.move(staging_path, path)

    @contextmanager
    def _staged(self, target_path: str) -> Iterator[str]:
        """Yield a staging path. The file is moved to ``target_path`` on success and deleted on failure."""
        staging_path = posixpath.join(self.staging, uuid.uuid4().hex)
        if self.system.type_name not in FLAT_NAMESPACE_FILESYSTEMS:
            self.system.create_dir(self.staging)
        try:
            yield staging_path
            self.move_file(staging_path, target_path)
        except BaseException:
            with suppress(OSError):
                self.system.delete_file(staging_path)
            raise


def consume_and_fingerprint(
    chunks: Iterable[bytes], consume: Callable[[bytes], object]
) -> Fingerprint:
    """Pass each chunk to ``consume`` and return the total size and checksum."""
    size = 0
    checksum = hashlib.md5(usedforsecurity=False)
    for chunk in chunks:
        consume(chunk)
        checksum.update(chunk)
        size += len(chunk)
    return Fingerprint(size, checksum.hexdigest())


def map_objects(
    df: DataFrame,
    stores: Sequence[ObjectStore],
    func: Callable[..., tuple],
    input_columns: Sequence[str],
    result_schema: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Call ``func(*clients, *values)`` on each row's ``input_columns`` and append the ``result_schema`` columns.

    Rows are small but can represent a lot of work, so they are first repartitioned by ``spread_by`` to
    balance the load. The result is lazy and tasks can be retried, so ``func`` must be idempotent.
    """
    result_struct = StructType.fromDDL(result_schema)
    result_fields = list(to_arrow_schema(result_struct))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        clients = [store.connect() for store in stores]
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                values = [batch[name].to_pylist() for name in input_columns]
                results = list(pool.map(lambda *row: func(*clients, *row), *values))
                columns = [
                    pa.array([result[i] for result in results], f.type)
                    for i, f in enumerate(result_fields)
                ]
                yield pa.record_batch(
                    [*batch.columns, *columns],
                    pa.schema([*batch.schema, *result_fields]),
                )

    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *spread_by)
    return repartitioned.mapInArrow(
        process_partition, StructType([*df.schema, *result_struct])
    )


def try_map_objects(
    df: DataFrame,
    stores: Sequence[ObjectStore],
    func: Callable[..., tuple],
    input_columns: Sequence[str],
    result_schema: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Like :func:`map_objects`, but retry on ``OSError``. Rows that exhaust their retries get nulls and an ``error``."""
    null_results = [None] * len(StructType.fromDDL(result_schema))

    def call_with_retries(*args: object) -> tuple:
        for delay in RETRY_PAUSES:
            time.sleep(delay)
            try:
                return (*func(*args), None)
            except OSError as error:
                last_error = str(error)
        return (*null_results, last_error)

    return map_objects(
        df,
        stores,
        call_with_retries,
        input_columns,
        f"{result_schema}, error string",
        spread_by,
    )


def write_objects(
    objects: DataFrame, store: ObjectStore, content: str = "object_bytes"
) -> None:
    """Write each row's ``content`` column to the store under the row's bucket and key."""

    def put_object(
        client: StoreClient, bucket: str, key: str, data: bytes
    ) -> Fingerprint:
        return client.write(bucket, key, [data])

    columns = [*OBJECT_KEY_COLUMNS, content]
    written = map_objects(
        objects.select(*columns),
        [store],
        put_object,
        columns,
        FINGERPRINT_SCHEMA,
        OBJECT_KEY_COLUMNS,
    )
    written.write.format("noop").mode("append").save()


def with_fingerprints(objects: DataFrame, store: ObjectStore) -> DataFrame:
    """Add ``size_bytes`` and ``content_md5`` columns by reading each row's object from the store."""
    get_fingerprint = StoreClient.fingerprint
    return map_objects(
        objects,
        [store],
        get_fingerprint,
        OBJECT_KEY_COLUMNS,
        FINGERPRINT_SCHEMA,
        OBJECT_KEY_COLUMNS,
    )
