"""Copy very large objects by byte range, so that a copy can run across many tasks and resume mid-object.

Each copied part gets a checksum file in the destination's staging directory. The upload name is a hash
of the order and the source's size and modification time, so a rerun finds its checksum files and a
modified source starts a new upload. Before the object is committed it is read once to verify every
part and to compute the full MD5, which cannot be derived from the part checksums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from curarium.model import TRANSFER_ID, TRANSFER_LOCATIONS, TRANSFER_SOURCE
from curarium.runtime.scratch import materialize
from curarium.sources.multipart import Part, open_upload
from curarium.sources.object_store import (
    FINGERPRINT_SCHEMA,
    Fingerprint,
    ObjectStore,
    StoreClient,
    consume_and_fingerprint,
    try_map_objects,
)


def _get_upload_info(
    source: StoreClient, transfer_id: int, part_bytes: int, locations: Sequence[str]
) -> tuple[str, int]:
    """Return the upload name and source object size for an order."""
    info = source.info(*locations[:2])
    if not info.is_file:
        raise FileNotFoundError(f"{info.path} is gone")
    hash_inputs = (transfer_id, part_bytes, *locations, info.size, info.mtime_ns)
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest(), info.size


def _begin_upload(
    source: StoreClient,
    destination: StoreClient,
    transfer_id: int,
    part_bytes: int,
    *locations: str,
) -> tuple:
    name, size = _get_upload_info(source, transfer_id, part_bytes, locations)
    open_upload(destination, name).begin()
    return name, size


def _part_checksum_path(destination: StoreClient, name: str, offset: int) -> str:
    return f"{destination.staging}/{name}.{offset}.md5"


def _copy_part(
    source: StoreClient,
    destination: StoreClient,
    name: str,
    offset: int,
    size: int,
    *origin: str,
) -> tuple:
    checksum_path = _part_checksum_path(destination, name, offset)
    if destination.system.get_file_info(checksum_path).size:
        return b"".join(destination.read_file(checksum_path)).decode(), False
    fingerprint = open_upload(destination, name).write(
        offset, source.read_file(source.path(*origin), offset, size)
    )
    destination.write_file(checksum_path, [fingerprint.content_md5.encode()])
    return fingerprint.content_md5, True


def _verify_parts(
    read_range: Callable[[int, int], Iterator[bytes]], parts: Sequence[Part]
) -> tuple[str, list[Part]]:
    """Return the MD5 of the concatenated parts, and the parts that do not match their recorded size or checksum."""
    object_md5 = hashlib.md5(usedforsecurity=False)
    fingerprints = [
        consume_and_fingerprint(
            read_range(part.offset, part.size_bytes), object_md5.update
        )
        for part in parts
    ]
    corrupt_parts = [
        part
        for part, actual in zip(parts, fingerprints, strict=True)
        if actual != (part.size_bytes, part.content_md5)
    ]
    return object_md5.hexdigest(), corrupt_parts


def _complete_upload(
    source: StoreClient,
    destination: StoreClient,
    name: str,
    copied: list[dict],
    transfer_id: int,
    part_bytes: int,
    *locations: str,
) -> Fingerprint:
    upload = open_upload(destination, name)
    parts = [Part(**part) for part in copied]
    target = locations[2:]
    current_name, size = _get_upload_info(source, transfer_id, part_bytes, locations)
    if current_name != name:
        raise OSError("the source changed while it was being copied")
    if is_staged := upload.is_staged(parts):
        checksum, corrupt_parts = _verify_parts(upload.read, parts)
    elif destination.info(*target).size == size:
        # A previous attempt may have already completed the upload.
        checksum, corrupt_parts = _verify_parts(
            partial(destination.read_file, destination.path(*target)), parts
        )
        corrupt_parts = corrupt_parts and parts
    else:
        checksum, corrupt_parts = None, parts
    for part in corrupt_parts:
        destination.write_file(_part_checksum_path(destination, name, part.offset), [])
    if corrupt_parts:
        raise OSError(
            f"{len(corrupt_parts)} of {len(parts)} parts are damaged, and will be copied again by the next run"
        )
    if is_staged:
        upload.finish(parts, *target)
    return Fingerprint(size, checksum)


def copy_in_parts(
    orders: DataFrame, source: ObjectStore, destination: ObjectStore, part_bytes: int
) -> DataFrame:
    """Eagerly copy the objects in parts and add each copy's size and checksum, or its ``error``."""
    stores = [source, destination]
    order_columns = [TRANSFER_ID, "part_bytes", *TRANSFER_LOCATIONS]
    with_part_size = orders.withColumn("part_bytes", lit(part_bytes).cast("bigint"))
    uploads = materialize(
        try_map_objects(
            with_part_size,
            stores,
            _begin_upload,
            order_columns,
            "upload string, total bigint",
            [TRANSFER_ID],
        )
    )

    offsets = explode(
        sequence(lit(0), greatest(col("total") - 1, lit(0)), "part_bytes")
    ).alias("offset")
    ranges = uploads.filter("error IS NULL").select(
        "upload", "total", *order_columns, offsets
    )
    ranges = ranges.withColumn(
        "size_bytes", least("part_bytes", col("total") - col("offset"))
    )
    input_columns = ["upload", "offset", "size_bytes", *TRANSFER_SOURCE]
    result_schema = "content_md5 string, is_new boolean"
    parts = materialize(
        try_map_objects(
            ranges,
            stores,
            _copy_part,
            input_columns,
            result_schema,
            ["upload", "offset"],
        )
    )

    sorted_parts = sort_array(collect_list(struct(*Part._fields))).alias("parts")
    parts_by_upload = parts.groupBy("upload", *order_columns).agg(
        sorted_parts, F.max("error").alias("error")
    )
    ready = parts_by_upload.filter("error IS NULL").drop("error")
    completed = try_map_objects(
        ready,
        stores,
        _complete_upload,
        ["upload", "parts", *order_columns],
        FINGERPRINT_SCHEMA,
        ["upload"],
    )
    outcomes = completed.unionByName(
        parts_by_upload.filter("error IS NOT NULL"), allowMissingColumns=True
    )
    results = outcomes.select(
        "upload", *Fingerprint._fields, col("error").alias("later_error")
    )
    error = coalesce("error", "later_error").alias("error")
    return materialize(
        uploads.join(results, "upload", "left").select(
            *orders.columns, *Fingerprint._fields, error
        )
    )
