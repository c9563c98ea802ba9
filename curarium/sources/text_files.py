"""Write lines to objects with exact names, which Spark's built-in writers do not support.

The data can be skewed, with one file holding a large share of all lines. Such a file is hash-partitioned
into parts of bounded size, which tasks render and upload in parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    to_json,
)

from curarium.model import OBJECT_KEY_COLUMNS
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import lookup
from curarium.sources.multipart import Part, open_upload
from curarium.sources.object_store import (
    FINGERPRINT_SCHEMA,
    ObjectStore,
    StoreClient,
    map_objects,
    write_objects,
)

PART_BYTES = 16 * 1024 * 1024


def _begin_upload(client: StoreClient, upload: str) -> tuple[bool]:
    open_upload(client, upload).begin()
    return (True,)


def _write_part(
    client: StoreClient, upload: str, offset: int, content: bytes
) -> tuple[int, str]:
    return open_upload(client, upload).write(offset, [content])


def _complete_upload(
    client: StoreClient, upload: str, bucket: str, key: str, written: list[dict]
) -> tuple[bool]:
    multipart_upload = open_upload(client, upload)
    parts = [Part(**part, is_new=True) for part in written]
    if multipart_upload.is_staged(parts):
        multipart_upload.finish(parts, bucket, key)
    elif client.info(bucket, key).size != sum(part.size_bytes for part in parts):
        # If an earlier task attempt had completed the upload, the object would have the expected size.
        raise OSError(f"parts of {bucket}/{key} are missing from {client.staging}")
    return (True,)


def _render_content(lines_df: DataFrame, *keys: str) -> DataFrame:
    """Build each group's ``content`` from its header, if any, followed by its sorted lines."""
    text = concat_ws("\n", F.max("header"), sort_array(collect_list("line")), lit(""))
    return lines_df.groupBy(*keys).agg(text.cast("binary").alias("content"))


def _write_in_parts(
    lines_df: DataFrame, files_df: DataFrame, store: ObjectStore
) -> None:
    """Write files as multipart uploads. Lines are hash-partitioned and sorted, so task retries write the same bytes."""
    upload_id = concat(
        lit(uuid.uuid4().hex), sha2(to_json(struct(*OBJECT_KEY_COLUMNS)), 256)
    )
    pending_df = files_df.withColumn("upload", upload_id)
    part_keys = ["upload", "part"]
    uploads_df = materialize(
        map_objects(
            pending_df, [store], _begin_upload, ["upload"], "begun boolean", ["upload"]
        )
    )
    upload_lines_df = lookup(
        lines_df.drop("header"),
        uploads_df.drop("header"),
        OBJECT_KEY_COLUMNS,
        spread_by=["line"],
    )
    part_lines_df = upload_lines_df.selectExpr(
        "upload", "pmod(xxhash64(line), part_count) AS part", "line"
    ).unionByName(
        uploads_df.selectExpr("upload", "0L AS part", "header"),
        allowMissingColumns=True,
    )
    sizes_df = part_lines_df.groupBy(part_keys).agg(
        F.sum(octet_length(coalesce("line", "header")) + 1).alias("size")
    )
    offset = F.sum("size").over(Window.partitionBy("upload").orderBy("part")) - col(
        "size"
    )
    parts_df = _render_content(part_lines_df, *part_keys).join(
        sizes_df.select(*part_keys, offset.alias("offset")), part_keys
    )
    written_df = map_objects(
        parts_df,
        [store],
        _write_part,
        ["upload", "offset", "content"],
        FINGERPRINT_SCHEMA,
        part_keys,
    )
    sorted_parts = sort_array(
        collect_list(struct("offset", "size_bytes", "content_md5"))
    ).alias("parts")
    manifests_df = (
        materialize(written_df.drop("content"))
        .groupBy("upload")
        .agg(sorted_parts)
        .join(uploads_df, "upload")
    )
    input_cols = ["upload", *OBJECT_KEY_COLUMNS, "parts"]
    completed_df = map_objects(
        manifests_df, [store], _complete_upload, input_cols, "done boolean", ["upload"]
    )
    completed_df.write.format("noop").mode("append").save()


def write_text_files(lines_df: DataFrame, store: ObjectStore) -> DataFrame:
    """Write ``(bucket_name, object_key, header, line)`` rows as one object per bucket and key, and return file stats.

    Each object is replaced atomically, so readers never see a partial file and reruns are
    idempotent. ``lines_df`` is read several times and should be cheap to scan.
    """
    file_size = F.sum(octet_length("line") + 1) + octet_length("header") + 1
    files_df = lines_df.groupBy(*OBJECT_KEY_COLUMNS, "header").agg(
        count("*").alias("line_count"), file_size.alias("file_bytes")
    )
    files_df = materialize(
        files_df.withColumn("part_count", ceil(col("file_bytes") / PART_BYTES))
    )
    large_files_df = files_df.filter("part_count > 1")
    if not large_files_df.isEmpty():
        _write_in_parts(lines_df, large_files_df, store)
        lines_df = lookup(
            lines_df,
            large_files_df.select(*OBJECT_KEY_COLUMNS),
            OBJECT_KEY_COLUMNS,
            "left_anti",
            spread_by=["line"],
        )
    write_objects(_render_content(lines_df, *OBJECT_KEY_COLUMNS), store, "content")
    return files_df.drop("header")
