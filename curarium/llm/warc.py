"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles.

A bundle is a sequence of independent frames, each holding many complete records, followed by a seek
table. Records in a frame are compressed together, and reading one record decompresses only one frame.
An archive is a directory of bundles plus a Parquet index from record id to bundle, frame and offset.

The index determines which bundles belong to the archive. Each task attempt writes to new file names,
and Spark commits only one attempt's index rows, so executor loss cannot drop or duplicate records.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    isnull,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    when,
)

from curarium.llm.joins import MaterializedTable
from curarium.llm.seekable_zstd import (
    Frame,
    read_frame,
    read_seek_table,
    encode_seek_table,
)
from curarium.llm.spans import null_as_empty
from curarium.runtime.filesystem import escape_glob, open_uri, qualify_path
from curarium.runtime.session import get_shuffle_partitions
from curarium.scaling.skew import lookup
from curarium.sources.versions import new_version

INDEX_SCHEMA = (
    "record_id string, bundle string, frame int, offset bigint, length bigint"
)
# The standard WARC profile for a record whose payload has already been archived.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Reads are partitioned into ranges of this many frames, so a large bundle is split across tasks.
FRAMES_PER_READ = 8
_END_OF_HEADER = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)


@dataclass(frozen=True)
class Archive:
    """A fully written archive in the directory ``path``."""

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Return each record's ``bundle`` and ``frame``, and its ``offset`` and ``length`` within that frame."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(
            escape_glob(f"{self.path}/index.parquet")
        )

    def records(self) -> DataFrame:
        """Return all records as stored. A revisit has an empty ``payload`` and references ``refers_to_id``.

        The other columns are ``record_id``, ``record_type``, ``page_id``, ``url`` and ``stated_digest``.
        """
        return self._read(self.index())

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Return the :meth:`records` matching the given ``record_id`` values, decompressing only their frames."""
        return self._read(
            self.index().join(record_ids.select("record_id"), "record_id", "left_semi")
        )

    def pages(self) -> DataFrame:
        """Return the archived ``(page_id, url, html)`` rows, with revisits resolved."""
        resolved = resolve_revisits(self.records(), ["payload"])
        return resolved.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )

    def _read(self, index_df: DataFrame) -> DataFrame:
        bundles_uri = qualify_path(self.spark, f"{self.path}/bundles")

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = open_uri(bundles_uri)
            entries = (entry for batch in batches for entry in batch.to_pylist())
            for bundle, bundle_entries in groupby(
                entries, lambda entry: entry["bundle"]
            ):
                with fs.open_input_file(f"{root}/{bundle}") as file:
                    frames = read_seek_table(file)
                    for frame_index, frame_entries in groupby(
                        bundle_entries, lambda entry: entry["frame"]
                    ):
                        content = read_frame(file, frames[frame_index])
                        parts = [
                            _split_record(
                                content[e["offset"] : e["offset"] + e["length"]]
                            )
                            for e in frame_entries
                        ]
                        yield pa.record_batch(
                            list(map(list, zip(*parts, strict=True))),
                            ["header", "payload"],
                        )

        frame_range = floor(col("frame") / FRAMES_PER_READ)
        partitioned = index_df.drop("record_id").repartition(
            get_shuffle_partitions(self.spark), "bundle", frame_range
        )
        raw = partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
            read_partition, "header string, payload binary"
        )
        return raw.select(
            _extract_header_field("WARC-Record-ID").alias("record_id"),
            _extract_header_field("WARC-Type").alias("record_type"),
            _extract_header_field("Page-ID").cast("bigint").alias("page_id"),
            nullif(_extract_header_field("WARC-Target-URI"), lit("about:blank")).alias(
                "url"
            ),
            substring_index(
                _extract_header_field("WARC-Payload-Digest"), ":", -1
            ).alias("stated_digest"),
            _extract_header_field("WARC-Refers-To").alias("refers_to_id"),
            "payload",
        )


def _extract_header_field(name: str) -> Column:
    return nullif(regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), lit(""))


def _split_record(record: bytes) -> tuple[str, bytes]:
    """Split a record into its WARC header and the payload that follows its HTTP header."""
    header, _, rest = record.partition(_END_OF_HEADER)
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    if (
        not header.startswith(b"WARC/")
        or not length_match
        or rest[int(length_match[1]) :] != _END_OF_HEADER
    ):
        raise ValueError("the index does not point at a whole WARC record")
    return header.decode(), rest[: int(length_match[1])].partition(_END_OF_HEADER)[2]


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it references, adding that page id as ``refers_to``."""
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(*columns)
    targets = responses.select(
        col("record_id").alias("refers_to_id"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    resolved = lookup(
        revisits,
        targets.dropDuplicates(["refers_to_id"]),
        ["refers_to_id"],
        "left",
        spread_by=["page_id"],
    )
    return responses.withColumn("refers_to", lit(None).cast("bigint")).unionByName(
        resolved
    )


def _generate_record_id(page_id: Column, url: Column, digest: Column) -> Column:
    """Derive a deterministic UUID from the capture, so that task retries produce the same id."""
    md5_hex = md5(concat_ws(" ", null_as_empty(page_id.cast("string")), url, digest))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit(first_line), *lines).cast("binary"), lit(_END_OF_HEADER)
    )


def build_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Serialize each ``(page_id, url, html)`` row to ``(record_id, record)``, with the record as bytes.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes
    a response and the others become revisits of it. Only digests are shuffled to find duplicates.
    """
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    payload = null_as_empty("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    candidates = captures.filter(length("payload") >= min_revisit_bytes)
    duplicates = (
        candidates.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    joined = MaterializedTable.of(duplicates.drop("n")).attach(
        captures, ["digest"], spread_by=["page_id"]
    )

    original = when(col("first") != sort_key, col("first"))
    is_revisit = original.isNotNull()
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    record_id = _generate_record_id(col("page_id"), col("url"), col("digest"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    block = concat(_build_header("HTTP/1.1 200 OK", http_fields), body)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit,
            _generate_record_id(original["page_id"], original["url"], col("digest")),
        ),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("block"),
    }
    record = concat(
        _build_header("WARC/1.1", warc_fields), "block", lit(_END_OF_HEADER)
    )
    return joined.withColumn("block", block).select(
        record_id.alias("record_id"), record.alias("record")
    )


def _group_into_frames(
    batches: Iterable[pa.RecordBatch], frame_bytes: int
) -> Iterator[tuple[list[str], list[bytes]]]:
    """Yield ``(ids, records)`` groups, flushing each once it reaches ``frame_bytes``."""
    ids, records, size = [], [], 0
    for batch in batches:
        for record_id, record in zip(*batch.columns, strict=True):
            ids.append(record_id.as_py())
            records.append(record.as_py())
            size += len(records[-1])
            if size >= frame_bytes:
                yield ids, records
                ids, records, size = [], [], 0
    if records:
        yield ids, records


def write_archive(
    pages: DataFrame,
    out_dir: str | None = None,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> Archive:
    """Write ``(page_id, url, html)`` rows as a new archive version in ``out_dir``.

    Each row produces one record, and other columns are ignored. Null HTML becomes an empty payload. A
    null or empty URL is stored as ``about:blank`` and read back as null, and line breaks in a URL are
    percent-encoded. When deduplicating payloads, null ids sort last and ties are broken by URL. Exact
    duplicate rows produce identical records. Empty input produces an archive with no bundles. A very
    large page is compressed in one piece, which needs a few times its size in memory.

    Args:
        captured_at: The capture timestamp of the records. Defaults to the current time.
        frame_bytes: The uncompressed size at which a frame is flushed. Records are never split.
        bundle_bytes: The file size at which a task rolls over to a new bundle.
        compression_level: The Zstandard compression level.
    """
    spark = pages.sparkSession
    records = build_records(pages, captured_at or datetime.now(UTC), min_revisit_bytes)
    with new_version(spark, out_dir) as version:
        bundles_uri = qualify_path(spark, f"{version.path}/bundles")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = open_uri(bundles_uri)
            compressor = zstandard.ZstdCompressor(
                level=compression_level, write_checksum=True
            )
            groups = _group_into_frames(batches, frame_bytes)
            group = next(groups, None)
            while group:
                fs.create_dir(root)
                bundle_name = f"{uuid.uuid4().hex}.warc.zst"
                frames = []
                with fs.open_output_stream(
                    f"{root}/{bundle_name}", compression=None
                ) as file:
                    while group and file.tell() < bundle_bytes:
                        content = b"".join(group[1])
                        yield _build_index_entries(bundle_name, len(frames), *group)
                        frames.append(
                            Frame(
                                file.tell(),
                                file.write(compressor.compress(content)),
                                len(content),
                            )
                        )
                        group = next(groups, None)
                    file.write(encode_seek_table(frames))

        version.write("index", records.mapInArrow(write_partition, INDEX_SCHEMA))
    return Archive(spark, version.path)


def _build_index_entries(
    bundle: str, frame_index: int, ids: list[str], records: list[bytes]
) -> pa.RecordBatch:
    lengths = pa.array(map(len, records), pa.int64())
    offsets = lengths.to_numpy().cumsum() - lengths.to_numpy()
    location_columns = [
        pa.repeat(bundle, len(ids)),
        pa.repeat(pa.scalar(frame_index, pa.int32()), len(ids)),
    ]
    names = ["record_id", "bundle", "frame", "offset", "length"]
    return pa.record_batch([pa.array(ids), *location_columns, offsets, lengths], names)
