"""Stream CSV files through Python's ``csv`` parser on executors, for cases Spark's reader cannot handle.

Spark's reader applies one header to all files, rewrites line breaks inside quotes, and reads a multiline
file in a single task. This module splits large files at exact record boundaries. After a line break a parser
is either inside quotes or between records, so tasks first compute each byte range's end state for both cases.
Chaining those state transitions from the start of the file gives the true record boundaries.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from curarium.runtime.filesystem import open_uri
from curarium.runtime.scratch import materialize
from curarium.runtime.session import get_shuffle_partitions

PIECE_BYTES = 32 * 1024 * 1024
LINES_PER_BATCH = 8192
_BUFFER_BYTES = 1 << 16
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|lz4|zst)\z"
_STRING_LIST_TYPE = pa.list_(pa.string())
# A quoted field, or a quote in the middle of a field, where it is a literal character.
_QUOTE_PATTERN = rb'(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])"'
_UP_TO_OPEN_QUOTE_PATTERN = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTE_PATTERN)
_RECORD_PATTERN = re.compile(rb'(?:[^"\r\n]++|%b)*+[\r\n]' % _QUOTE_PATTERN)
_RANGE_SCAN_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "line": pa.int64(),
        "record": pa.int64(),
        "opens": pa.bool_(),
        "stays_open": pa.bool_(),
    }
)


def _join_path(root: str, path: str) -> str:
    return "/".join(filter(None, [root, path]))


def _find_next_line_start(file: pa.NativeFile, start: int, stop: int) -> int | None:
    """Return the offset after the first line break in a byte range, or None if there is none."""
    for offset in range(start, stop, _BUFFER_BYTES):
        if line_break := re.search(
            rb"[\r\n]", file.read_at(min(_BUFFER_BYTES, stop - offset), offset)
        ):
            return offset + line_break.end()
    return None


def _scan_byte_range(file: pa.NativeFile, start: int) -> dict | None:
    """Compute the quote state transitions for the lines that begin in a byte range, the first at offset ``line``.

    If that offset is between records, ``opens`` indicates whether the lines end inside quotes. If it is
    inside quotes, ``stays_open`` indicates the same, and ``record`` is the offset of the next record.
    """
    stop = min(start + PIECE_BYTES, file.size())
    line_start = _find_next_line_start(file, start, stop) if start else 0
    if line_start is None:
        return None
    data = file.read_at(
        (_find_next_line_start(file, stop, file.size()) or file.size()) - line_start,
        line_start,
    )
    unquoted = data if start else data.removeprefix(BOM_UTF8)
    quoted = b'"' + data
    opens, stays_open = (
        _UP_TO_OPEN_QUOTE_PATTERN.match(text).end() < len(text)
        for text in (unquoted, quoted)
    )
    record_tail = _RECORD_PATTERN.match(quoted)
    return {
        "line": line_start,
        "record": record_tail and line_start + record_tail.end() - 1,
        "opens": opens,
        "stays_open": stays_open,
    }


def _resolve_split_boundaries(surveys: pa.Table) -> pa.Table:
    starts, in_quotes = [], False
    for range_scan in surveys.sort_by("line").to_pylist():
        if (start := range_scan["record" if in_quotes else "line"]) is not None:
            starts.append(start)
        in_quotes = range_scan["stays_open" if in_quotes else "opens"]
    stops = pa.array([*starts[1:], None], pa.int64())
    return pa.table(
        {
            "file_path": surveys["file_path"][: len(starts)],
            "start": starts,
            "stop": stops,
        }
    )


def _split_files(files_df: DataFrame, root_uri: str) -> DataFrame:
    """Return record-aligned splits as ``(file_path, start, stop)``. A file's last split has a null ``stop``."""

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_uri(root_uri)
        for path, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with filesystem.open_input_file(_join_path(root, path)) as file:
                if range_scan := _scan_byte_range(file, start):
                    yield pa.RecordBatch.from_pylist(
                        [{"file_path": path, **range_scan}], _RANGE_SCAN_SCHEMA
                    )

    ranges_df = files_df.selectExpr(
        "file_path", f"explode(sequence(0, size_bytes - 1, {PIECE_BYTES})) AS start"
    )
    range_scans_df = ranges_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "file_path", "start"
    ).mapInArrow(
        scan_ranges,
        "file_path string, line bigint, record bigint, opens boolean, stays_open boolean",
    )
    splits_df = range_scans_df.groupBy("file_path").applyInArrow(
        _resolve_split_boundaries, "file_path string, start bigint, stop bigint"
    )
    return materialize(splits_df)


def _records(stream: pa.NativeFile, at_start: bool) -> Iterator[list[str]]:
    text = io.TextIOWrapper(
        stream, "utf-8-sig" if at_start else "utf-8", "replace", newline=""
    )
    return filter(None, csv.reader(text))


def _read_records_in_range(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[list[str]]:
    return _records(
        pa.BufferedInputStream(
            file.get_stream(start, stop - start), 16 * _BUFFER_BYTES
        ),
        start == 0,
    )


def _to_record_batches(
    path: str, header: list[str] | None, records: Iterator[list[str]]
) -> Iterator[pa.RecordBatch]:
    """Convert CSV records to Arrow batches. Without a header from an earlier split, the first record is the header."""
    if header is None and (header := next(records, None)):
        records = chain([None], records)
    for chunk in batched(records, LINES_PER_BATCH):
        columns = [
            pa.repeat(path, len(chunk)),
            pa.repeat(pa.scalar(header, _STRING_LIST_TYPE), len(chunk)),
            pa.array(chunk, _STRING_LIST_TYPE),
        ]
        yield pa.record_batch(columns, ["file_path", "header", "fields"])


def read_csv_lines(files_df: DataFrame, root_uri: str) -> DataFrame:
    """Parse distinct files ``(file_path, size_bytes)`` under a root into ``(file_path, header, fields)`` rows.

    Lines may end in LF or CRLF, blank lines are skipped, and quoted text is preserved unchanged. Every
    file has its own header, whose row has null ``fields``. A large file is split across tasks unless
    it is compressed, and gives the same rows either way.
    """

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_uri(root_uri)
        csv.field_size_limit(sys.maxsize)
        for path, start, stop in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            if start is None:
                with filesystem.open_input_stream(
                    _join_path(root, path), buffer_size=_BUFFER_BYTES
                ) as stream:
                    yield from _to_record_batches(
                        path, None, _records(stream, at_start=True)
                    )
                continue
            with filesystem.open_input_file(_join_path(root, path)) as file:
                header = next(_read_records_in_range(file, 0, start), None)
                yield from _to_record_batches(
                    path,
                    header,
                    _read_records_in_range(file, start, stop or file.size()),
                )

    should_split = (col("size_bytes") > PIECE_BYTES) & ~concat(
        lit(root_uri), "file_path"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    splits_df = files_df.filter(~should_split).selectExpr(
        "file_path", "bigint(NULL) AS start", "bigint(NULL) AS stop"
    )
    if not files_df.filter(should_split).isEmpty():
        splits_df = splits_df.union(
            _split_files(files_df.filter(should_split), root_uri)
        )
    repartitioned_df = splits_df.repartition(
        get_shuffle_partitions(files_df.sparkSession), "file_path", "start"
    )
    return repartitioned_df.mapInArrow(
        parse_splits, "file_path string, header array<string>, fields array<string>"
    )
