"""Helpers for running NumPy code on Arrow batches of a column with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curarium.functions.sql import unique_column_name

# Intermediate arrays are many times larger than the input text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def add_arrow_columns(
    df: DataFrame,
    text_col: Column,
    func: Callable[[pa.Array], tuple],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns declared in ``output_ddl`` using an Arrow UDF. Only ``text_col`` leaves the JVM.

    ``func`` receives about ``slice_bytes`` of ``text_col`` at a time, with nulls replaced by empty
    strings, and returns one array per output column. Longer texts are passed whole, never split.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = []
        for text_slice in iter_text_slices(texts, slice_bytes):
            columns = [
                pa.array(values).cast(field.type)
                for values, field in zip(func(text_slice), fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(results) if results else pa.array([], pa.struct(fields))

    # The UDF is deterministic, but is marked otherwise so that Spark does not re-evaluate it for filters on its result.
    result = arrow_udf(process_batch, schema).asNondeterministic()(text_col)
    struct_name = unique_column_name("_batch_result", df.columns)
    output_cols = {name: col(struct_name)[name] for name in schema.names}
    return df.withColumn(struct_name, result).withColumns(output_cols).drop(struct_name)


def map_in_arrow_by_position(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` with positional column names, because PySpark fails on names with dots or backticks."""
    return df.toDF(*(f"column_{i}" for i in range(len(df.columns)))).mapInArrow(
        func, schema
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` from a string array, replacing nulls with empty strings."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + 1
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    for start, stop in pairwise([*slice_starts, len(texts)]):
        yield pc.fill_null(texts[start:stop], "")
        # Arrow's memory pool would otherwise retain freed buffers, on top of what the JVM and the next operator need.
        pa.default_memory_pool().release_unused()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of a string array and its offsets. The array must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
