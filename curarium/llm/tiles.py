"""Compare query (guest) rows with reference (host) rows per key, in tiles that fit one task at any group size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, octet_length, when

from curarium.llm.batches import iter_text_slices
from curarium.llm.joins import MaterializedTable
from curarium.runtime.session import get_shuffle_partitions

# Target size of each side of a tile. A row counts as its payload size plus a fixed overhead.
TILE_BYTES = 1 << 20
ROW_BYTES = 2048
_TILE_KEY_COLUMNS = ["key", "host_block", "guest_block"]


class TileMember(NamedTuple):
    """A document in a tile, with a caller-defined integer tag, its decoded payload and its group key."""

    id: int
    tag: int
    content: Any
    key: int = 0


def compare_in_tiles(
    seats: DataFrame,
    payloads: DataFrame,
    decode: Callable[[pa.Array], Iterable],
    compare: Callable[[list[TileMember], list[TileMember]], Iterable[tuple[int, ...]]],
    columns: list[str],
) -> DataFrame:
    """Call ``compare(references, queries)`` per tile, covering each reference-query pair of a key exactly once.

    For large keys, both sides are hash-partitioned into blocks by id, and each pair of blocks forms a
    tile. Row pairs are never materialized: a task outputs only what ``compare`` yields.

    Args:
        seats: Group memberships ``(key, id, is_guest, tag)``. ``is_guest`` is true for query rows and
            false for reference rows.
        payloads: ``(id, payload)``, where the payload is string or binary.
        decode: Converts a batch of payloads into the values that ``compare`` needs, one per payload.
        columns: The names of the integer columns that ``compare`` yields.
    """
    spark = seats.sparkSession
    schema = ", ".join(f"{name} bigint" for name in columns)
    memberships = MaterializedTable.of(seats)
    if not memberships.row_count:
        return spark.range(0).select(*(col("id").alias(name) for name in columns))

    def count_blocks(side: Column) -> Column:
        return greatest(
            ceil(F.sum(when(side, col("bytes") + ROW_BYTES)) / TILE_BYTES), lit(1)
        )

    sizes = payloads.select("id", octet_length("payload").alias("bytes"))
    sizes = memberships.attach(sizes, ["id"], "inner", spread_by=["id"])
    is_query = col("is_guest")
    n_blocks = sizes.groupBy("key").agg(
        count_blocks(~is_query).alias("hosts"), count_blocks(is_query).alias("guests")
    )
    rows = memberships.attach(payloads, ["id"], "inner", spread_by=["id"])
    rows = MaterializedTable.of(n_blocks.filter("hosts > 1 OR guests > 1")).attach(
        rows, ["key"], spread_by=["id"]
    )
    other_blocks = "explode(sequence(0, IF(is_guest, hosts, guests) - 1)) AS other"
    replicated = rows.fillna(1, ["hosts", "guests"]).selectExpr("*", other_blocks)
    tiled = replicated.selectExpr(
        "key",
        "IF(is_guest, other, pmod(xxhash64(id), hosts)) AS host_block",
        "IF(is_guest, pmod(xxhash64(id), guests), other) AS guest_block",
        "is_guest",
        "id",
        "tag",
        "payload",
    )

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            *metadata_columns, payload_column = batch.columns
            contents = (
                content
                for chunk in iter_text_slices(payload_column)
                for content in decode(chunk)
            )
            metadata = (
                column.to_numpy(zero_copy_only=False).tolist()
                for column in metadata_columns
            )
            yield from zip(*metadata, contents, strict=True)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, ...]]:
        for _, tile in groupby(decode_rows(batches), itemgetter(0, 1, 2)):
            references, queries = [], []
            for key, _, _, is_query, *fields in tile:
                (queries if is_query else references).append(TileMember(*fields, key))
            if references and queries:
                yield from compare(references, queries)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(compare_tiles(batches), 10_000):
            yield pa.record_batch(
                [pa.array(values, pa.int64()) for values in zip(*results, strict=True)],
                columns,
            )

    return (
        tiled.repartition(get_shuffle_partitions(spark), *_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS)
        .mapInArrow(process_partition, schema)
    )
