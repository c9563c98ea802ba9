"""Skew-tolerant joins and aggregations.

Registry data is skewed: a control subject, a template record or a missing ID can account for a third
of all rows. Aggregations handle this through map-side partial aggregation. Joins do not, and Spark's
adaptive skew handling does not apply when one side of the join is an aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from curarium.functions.sql import quote, unique_column_name
from curarium.runtime.scratch import materialize
from curarium.runtime.session import fits_broadcast, get_shuffle_partitions

SPLITS_PER_PARTITION = 4
# Split hot keys this finely even on a small cluster, because a few large splits hash unevenly across tasks.
MIN_SPLITS = 256
# By default, keys on fewer than one in this many rows are not detected, which bounds the counters per task.
MAX_SHARE_DENOMINATOR = 4096
# With this many hash buckets per threshold share of the rows, a bucket is hot only if it holds a hot key.
BUCKETS_PER_SHARE = 16
# Rows per side in one tile of a many-to-many join.
TILE_ROWS = 512
# Sorting this many short cells takes tens of MB in wide format, and about 200 MB with one row per cell.
CELLS_PER_TASK = 2_000_000


def get_split_count(spark: SparkSession) -> int:
    """Return the number of equal splits needed for hash partitioning to balance them across tasks."""
    return SPLITS_PER_PARTITION * get_shuffle_partitions(spark)


def estimate_partition_count(table: DataFrame, cells_per_row: int) -> int:
    """Estimate the number of partitions needed to bound the cells per task. Triggers a row count.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by their compressed size.
    """
    return max(
        table.sparkSession.sparkContext.defaultParallelism,
        ceil(table.count() * cells_per_row / CELLS_PER_TASK),
    )


def _hash_sql(names: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quote, names))})"


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows over its keys.

    Keys are counted by hash bucket, so measuring shuffles only counters. ``hot_buckets`` maps
    each bucket above the skew threshold to its number of splits.
    """

    keys: Sequence[str]
    row_count: int
    bucket_count: int
    hot_buckets: Mapping[int, int]

    def pieces(self) -> Column:
        """Return the number of splits for a row's key: 1 unless the key is hot."""
        if not self.hot_buckets:
            return lit(1)
        entries = ", ".join(
            f"{bucket}L, {split_count}"
            for bucket, split_count in self.hot_buckets.items()
        )
        return expr(
            f"coalesce(map({entries})[pmod({_hash_sql(self.keys)}, {self.bucket_count})], 1)"
        )

    def is_hot(self) -> Column:
        """Return a predicate that matches every hot key, and the few other keys in the same hash bucket."""
        return self.pieces() > 1


def measure_key_distribution(
    rows: DataFrame, keys: Sequence[str], one_in: int | None = None
) -> KeyDistribution:
    """Detect keys that occur on more than ``1 / one_in`` of the rows, in one pass over the key columns.

    The default threshold is a fraction of a shuffle partition. Fewer than ``one_in`` buckets can
    exceed it, which bounds the data collected to the driver.
    """
    split_count = get_split_count(rows.sparkSession)
    one_in = one_in or min(split_count, MAX_SHARE_DENOMINATOR)
    split_count, bucket_count = max(
        split_count, one_in, MIN_SPLITS
    ), BUCKETS_PER_SHARE * max(one_in, MIN_SPLITS)
    counts_df = (
        rows.selectExpr(f"pmod({_hash_sql(keys)}, {bucket_count}) AS bucket")
        .rollup("bucket")
        .count()
    )
    top_buckets = dict(counts_df.orderBy(desc("count")).take(one_in + 1))
    total = top_buckets.pop(None, 0)
    hot_buckets = {
        bucket: count * split_count // total + 1
        for bucket, count in top_buckets.items()
        if count * one_in > total
    }
    return KeyDistribution(keys, total, bucket_count, hot_buckets)


def find_hot_keys(rows: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Return the keys on at least ``min_share`` of the rows, with their exact ``row_count`` and the ``total_rows``.

    A hot key can only be in a hot hash bucket. A second pass counts just the keys in those buckets, so
    the long tail of keys is never shuffled.
    """
    distribution = measure_key_distribution(rows, keys, one_in=ceil(1 / min_share) + 1)
    counts_df = (
        rows.filter(distribution.is_hot())
        .groupBy(*map(quote, keys))
        .agg(F.count("*").alias("row_count"))
    )
    hot_keys_df = counts_df.filter(
        col("row_count") / max(distribution.row_count, 1) >= min_share
    )
    return hot_keys_df.withColumn(
        "total_rows", lit(distribution.row_count).cast("bigint")
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared column names, preserving the left side's column order.

    Setting ``partitions`` forces a sort-merge join with that many partitions, so neither side is broadcast.
    """
    if partitions:
        left, right = (
            side.repartition(partitions, *map(quote, on)).hint("merge")
            for side in (left, right)
        )
    existing_columns = [*left.columns, *right.columns]
    key_aliases = {
        key: unique_column_name(f"_right_{index}", existing_columns)
        for index, key in enumerate(on)
    }
    equality_op = "<=>" if nulls_match else "="
    condition = expr(
        " AND ".join(
            f"{quote(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, *, nulls_match: bool = False
) -> DataFrame:
    """Semi-join the table to ``keys`` ahead of a shuffle, if the keys are small enough to broadcast.

    This is only an optimization: otherwise the table is returned unfiltered.
    """
    if not fits_broadcast(keys):
        return table
    return equi_join(
        table, keys.distinct(), keys.columns, "left_semi", nulls_match=nulls_match
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
    may_broadcast: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Join rows that may have hot keys to a lookup table that has few rows per key.

    A table within the session's broadcast threshold needs no shuffle. If instead the keys of ``rows`` fit
    that threshold, the table is prefiltered to them, without a shuffle. Then the join is salted: the
    rows of a hot key are spread over several salt values, and the table's rows for that key are
    replicated for each value. Other keys join as usual.

    Args:
        spread_by: Columns that distinguish rows with the same key. They are hashed to derive the
            salt, so it is deterministic across task retries.
        keys_like: A DataFrame that is cheaper to scan than ``rows`` and has the same hot keys. It
            affects only partition balance, never the result.
        may_broadcast: False for a table that can be far larger than Spark's estimate, which gives
            every string column an equal share of the file size and counts an array as one element.
        partitions: The partition count for a shuffle join, overriding the session's.
    """
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if mismatched_keys := [key for key in on if row_types[key] != table_types[key]]:
        raise ValueError(
            f"join columns differ in type between the two tables: {', '.join(mismatched_keys)}"
        )
    if may_broadcast and fits_broadcast(table):
        return equi_join(rows, table, on, how, nulls_match=nulls_match)
    table = prefilter_by_keys(
        table, rows.selectExpr(*map(quote, on)), nulls_match=nulls_match
    )
    if not may_broadcast:
        table = table.hint("merge")
    distribution = measure_key_distribution(
        rows if keys_like is None else keys_like, on
    )
    if not distribution.hot_buckets:
        return equi_join(
            rows, table, on, how, nulls_match=nulls_match, partitions=partitions
        )
    salt_count = distribution.pieces()
    salt_col = unique_column_name("_salt", [*row_types, *table_types])
    salted_df = rows.withColumn(
        salt_col, pmod(expr(_hash_sql(spread_by)), salt_count).cast("int")
    )
    replicated_df = table.withColumn(
        salt_col, explode(sequence(lit(0), salt_count - 1))
    )
    return equi_join(
        salted_df,
        replicated_df,
        [*on, salt_col],
        how,
        nulls_match=nulls_match,
        partitions=partitions,
    ).drop(salt_col)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, for results that are inherently pairwise.

    The cross product of a large key is split into square tiles, which balances the output across tasks.
    Both sides are read several times and should be cheap to scan.
    """
    tagged_keys_df = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    grid_sizes_df = materialize(
        tagged_keys_df.groupBy(*on)
        .agg(
            F.ceil(count_if("_is_left") / TILE_ROWS).alias("_height"),
            F.ceil(count_if(~col("_is_left")) / TILE_ROWS).alias("_width"),
        )
        .filter("_height > 1 OR _width > 1")
    )
    if grid_sizes_df.isEmpty():
        return equi_join(left, right, on)

    tile_keys = [*on, "_tile_row", "_tile_column"]

    def assign_tiles(
        df: DataFrame,
        salt_col: str,
        salt_count_col: str,
        replica_col: str,
        replica_count_col: str,
    ) -> DataFrame:
        with_grid_df = lookup(
            df, grid_sizes_df, on, "left", spread_by=df.columns
        ).fillna(1, [salt_count_col, replica_count_col])
        tiled_df = with_grid_df.filter(f"{replica_count_col} > 0").selectExpr(
            *map(quote, df.columns),
            f"pmod({_hash_sql(df.columns)}, {salt_count_col}) AS {salt_col}",
            f"explode(sequence(0, {replica_count_col} - 1)) AS {replica_col}",
        )
        # An explicit partition count stops AQE from coalescing tiles, which look small before the join.
        return tiled_df.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)

    left_tiles = assign_tiles(left, "_tile_row", "_height", "_tile_column", "_width")
    right_tiles = assign_tiles(right, "_tile_column", "_width", "_tile_row", "_height")
    return equi_join(left_tiles, right_tiles, tile_keys).drop(
        "_tile_row", "_tile_column"
    )


def latest_by(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, with any extra aggregates over all of the key's rows.

    This uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    value_columns_sql = ", ".join(
        quote(name) for name in rows.columns if name not in keys
    )
    latest = expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(map(quote, order))})) AS _latest"
    )
    # Spark uses sort-based aggregation for strings. IDs and paths share long prefixes, so a hash sorts much faster.
    grouped_df = rows.groupBy(expr(_hash_sql(keys)), *map(quote, keys)).agg(
        latest, *aggregates
    )
    aggregate_columns = grouped_df.columns[len(keys) + 2 :]
    return grouped_df.selectExpr(
        *map(quote, keys), "_latest.*", *map(quote, aggregate_columns)
    )
