"""Parquet tables that are bucketed and sorted by a key, with a Bloom filter on it.

Spark joins and groups such a table on its key without a shuffle. When filtering on a few keys, it prunes
buckets and skips row groups using min/max statistics and the Bloom filter. Spark reads bucketing
metadata only from its catalog, so each table is registered there temporarily under a random name.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession

from curarium.functions.sql import quote
from curarium.runtime.filesystem import escape_glob, qualify_path
from curarium.runtime.session import estimate_size_bytes, get_shuffle_partitions
from curarium.scaling.skew import equi_join

BUCKET_BYTES = 128 * 1024 * 1024
MAX_BUCKETS = 65_536
# A lookup reads whole row groups, so they are much smaller than the default.
ROW_GROUP_BYTES = 8 * 1024 * 1024
# Use a shuffle hash join instead of a sort-merge join if the keys' table has at most this many bytes per bucket.
HASHED_BYTES = 16 * 1024 * 1024


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit. Its files and existing scans stay valid."""
    name = f"curarium_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketLayout:
    """A bucket key and bucket count. Tables with the same layout can be joined without a shuffle."""

    key: str
    count: int

    @classmethod
    def sized_for(cls, df: DataFrame, key: str) -> BucketLayout:
        """Choose a power-of-two bucket count: at least one per shuffle partition, and more for large inputs."""
        partitions = get_shuffle_partitions(df.sparkSession)
        # Spark's estimate is the file size for a scan, but can be far too high after a join.
        target_count = min(
            max(estimate_size_bytes(df) / BUCKET_BYTES, partitions),
            16 * partitions,
            MAX_BUCKETS,
        )
        return cls(key, 2 ** ceil(log2(target_count)))

    def write(self, df: DataFrame, path: str, *, are_few: bool = False) -> None:
        """Write one file per non-empty bucket, using one task per bucket, or a single task if ``are_few`` is set."""
        options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            f"parquet.bloom.filter.enabled#{self.key}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            # Spark lists the table after writing it, and would otherwise treat its path as a glob pattern.
            "__globPaths__": False,
        }
        writer = df.repartition(
            1 if are_few else self.count, quote(self.key)
        ).write.options(**options)
        with _temporary_table_name(df.sparkSession) as name:
            external_writer = writer.option("path", qualify_path(df.sparkSession, path))
            external_writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                name, "parquet"
            )

    def scan(
        self, spark: SparkSession, root: str, tables: Sequence[str], schema: str
    ) -> DataFrame:
        """Read several tables under ``root`` as a single bucketed scan."""
        tables_glob = "{" + ",".join(tables) + "}"
        location = posixpath.join(escape_glob(qualify_path(spark, root)), tables_glob)
        bucket_clause = f"CLUSTERED BY ({quote(self.key)}) SORTED BY ({quote(self.key)}) INTO {self.count} BUCKETS"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet {bucket_clause} LOCATION '{escaped_location}'"
            )
            return spark.table(name)

    def match(self, bucketed_df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join a bucketed scan with the keys of another table, without shuffling the scan."""
        # Match the bucket count, or Spark might shuffle the scan to match the keys' partitioning instead.
        keys_df = (
            other_df.select(quote(self.key))
            .distinct()
            .repartition(self.count, quote(self.key))
        )
        fits_memory = estimate_size_bytes(other_df) <= self.count * HASHED_BYTES
        return equi_join(
            bucketed_df,
            keys_df.hint("shuffle_hash") if fits_memory else keys_df,
            [self.key],
            how,
        )
