"""Merge-on-read tables that are updated incrementally without being rewritten.

Parquet cannot be updated in place, so each step commits only its changed rows, and a table's merge
function combines them at read time. All tables in a log commit atomically, so they stay consistent
with each other if a job is interrupted.

Once a level has enough segments, they are compacted into one segment of the next level, whose tables are
partitioned. A step therefore reads only the latest few steps and the relevant partitions of the history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from curarium.runtime.filesystem import (
    commit_folder,
    committed_folders,
    escape_glob,
    glob_folders,
)
from curarium.runtime.session import create_literal_dataframe
from curarium.sources.versions import Version

COMPACTION_WIDTH = 8
# A compacted table has a power-of-two partition count within these bounds, and about this many rows per partition.
MIN_PARTITIONS = 16
MAX_PARTITIONS = 65_536
PARTITION_ROWS = 1_000_000


@dataclass(frozen=True)
class LoggedTable:
    """A table in a change log.

    ``merge`` reduces changes to current rows of the same schema. It must give the same result if some
    of the changes were already merged. By default the table is append-only. ``partition`` is an integer
    SQL expression, such as a hash or a day, that is equal for rows that are looked up together.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda changes: changes
    partition: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names


class ChangeLog:
    """A single-writer log of numbered steps committed to a set of tables."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Sequence[LoggedTable] = ()
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = tables

    def segments(self) -> list[Version]:
        """Return the active segments in commit order, each numbered by its last step."""
        return [segment for group in self._open_groups().values() for segment in group]

    def next_step(self) -> int:
        """Return the number after the last committed step, or 0 for an empty log."""
        return max((segment.number + 1 for segment in self.segments()), default=0)

    def changes(self, table: LoggedTable, near: DataFrame | None = None) -> DataFrame:
        """Read a table's committed changes, unmerged. With ``near``, prune partitions that none of its rows map to."""
        *compacted, recent = self._open_groups().values()
        if not table.partition:
            return self._scan(
                table, [segment for group in (*compacted, recent) for segment in group]
            )
        # Spark discovers partitions under one root at a time.
        history_dfs = [
            self._scan_partitioned(table, segment)
            for group in compacted
            for segment in group
        ]
        if history_dfs and near is not None:
            partition_filter = _build_partition_filter(table, near)
            history_dfs = [df.filter(partition_filter) for df in history_dfs]
        return reduce(
            DataFrame.union,
            [*(df.drop("part") for df in history_dfs), self._scan(table, recent)],
        )

    def read(self, table: LoggedTable) -> DataFrame:
        """Read a table's state as of the last committed step."""
        return table.merge(self.changes(table))

    @contextmanager
    def step(self, number: int) -> Iterator[Version]:
        """Compact any full levels and open a step. The block writes every table's changes, which commit atomically."""
        for level in range(len(self._open_groups())):
            if (
                len(level_segments := list(self._open_groups().values())[~level])
                >= COMPACTION_WIDTH
            ):
                with self._new_segment(
                    level + 1, level_segments[-1].number
                ) as compacted:
                    for table in self.tables:
                        self._merge(table, level_segments, compacted)
        with self._new_segment(0, number) as segment:
            yield segment

    def replaced_folders(self) -> list[str]:
        """List the folders made obsolete by compaction. They can be removed once no reader is using them."""
        active_suffixes = tuple(
            folder.removeprefix(self.root) for folder in self._open_groups()
        )
        return [
            path
            for path in glob_folders(self.spark, self.root, "level-*/from-*")
            if not path.endswith(active_suffixes)
        ]

    def _open_groups(self, min_levels: int = 1) -> dict[str, list[Version]]:
        """Map each level's active folder to its segments, top down. Folders are named by first step, so no others are listed."""
        groups, first_step = {}, 0
        for level in reversed(
            range(max(min_levels, len(glob_folders(self.spark, self.root, "level-*"))))
        ):
            folder = f"{self.root}/level-{level}/from-{first_step:09d}"
            names = committed_folders(self.spark, folder)
            groups[folder] = [
                Version(self.spark, int(name.split("-")[1]), f"{folder}/{name}")
                for name in names
            ]
            first_step = groups[folder][-1].number + 1 if names else first_step
        return groups

    @contextmanager
    def _new_segment(self, level: int, last_step: int) -> Iterator[Version]:
        folder = list(self._open_groups(level + 1))[~level]
        segment = Version(
            self.spark,
            last_step,
            f"{folder}/to-{last_step:09d}-{uuid.uuid4().hex[:12]}",
        )
        yield segment
        commit_folder(self.spark, segment.path)

    def _merge(
        self, table: LoggedTable, segments: Sequence[Version], target: Version
    ) -> None:
        changes_df = self._scan(table, segments)
        merged_df = table.merge(changes_df)
        if table.partition:
            partition_count = min(
                2
                ** ceil(log2(max(changes_df.count() / PARTITION_ROWS, MIN_PARTITIONS))),
                MAX_PARTITIONS,
            )
            partition_value = expr(
                f"pmod({table.partition}, {partition_count}) || '-of-{partition_count}'"
            )
            merged_df = merged_df.withColumn("part", partition_value).hint(
                "rebalance", "part"
            )
        target.write(table.name, merged_df, ["part"] if table.partition else [])

    def _scan(self, table: LoggedTable, segments: Sequence[Version]) -> DataFrame:
        if not segments:
            return create_literal_dataframe(self.spark, [], table.schema)
        folders = [_segment_table_path(table, segment) for segment in segments]
        return self.spark.read.schema(table.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _scan_partitioned(self, table: LoggedTable, segment: Version) -> DataFrame:
        return self.spark.read.schema(f"{table.schema}, part string").parquet(
            _segment_table_path(table, segment)
        )


def _segment_table_path(table: LoggedTable, segment: Version) -> str:
    return escape_glob(f"{segment.path}/{table.name}.parquet")


def _build_partition_filter(table: LoggedTable, df: DataFrame) -> Column:
    """Build a predicate that prunes a compacted table to the partitions of ``df``, for any partition count."""
    partition_ids = (
        df.selectExpr(f"pmod({table.partition}, {MAX_PARTITIONS})")
        .dropna()
        .distinct()
        .collect()
    )
    partition_counts = [2**power for power in range(MAX_PARTITIONS.bit_length())]
    literals = {
        f"'{partition_id % count}-of-{count}'"
        for (partition_id,) in partition_ids
        for count in partition_counts
    }
    return expr(f"part IN ({', '.join(sorted(literals))})") if literals else lit(False)
