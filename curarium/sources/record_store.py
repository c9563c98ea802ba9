"""A versioned registry that supports point lookups and updates without touching other records.

Version 0 is a full snapshot, and each later version is a delta of inserted or updated records. All are
plain Parquet tables with the same bucketing, so Spark can look up a few ids by skipping files and row groups,
and merge a patch of any size without shuffling the registry. A version becomes visible once it is
committed. If a concurrent writer commits the same version number first, the edit is retried on top of it.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from curarium.functions.cells import is_in_values
from curarium.functions.sql import quote, unique_column_name
from curarium.model import RECORD_ID
from curarium.operators.columns import (
    blank_to_null,
    require_columns,
    select_columns,
    cast_to_string,
)
from curarium.operators.extract import (
    MAX_COLLECTED_IDS,
    Ids,
    collect_ids_if_small,
    ids_to_dataframe,
)
from curarium.operators.upsert import validate_patch, get_changed_records
from curarium.runtime.scratch import materialize
from curarium.runtime.session import create_literal_dataframe
from curarium.sources.bucketed import BucketLayout
from curarium.sources.versions import (
    ConflictError,
    Version,
    latest_version,
    new_version,
    read_version,
    redone_on_conflict,
)

RECORDS_TABLE = "records.parquet"
# The version that inserted or last modified a record.
RECORD_VERSION = "_record_version"

Edit = Callable[[int, Version], DataFrame]
"""Builds a patch against the given base version number. May add tables and notes to the new, uncommitted version."""


class RecordStore:
    """A versioned registry in one folder. All columns are strings, and blanks are stored as null except in the id."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._known: dict[int, Version] = {}

    @classmethod
    def create(
        cls, root: str, records: DataFrame, buckets: int | None = None
    ) -> RecordStore:
        """Open the store in ``root``, initializing it from ``records`` if it does not exist. Ids must be unique."""
        store = cls(records.sparkSession, root)
        if latest_version(store.spark, root) is None:
            cleaned_df = blank_to_null(
                cast_to_string(require_columns(records, [RECORD_ID], "the registry")),
                keep=[RECORD_ID],
            )
            layout = (
                BucketLayout(RECORD_ID, buckets)
                if buckets
                else BucketLayout.sized_for(records, RECORD_ID)
            )
            with suppress(ConflictError), new_version(
                store.spark, root, number=0
            ) as version:
                _write_snapshot(
                    version, cleaned_df.withColumn(RECORD_VERSION, lit(0)), layout
                )
        return store

    def exists(self) -> bool:
        """Return whether the folder contains a record store."""
        latest = latest_version(self.spark, self.root)
        return latest is not None and "whole" in latest.notes

    def latest(self) -> int:
        """Return the latest version number."""
        latest = latest_version(self.spark, self.root)
        if latest is None or "whole" not in latest.notes:
            raise FileNotFoundError(f"there is no record store in {self.root}")
        return latest.number

    def version(self, number: int) -> Version:
        """Return a version's path and metadata, caching the result."""
        if number not in self._known:
            self._known[number] = read_version(self.spark, self.root, number)
        return self._known[number]

    def labels(self, version: int | None = None) -> dict[str, int]:
        """Return a mapping from commit label to version number, up to and including ``version``."""
        version_by_label = {
            self.version(number).notes.get("label"): number
            for number in range(self._number(version) + 1)
        }
        return {
            label: number
            for label, number in version_by_label.items()
            if label is not None
        }

    @cached_property
    def columns(self) -> list[str]:
        """The registry's column names."""
        return self.version(0).notes["columns"]

    def read(self, version: int | None = None) -> DataFrame:
        """Read all records as of a version (the latest by default), without a shuffle."""
        return self._all_records(self._number(version)).drop(RECORD_VERSION)

    def fetch(
        self, ids: Ids, fields: Sequence[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Look up records by id as of a version, with ``fields`` and the ``_record_version`` that last changed each."""
        number = self._number(version)
        df = self._narrowed(
            self._scan(range(self.version(number).notes["whole"], number + 1)), fields
        )
        if (collected_ids := collect_ids_if_small(ids)) is not None:
            # The exchange lets Spark disable the bucketed scan, so it launches tasks only for the files it reads.
            return _get_latest_records(
                df.filter(is_in_values(RECORD_ID, collected_ids)).repartition(1)
            )
        return _get_latest_records(
            self._layout(number).match(
                df, ids_to_dataframe(self.spark, ids), "left_semi"
            )
        )

    def history(
        self, ids: Ids, fields: Sequence[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Return every revision of the given records up to a version, with the ``_record_version`` that wrote it."""
        versions_by_snapshot: dict[int, list[int]] = {}
        for number in range(self._number(version) + 1):
            if (
                snapshot_number := self.version(number).notes["whole"]
            ) < number or number == 0:
                versions_by_snapshot.setdefault(snapshot_number, []).append(number)
        collected_ids = collect_ids_if_small(ids)
        ids_df = ids_to_dataframe(self.spark, ids)

        def read_revisions(numbers: list[int]) -> DataFrame:
            df = self._narrowed(self._scan(numbers), fields)
            layout = self._layout(numbers[0])
            return (
                layout.match(df, ids_df, "left_semi")
                if collected_ids is None
                else df.filter(is_in_values(RECORD_ID, collected_ids))
            )

        return reduce(
            DataFrame.union, map(read_revisions, versions_by_snapshot.values())
        )

    def added_rows(
        self, table: str, schema: str, version: int | None = None
    ) -> DataFrame:
        """Read all rows written to an auxiliary table by the commits up to and including ``version``."""
        versions = map(self.version, range(self._number(version) + 1))
        paths = [v.pattern(table) for v in versions if table in v.tables]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_dataframe(self.spark, [], schema)
        )

    def upsert(
        self,
        patch: DataFrame,
        label: str | None = None,
        *,
        nulls_overwrite: bool = False,
    ) -> int:
        """Commit a patch with one row per record, using ``upsert_records`` semantics. See :meth:`commit`."""
        materialized_patch = materialize(patch)
        return self.commit(
            lambda *_: materialized_patch,
            label,
            erase=patch.columns if nulls_overwrite else (),
        )

    @redone_on_conflict
    def commit(
        self, edit: Edit, label: str | None = None, *, erase: Collection[str] = ()
    ) -> int:
        """Commit the records that an edit's patch inserts or updates, and return the new version number.

        The patch is read several times, so it should be cheap to scan. Nulls in the patch do not
        overwrite stored values, except in the columns listed in ``erase``.

        Args:
            label: An idempotency key for the edit. If a version already has this label, the commit is skipped.
        """
        base_number = self.latest()
        if label is not None and (
            existing_number := self.labels(base_number).get(label)
        ):
            return existing_number
        with new_version(self.spark, self.root, number=base_number + 1) as version:
            version.notes.update(
                whole=self.version(base_number).notes["whole"], label=label
            )
            patch = blank_to_null(
                cast_to_string(edit(base_number, version)), keep=[RECORD_ID]
            )
            row_count = validate_patch(patch, self.columns)
            changed_df = get_changed_records(
                self.fetch(patch, version=base_number).drop(RECORD_VERSION),
                patch,
                erase,
            )
            delta_df = changed_df.withColumn(RECORD_VERSION, lit(base_number + 1))
            path = f"{version.path}/{RECORDS_TABLE}"
            self._layout(base_number).write(
                delta_df, path, are_few=row_count <= MAX_COLLECTED_IDS
            )
        return version.number

    @redone_on_conflict
    def compact(self, buckets: int | None = None) -> int:
        """Commit a full snapshot of the current records, so that later reads can skip earlier deltas.

        Args:
            buckets: A new bucket count, for a registry that has outgrown its current one.
        """
        base_number = self.latest()
        with new_version(self.spark, self.root, number=base_number + 1) as version:
            _write_snapshot(
                version,
                self._all_records(base_number),
                BucketLayout(RECORD_ID, buckets or self._layout(base_number).count),
            )
        return version.number

    def _number(self, version: int | None) -> int:
        return self.latest() if version is None else self.version(version).number

    def _layout(self, number: int) -> BucketLayout:
        return BucketLayout(
            RECORD_ID,
            self.version(self.version(number).notes["whole"]).notes["buckets"],
        )

    def _scan(self, numbers: Sequence[int]) -> DataFrame:
        table_paths = [
            f"{posixpath.basename(self.version(number).path)}/{RECORDS_TABLE}"
            for number in numbers
        ]
        schema = ", ".join(
            [
                *(f"{quote(name)} string" for name in self.columns),
                f"{RECORD_VERSION} int",
            ]
        )
        return self._layout(numbers[0]).scan(self.spark, self.root, table_paths, schema)

    def _narrowed(self, df: DataFrame, fields: Sequence[str] | None) -> DataFrame:
        if fields is None:
            return df
        return select_columns(
            require_columns(df, fields, "the registry"),
            [RECORD_ID, *fields, RECORD_VERSION],
        )

    def _all_records(self, number: int) -> DataFrame:
        snapshot_number = self.version(number).notes["whole"]
        if snapshot_number == number:
            return self._scan([snapshot_number])
        deltas_df = self._scan(range(snapshot_number + 1, number + 1))
        return (
            self._layout(number)
            .match(self._scan([snapshot_number]), deltas_df, "left_anti")
            .union(_get_latest_records(deltas_df))
        )


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest row for each record, given at most one row per record and version.

    Uses a window because an aggregate would have to pack and unpack the columns.
    """
    rank_col = unique_column_name("_age", df.columns)
    window = Window.partitionBy(RECORD_ID).orderBy(desc(RECORD_VERSION))
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def _write_snapshot(version: Version, records: DataFrame, layout: BucketLayout) -> None:
    version.notes.update(
        whole=version.number,
        buckets=layout.count,
        columns=records.drop(RECORD_VERSION).columns,
    )
    layout.write(records, f"{version.path}/{RECORDS_TABLE}")
