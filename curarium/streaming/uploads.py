"""Streaming jobs that upsert uploaded sheets into the registry and monitor them for undefined values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curarium.functions.cells import utc_date
from curarium.functions.sql import quote
from curarium.model import RECORD_ID, SUBMITTED_AT, UPLOAD_ORDER, UPLOAD_ROW_ID
from curarium.operators.columns import blank_to_null, missing_to_null, select_columns
from curarium.operators.uploads import (
    latest_stamps,
    find_rows_without_id,
    get_writable_fields,
    wrap_cells_with_order,
)
from curarium.operators.vocabulary import (
    ANNOTATION,
    VALUE,
    get_categorical_fields,
    find_undefined_cells,
)
from curarium.runtime.session import create_literal_dataframe
from curarium.sources.change_log import LoggedTable
from curarium.sources.streamed_registry import (
    CELLS_TABLE,
    read_streamed_registry,
    seed_registry,
)
from curarium.sources.versions import Version
from curarium.streaming.base import StreamJob
from curarium.streaming.feeds import UPLOADS, Feed


class UpsertStream(StreamJob):
    """Upserts uploaded sheets into the registry as they arrive.

    Each micro-batch writes its populated cells, versioned by submission time and upload row ID. Conflicts
    are resolved by last-write-wins on that version, so arrival order and duplicate rows don't affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        records: DataFrame | None = None,
        feed: Feed = UPLOADS,
    ) -> None:
        self.feed = feed
        self.seed = seed_registry(spark, out_dir, records)
        self.fields = get_writable_fields(
            create_literal_dataframe(spark, [], feed.schema), self.seed
        )
        cell_type = (
            f"struct<{SUBMITTED_AT}: timestamp, {UPLOAD_ROW_ID}: bigint, value: string>"
        )
        columns = [f"{RECORD_ID} string", f"{SUBMITTED_AT} timestamp"]
        columns += [f"{quote(name)} {cell_type}" for name in self.fields]
        self.cells = LoggedTable(CELLS_TABLE, ", ".join(columns), latest_stamps)
        self.rejects = LoggedTable("quarantine", feed.schema, DataFrame.distinct)
        super().__init__(spark, out_dir, [self.cells, self.rejects])

    def stream(self, feed_dir: str) -> DataFrame:
        return self.feed.read(self.spark, feed_dir)

    def apply(self, batch: DataFrame, step: Version) -> None:
        step.write(
            self.cells.name, latest_stamps(wrap_cells_with_order(batch, self.fields))
        )
        step.write(self.rejects.name, find_rows_without_id(batch))

    def registry(self) -> DataFrame:
        """Return the full registry. Batch jobs can read it by using ``out_dir`` as their data directory."""
        return read_streamed_registry(self.spark, self.out_dir)

    def quarantine(self) -> DataFrame:
        """Return the uploaded rows that have no record ID."""
        return self.log.read(self.rejects)

    def read(self) -> DataFrame:
        """Return the records referenced by uploads, with the upload columns and ``last_submitted_at``."""
        last_submissions = (
            self.log.changes(self.cells)
            .groupBy(RECORD_ID)
            .agg(F.max(SUBMITTED_AT).alias("last_submitted_at"))
        )
        return blank_to_null(
            select_columns(self.registry(), [RECORD_ID, *self.fields]).join(
                last_submissions, RECORD_ID
            )
        )


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("submitted_day", ANNOTATION, VALUE).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_submitted_at").alias("first_submitted_at"),
    )


UNDEFINED_CELLS = LoggedTable(
    "undefined_cells",
    "upload_row_id bigint, submitted_at timestamp, annotation string, annotation_value string",
    partition=f"{UPLOAD_ROW_ID} DIV 4096",
)
DAILY_COUNTS = LoggedTable(
    "daily_counts",
    "submitted_day date, annotation string, annotation_value string, row_count bigint, first_submitted_at timestamp",
    _merge_daily_counts,
)


class UndefinedValueStream(StreamJob):
    """Counts cells whose values are not in the vocabulary, per UTC submission day.

    Only the invalid cells are stored, and they are used to deduplicate resubmitted rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        definitions: DataFrame,
        feed: Feed = UPLOADS,
    ) -> None:
        super().__init__(spark, out_dir, [UNDEFINED_CELLS, DAILY_COUNTS])
        self.definitions = definitions
        self.feed = feed
        self.fields = get_categorical_fields(
            create_literal_dataframe(spark, [], feed.schema), definitions
        )

    def stream(self, feed_dir: str) -> DataFrame:
        return missing_to_null(
            select_columns(
                self.feed.read(self.spark, feed_dir), [*UPLOAD_ORDER, *self.fields]
            )
        )

    def apply(self, batch: DataFrame, step: Version) -> None:
        undefined_cells = find_undefined_cells(
            batch.distinct(),
            self.definitions,
            self.fields,
            [UPLOAD_ROW_ID, SUBMITTED_AT],
        )
        existing_cells = self.log.changes(UNDEFINED_CELLS, near=batch)
        new_cells = undefined_cells.join(
            existing_cells, [UPLOAD_ROW_ID, ANNOTATION], "left_anti"
        )
        counts = step.write(UNDEFINED_CELLS.name, new_cells).withColumns(
            {
                "submitted_day": utc_date(SUBMITTED_AT),
                "row_count": lit(1),
                "first_submitted_at": col(SUBMITTED_AT),
            }
        )
        step.write(DAILY_COUNTS.name, DAILY_COUNTS.merge(counts))

    def read(self) -> DataFrame:
        return self.log.read(DAILY_COUNTS)
