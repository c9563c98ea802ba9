"""Streaming alerts for subjects whose submitted records have conflicting values, backed by Spark's state store.

There are three kinds of state, each a built-in aggregation, so Python is never invoked per key:

1. A record's latest row from each batch it appeared in. A newer row retracts the current values and adds its own.
2. The record count per subject, field and value, which shows when a variant (distinct value) appears or disappears.
3. The variant and record counts per subject and field.

An aggregation emits only the current value for a key. Rows therefore carry their micro-batch id,
which identifies what that micro-batch changed. A micro-batch looks up only its own keys, so a subject's
other records are never reprocessed, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    max_by,
    struct,
    unix_micros,
)

from curarium.functions.cells import string_array_literal
from curarium.model import RECORD_ID, SUBJECT, SUBJECT_ID, SUBMITTED_AT, UPLOAD_ROW_ID
from curarium.operators.uploads import select_edits
from curarium.scaling.skew import latest_by
from curarium.sources.change_log import LoggedTable
from curarium.sources.versions import Version
from curarium.streaming.base import StreamJob
from curarium.streaming.feeds import UPLOADS, Feed
from curarium.streaming.state import QueryChain

_SUBJECT_FIELD_KEYS = [SUBJECT_ID, "field_name"]
_FIELD_VALUE_KEYS = [*_SUBJECT_FIELD_KEYS, "field_value"]
_ROW_SCHEMA = "molecular_id string, micros bigint, row_id bigint, cells array<string>, step bigint"
_DELTA_SCHEMA = "subject_id string, field_name string, field_value string, records bigint, step bigint"
_MIN_TIMESTAMP_MICROS = -(2**63)
_BATCH_ROWS = 10_000

ALERTS = LoggedTable(
    "alerts",
    "subject_id string, field_name string, variant_count bigint, record_count bigint, step bigint",
    partial(latest_by, keys=_SUBJECT_FIELD_KEYS, order=["step"]),
)


def _with_batch_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Append the current micro-batch id as ``step``. The id is unchanged when a micro-batch is replayed."""
    batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
    return batch.append_column(
        "step", pa.array(np.full(len(batch), batch_id, np.int64))
    )


def _keep_latest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest row per record in each Arrow batch, to reduce shuffle skew from frequently edited records."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("micros", "descending"), ("row_id", "descending")]
        )
        id_codes = sorted_batch[RECORD_ID].dictionary_encode().indices.to_numpy()
        yield _with_batch_id(
            sorted_batch.take(np.unique(id_codes, return_index=True)[1])
        )


def _sum_deltas(deltas: pa.Table) -> pa.Table:
    sums = deltas.group_by(_FIELD_VALUE_KEYS, use_threads=False).aggregate(
        [("records", "sum")]
    )
    return sums.select([*_FIELD_VALUE_KEYS, "records_sum"]).rename_columns(
        [*_FIELD_VALUE_KEYS, "records"]
    )


def _aggregate_partition_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's deltas into one row per subject, field and value."""
    if partial_sums := [_sum_deltas(pa.table(batch)) for batch in batches]:
        yield from map(
            _with_batch_id,
            _sum_deltas(pa.concat_tables(partial_sums)).to_batches(_BATCH_ROWS),
        )


class SubjectAlertStream(StreamJob):
    """Maintains an open alert for each subject and field where the records' latest rows conflict."""

    def __init__(self, spark: SparkSession, out_dir: str, feed: Feed = UPLOADS) -> None:
        super().__init__(spark, out_dir, [ALERTS])
        self.feed = feed

    def shifts(self, feed_dir: str) -> DataFrame:
        """Return a stream of deltas to the ``records`` count per subject, field and value."""
        fields = [SUBJECT_ID, *SUBJECT.sheet_fields]
        edits_df = select_edits(self.feed.read(self.spark, feed_dir), fields).select(
            RECORD_ID,
            coalesce(unix_micros(SUBMITTED_AT), lit(_MIN_TIMESTAMP_MICROS)).alias(
                "micros"
            ),
            coalesce(UPLOAD_ROW_ID, lit(_MIN_TIMESTAMP_MICROS)).alias("row_id"),
            array(*fields).alias("cells"),
        )
        # Break ties on timestamp and row id in favor of the row that arrived first.
        row_struct = struct(
            "micros", "row_id", (-col("step")).alias("seniority"), "step", "cells"
        )
        history_df = (
            edits_df.mapInArrow(_keep_latest_rows, _ROW_SCHEMA)
            .groupBy(RECORD_ID)
            .agg(collect_list(row_struct).alias("rows"), F.max("step").alias("step"))
        )
        before_after_df = history_df.selectExpr(
            "array_max(filter(rows, one -> one.step < step)).cells AS old",
            "array_max(rows).cells AS new",
        )
        changes_df = before_after_df.filter("NOT old <=> new").selectExpr(
            "stack(2, old, -1L, new, 1L) AS (cells, records)"
        )
        field_map = map_from_arrays(
            string_array_literal(SUBJECT.sheet_fields),
            F.slice("cells", 2, len(SUBJECT.sheet_fields)),
        )
        subject_changes_df = changes_df.withColumn(SUBJECT_ID, get("cells", 0)).dropna(
            subset=[SUBJECT_ID]
        )
        deltas_df = subject_changes_df.select(
            SUBJECT_ID, explode(field_map).alias("field_name", "field_value"), "records"
        )
        # Pre-aggregate before the shuffle to reduce skew from subjects with very many records.
        partial_sums_df = (
            deltas_df.dropna()
            .mapInArrow(_aggregate_partition_deltas, _DELTA_SCHEMA)
            .repartition(*_FIELD_VALUE_KEYS)
        )
        return partial_sums_df.mapInArrow(
            _aggregate_partition_deltas, _DELTA_SCHEMA
        ).filter("records != 0")

    def stream(self, feed_dir: str) -> DataFrame:
        # A micro-batch has at most one delta per value, so the latest delta is its entire net change.
        value_counts_df = (
            self.shifts(feed_dir)
            .groupBy(*_FIELD_VALUE_KEYS)
            .agg(
                F.sum("records").alias("holders"),
                max_by("records", "step").alias("records"),
            )
        )
        variant_deltas_df = value_counts_df.withColumn(
            "variants", expr("int(holders > 0) - int(holders - records > 0)")
        )
        totals_df = variant_deltas_df.groupBy(*_SUBJECT_FIELD_KEYS).agg(
            F.sum("variants").alias("variant_count"),
            F.sum("records").alias("record_count"),
            count_if(col("variants") > 0).alias("variants_ever"),
        )
        # A field that has never had a second variant has no alert to open or close.
        return totals_df.filter("variants_ever > 1").drop("variants_ever")

    def apply(self, batch: DataFrame, step: Version) -> None:
        step.write(
            ALERTS.name, batch.withColumn("step", lit(step.number).cast("bigint"))
        )

    def start(self, feed_dir: str, every: str | None = None) -> QueryChain:
        """Start the query. Without a trigger interval, block until all available data is processed."""
        query = super().start(feed_dir, every)
        if not every:
            query.awaitTermination()
        return QueryChain([query])

    def read(self) -> DataFrame:
        """Return the open alerts."""
        return self.log.read(ALERTS).filter("variant_count > 1").drop("step")
