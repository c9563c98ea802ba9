"""Allocate record ids as requests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curarium.model import GROUP
from curarium.operators.identifiers import (
    ALLOCATION_SCHEMA,
    REQUEST_ID,
    get_max_id_numbers,
    filter_new_requests,
    assign_sequence_numbers,
    stub_records,
)
from curarium.sources.change_log import LoggedTable
from curarium.sources.streamed_registry import (
    STUBS,
    read_streamed_registry,
    seed_registry,
)
from curarium.sources.versions import Version, publish_once
from curarium.streaming.base import StreamJob
from curarium.streaming.feeds import ID_REQUESTS

ISSUED_IDS = LoggedTable(
    "issued_ids", ALLOCATION_SCHEMA, partition=f"{REQUEST_ID} DIV 4096"
)


class AllocationStream(StreamJob):
    """Processes each request exactly once, and reserves each new id with a stub record.

    Allocations and stubs are committed atomically, so an interruption cannot skip or duplicate a
    sequence number. The job must be the only source of new ids for its registry.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, records: DataFrame | None = None
    ) -> None:
        super().__init__(spark, out_dir, [ISSUED_IDS, STUBS])
        self.seed = seed_registry(spark, out_dir, records)
        self.groups = publish_once(
            get_max_id_numbers(self.seed), f"{out_dir}/groups", "groups"
        )
        self.highest_seeded = self.groups.agg(F.max("highest")).first()[0] or 0

    def stream(self, feed_dir: str) -> DataFrame:
        return ID_REQUESTS.read(self.spark, feed_dir).select(REQUEST_ID, GROUP)

    def apply(self, batch: DataFrame, step: Version) -> None:
        last_number = self.highest_seeded + self.log.read(STUBS).count()
        processed_df = self.log.changes(ISSUED_IDS, near=batch)
        allocations_df = assign_sequence_numbers(
            filter_new_requests(batch, processed_df), self.groups, last_number
        )
        step.write(
            STUBS.name, stub_records(step.write(ISSUED_IDS.name, allocations_df))
        )

    def read(self) -> DataFrame:
        """Return every processed request with its status and allocated id."""
        return self.log.read(ISSUED_IDS)

    def registry(self) -> DataFrame:
        """Return the full registry, including stubs. Batch jobs can read it by using ``out_dir`` as a data folder."""
        return read_streamed_registry(self.spark, self.out_dir)
