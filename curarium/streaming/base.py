"""Base class for streaming jobs, which commit each micro-batch as exactly one change log step."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curarium.runtime.scratch import scratch_scope
from curarium.sources.change_log import ChangeLog, LoggedTable
from curarium.sources.versions import Version
from curarium.streaming.state import state_settings


def trigger(every: str | None) -> dict:
    """Return trigger options: ``processingTime`` for an interval such as ``"5 minutes"``, else ``availableNow``."""
    return {"processingTime": every} if every else {"availableNow": True}


class StreamJob(ABC):
    """A streaming job that stores both its tables and its checkpoint in ``out_dir``.

    A new instance on the same folder resumes from the checkpoint.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, tables: Sequence[LoggedTable]
    ) -> None:
        self.spark = spark
        self.out_dir = out_dir
        self.log = ChangeLog(spark, out_dir, tables)

    @abstractmethod
    def stream(self, feed_dir: str) -> DataFrame:
        """Return the streaming DataFrame to consume. For an aggregation, each batch has only the updated keys."""

    @abstractmethod
    def apply(self, batch: DataFrame, step: Version) -> None:
        """Write one micro-batch's changes to every table. Reads from the log still return the pre-batch state."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch. Safe to call while the job is running."""

    def start(self, feed_dir: str, every: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as ``"5 minutes"``. Without one, process available data and stop."""
        writer = (
            self.stream(feed_dir)
            .writeStream.trigger(**trigger(every))
            .outputMode("update")
        )
        with state_settings(self.spark):
            return writer.foreachBatch(self._commit).start(
                checkpointLocation=f"{self.out_dir}/checkpoint"
            )

    def catch_up(self, feed_dir: str) -> None:
        """Process all available files, blocking until done."""
        self.start(feed_dir).awaitTermination()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        expected_batch_id = self.log.next_step()
        if batch_id == expected_batch_id - 1:
            # Spark replays a batch if the job stopped between the change log commit and the checkpoint commit.
            # The tables already contain it, but the state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        if batch_id != expected_batch_id:
            raise RuntimeError(
                f"the checkpoint in {self.out_dir} is at batch {batch_id}, but the tables at {expected_batch_id}"
            )
        with scratch_scope(self.spark), self.log.step(batch_id) as step:
            self.apply(batch, step)
