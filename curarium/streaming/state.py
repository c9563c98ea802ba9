"""Helpers for stateful queries. State is unbounded without a watermark, so it is stored off-heap in RocksDB."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # With changelog checkpointing, each micro-batch uploads only the keys it changed.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check protects chained stateful operators from late rows, which doesn't apply without a watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_query_start_lock = threading.Lock()


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs while a query starts. The query keeps its own copy."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class QueryChain:
    """Manages a chain of streaming queries as one. Each query consumes the previous query's output."""

    queries: Sequence[StreamingQuery]

    def processAllAvailable(self) -> None:
        """Block until every query has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until any query terminates or fails, then stop the others."""
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()
