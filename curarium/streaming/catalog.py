"""Maintain the current state of every stored object from the inventory feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curarium.model import LISTING_ORDER, OBJECT_KEY_COLUMNS
from curarium.scaling.skew import latest_by
from curarium.sources.change_log import LoggedTable
from curarium.sources.versions import Version
from curarium.streaming.base import StreamJob
from curarium.streaming.feeds import LISTING


def _merge_entries(entries: DataFrame) -> DataFrame:
    merged = latest_by(
        entries,
        OBJECT_KEY_COLUMNS,
        LISTING_ORDER,
        F.min("first_listed_at").alias("earliest"),
    )
    return merged.withColumn("first_listed_at", col("earliest")).drop("earliest")


CATALOG = LoggedTable(
    "catalog",
    """bucket_name string, object_key string, line_id bigint, listed_at timestamp, size_bytes bigint,
    etag string, storage_class string, molecular_id string, stage string, first_listed_at timestamp""",
    _merge_entries,
)


class CatalogStream(StreamJob):
    """Tracks each object's latest listing row and first listing time. Late rows never overwrite newer ones."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir, [CATALOG])

    def stream(self, feed_dir: str) -> DataFrame:
        listing = LISTING.read(self.spark, feed_dir)
        return listing.withColumn("first_listed_at", col("listed_at")).select(
            CATALOG.columns
        )

    def apply(self, batch: DataFrame, step: Version) -> None:
        step.write(CATALOG.name, CATALOG.merge(batch))

    def read(self) -> DataFrame:
        return self.log.read(CATALOG)
