"""Streaming jobs that execute the transfers in the manifest and confirm their delivery."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    isnotnull,
    lit,
    max_by,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from curarium.model import (
    OBJECT_KEY_COLUMNS,
    TRANSFER_DESTINATION,
    TRANSFER_ID,
    TRANSFER_LOCATIONS,
)
from curarium.operators.transfers import (
    confirm_deliveries,
    plan_transfers,
    get_tag_columns,
)
from curarium.runtime.scratch import materialize
from curarium.runtime.session import create_literal_dataframe
from curarium.scaling.skew import latest_by, lookup
from curarium.sources.change_log import LoggedTable
from curarium.sources.delivery import Delivery
from curarium.sources.object_store import ObjectStore
from curarium.sources.versions import Version
from curarium.streaming.base import StreamJob
from curarium.streaming.feeds import LISTING, MANIFEST, Feed

FAILED_ORDERS = LoggedTable(
    "failed_orders",
    f"{TRANSFER_ID} bigint, {' string, '.join(TRANSFER_LOCATIONS)} string, tags map<string, string>, step bigint",
    partial(latest_by, keys=[TRANSFER_ID], order=["step"]),
)


class CopyStream(StreamJob):
    """Copies and tags objects as transfer orders arrive. A late order never overwrites one with a higher ID.

    The order with the highest ID per destination is kept in Spark's state store, so a micro-batch doesn't read
    earlier tags. A failed copy is retried in each subsequent micro-batch until it succeeds or is superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        source: ObjectStore,
        destination: ObjectStore,
        feed: Feed = MANIFEST,
    ) -> None:
        self.delivery = Delivery(spark, source, destination, out_dir)
        self.feed = feed
        super().__init__(spark, out_dir, [*self.delivery.log.tables, FAILED_ORDERS])

    def stream(self, feed_dir: str) -> DataFrame:
        """Stream new orders that have the highest ID for their destination, plus newly rejected orders."""
        orders = self.delivery.probe(
            plan_transfers(self.feed.read(self.spark, feed_dir))
        )
        # This is the micro-batch timestamp, which stays the same if the batch is replayed.
        batch_time = unix_micros(current_timestamp())
        rejected_id = when(isnotnull("problem"), col(TRANSFER_ID)).alias("refused_id")
        latest_order = max_by(
            struct(*orders.columns, "arrived"), struct(TRANSFER_ID, -col("arrived"))
        )
        grouped = orders.withColumn("arrived", batch_time).groupBy(
            *TRANSFER_DESTINATION, rejected_id
        )
        return (
            grouped.agg(latest_order.alias("order"))
            .select("order.*")
            .filter(col("arrived") == batch_time)
            .drop("arrived")
        )

    def apply(self, batch: DataFrame, step: Version) -> None:
        orders = materialize(batch)
        for previous in self.log.segments()[-1:]:
            retries = (
                previous.read(FAILED_ORDERS.name)
                .filter(col("step") == previous.number)
                .drop("step")
            )
            if not retries.isEmpty():
                orders = orders.unionByName(self.delivery.screen(retries))
        latest_orders = latest_by(
            orders.filter("problem IS NULL").drop("problem"),
            TRANSFER_DESTINATION,
            [TRANSFER_ID],
        )
        attempts = self.delivery.copy(materialize(latest_orders))
        self.delivery.record(step, orders, attempts)
        failed = attempts.filter("error IS NOT NULL").withColumn(
            "step", lit(step.number).cast("bigint")
        )
        step.write(FAILED_ORDERS.name, failed.select(FAILED_ORDERS.columns))

    def read(self) -> DataFrame:
        """Return all delivered objects, with one column per tag."""
        tag_names = get_tag_columns(
            create_literal_dataframe(self.spark, [], self.feed.schema)
        )
        tag_columns = {name: try_element_at("tags", lit(name)) for name in tag_names}
        return self.delivery.objects().withColumns(tag_columns).drop("tags")


def _utc_day_sql(timestamp_sql: str, offset: timedelta = timedelta()) -> str:
    """Return a SQL expression for the UTC epoch day of a timestamp shifted by ``offset``."""
    return f"floor((unix_seconds({timestamp_sql}) + {offset // timedelta(seconds=1)}) / 86400)"


def _explode_day_range(
    df: DataFrame, first_day: str, last_day: str, output_column: str
) -> DataFrame:
    """Explode each row's inclusive day range into one midnight UTC timestamp per day."""
    days = df.selectExpr(f"explode(sequence({first_day}, {last_day})) AS day")
    return days.selectExpr(f"timestamp_seconds(day * 86400) AS {output_column}")


_ORDER_COLUMNS = [TRANSFER_ID, "queued_at", *OBJECT_KEY_COLUMNS]
DELIVERIES = LoggedTable(
    "deliveries",
    "transfer_id bigint, queued_at timestamp, bucket_name string, object_key string, confirmed_at timestamp",
    lambda df: df.groupBy(_ORDER_COLUMNS).agg(
        F.min("confirmed_at").alias("confirmed_at")
    ),
    partition=_utc_day_sql("queued_at"),
)
LISTING_OBSERVATIONS = LoggedTable(
    "sightings",
    "bucket_name string, object_key string, listed_at timestamp",
    DataFrame.distinct,
    _utc_day_sql("listed_at"),
)


class ConfirmationStream(StreamJob):
    """Joins transfer orders to the inventory feed and flags copies that are not listed by the deadline.

    An order and its confirming listing row may arrive out of order, with any delay between them. History is
    partitioned by day, and a micro-batch reads only the partitions within the deadline of its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        deadline: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, out_dir, [DELIVERIES, LISTING_OBSERVATIONS])
        self.deadline = deadline

    def stream(self, feed_dir: str) -> DataFrame:
        manifest = MANIFEST.read(self.spark, feed_dir)
        orders = manifest.select(TRANSFER_ID, "queued_at", *TRANSFER_DESTINATION).toDF(
            *_ORDER_COLUMNS
        )
        observations = LISTING.read(self.spark, feed_dir).select(
            LISTING_OBSERVATIONS.columns
        )
        return orders.unionByName(observations, allowMissingColumns=True).filter(
            "bucket_name != '' AND object_key != ''"
        )

    def apply(self, batch: DataFrame, step: Version) -> None:
        new_orders = batch.dropna(subset=[TRANSFER_ID]).select(
            *_ORDER_COLUMNS, lit(True).alias("is_new")
        )
        new_observations = step.write(
            LISTING_OBSERVATIONS.name,
            batch.select(LISTING_OBSERVATIONS.columns).dropna().distinct(),
        )

        match_window = self.deadline + timedelta(seconds=1)
        order_days = _explode_day_range(
            new_observations,
            _utc_day_sql("listed_at", -match_window),
            _utc_day_sql("listed_at"),
            "queued_at",
        )
        listed_keys = new_observations.select(*OBJECT_KEY_COLUMNS).distinct()
        existing_orders = self.log.changes(DELIVERIES, near=order_days)
        existing_orders = lookup(
            existing_orders,
            listed_keys,
            OBJECT_KEY_COLUMNS,
            "left_semi",
            spread_by=[TRANSFER_ID],
        )
        observation_days = _explode_day_range(
            new_orders,
            _utc_day_sql("queued_at"),
            _utc_day_sql("queued_at", match_window),
            "listed_at",
        )
        existing_observations = self.log.changes(
            LISTING_OBSERVATIONS, near=observation_days
        )

        orders = (
            existing_orders.unionByName(new_orders, allowMissingColumns=True)
            .groupBy(_ORDER_COLUMNS)
            .agg(
                F.min("confirmed_at").alias("confirmed_at"),
                bool_or("is_new").alias("is_new"),
            )
        )
        checked = confirm_deliveries(
            orders, existing_observations.unionByName(new_observations), self.deadline
        )
        changed = checked.filter(
            "is_new OR least(seen_at, confirmed_at) IS DISTINCT FROM confirmed_at"
        )
        step.write(
            DELIVERIES.name,
            changed.select(*_ORDER_COLUMNS, col("seen_at").alias("confirmed_at")),
        )

    def read(self) -> DataFrame:
        """Return each order's status: ``overdue`` until a listing row confirms it, then ``confirmed``."""
        status = when(col("confirmed_at").isNull(), "overdue").otherwise("confirmed")
        return self.log.read(DELIVERIES).select(
            TRANSFER_ID, "queued_at", "confirmed_at", status.alias("status")
        )
