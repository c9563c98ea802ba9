"""Copy objects in bulk and tag the copies.

Tags are stored in a table that also serves as the checkpoint: a copy is recorded only after the
object exists. A delivery can be interrupted at any point and rerun. Tagged objects are then skipped
without being read, and objects that are copied but not yet tagged are compared, not rewritten.
Very large objects use a multipart copy, which resumes from the first missing part.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_filter,
    pmod,
    size,
    try_element_at,
    when,
    xxhash64,
)

from curarium.functions.locations import object_uri
from curarium.model import (
    OBJECT_KEY_COLUMNS,
    RECORD_ID,
    TRANSFER_DESTINATION,
    TRANSFER_ID,
    TRANSFER_LOCATIONS,
    TRANSFER_SOURCE,
)
from curarium.operators.columns import require_columns
from curarium.operators.transfers import order_validation_error
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import equi_join, latest_by
from curarium.sources.change_log import ChangeLog, LoggedTable
from curarium.sources.large_copies import copy_in_parts
from curarium.sources.object_store import (
    FINGERPRINT_SCHEMA,
    Fingerprint,
    ObjectStore,
    StoreClient,
    map_objects,
    try_map_objects,
)
from curarium.sources.versions import Version

TAGGED_OBJECTS = LoggedTable(
    "tagged_objects",
    f"bucket_name string, object_key string, transfer_id bigint, {FINGERPRINT_SCHEMA}, tags map<string, string>",
    partial(latest_by, keys=OBJECT_KEY_COLUMNS, order=[TRANSFER_ID]),
    partition="xxhash64(bucket_name, object_key)",
)
QUARANTINE = LoggedTable(
    "quarantine",
    f"transfer_id bigint, {', '.join(f'{name} string' for name in TRANSFER_LOCATIONS)}, problem string, error string",
    DataFrame.distinct,
)
FAILED = "failed"
PART_BYTES = 1024**3
_DESTINATION_TO_ADDRESS = dict(
    zip(TRANSFER_DESTINATION, OBJECT_KEY_COLUMNS, strict=True)
)


def _check_source(
    source: StoreClient, flaw: str | None, bucket: str, key: str
) -> tuple[str | None, int]:
    if flaw:
        return flaw, 0
    try:
        info = source.info(bucket, key)
    except OSError:
        # The source may still exist. The copy step will retry and report any error.
        return None, 0
    return (None, info.size) if info.is_file else ("missing_source", 0)


def _copy_if_changed(
    source: StoreClient, destination: StoreClient, *locations: str
) -> Fingerprint:
    origin, target = locations[:2], locations[2:]
    existing = destination.exists(*target) and destination.fingerprint(*target)
    return (
        existing
        if existing and existing == source.fingerprint(*origin)
        else destination.copy_from(source, origin, *target)
    )


class Delivery:
    """Copies objects between two stores, keeping the tag and quarantine tables in ``out_dir``.

    Transfer IDs must be unique across all plans delivered to the same ``out_dir``. Objects larger
    than ``part_bytes`` are split into parts of that size and copied by multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: ObjectStore,
        destination: ObjectStore,
        out_dir: str,
        part_bytes: int = PART_BYTES,
    ) -> None:
        if part_bytes < 1:
            raise ValueError("a part must have at least one byte")
        self.part_bytes = part_bytes
        self.source = source
        self.destination = destination
        self.log = ChangeLog(spark, out_dir, [TAGGED_OBJECTS, QUARANTINE])

    def objects(self) -> DataFrame:
        """Return all delivered objects with their transfer ID, size, checksum and tag map."""
        return self.log.read(TAGGED_OBJECTS)

    def quarantine(self) -> DataFrame:
        """Return all rejected or failed orders from every run, with the reason for each."""
        return self.log.read(QUARANTINE)

    def run(self, plan: DataFrame, instalments: int = 1) -> DataFrame:
        """Execute a transfer plan and return each order's status. A failed order does not stop the others.

        Args:
            instalments: Number of batches to split the plan into. Progress is committed after each one.
        """
        if instalments < 1:
            raise ValueError("instalments must be at least 1")
        orders = self.screen(plan)
        pending = materialize(self.pending(orders))
        batch_id_col = pmod(xxhash64(TRANSFER_ID), instalments)
        batch_results = []
        for batch_id in range(instalments):
            batch_results.append(self.copy(pending.filter(batch_id_col == batch_id)))
            with self.log.step(self.log.next_step()) as step:
                self.record(
                    step, orders.filter(batch_id_col == batch_id), batch_results[-1]
                )
        return self._receipts(orders, reduce(DataFrame.union, batch_results))

    def flaw(self) -> Column:
        """Return an expression for an order's validation error, or null if its fields are valid."""
        return order_validation_error(try_element_at("tags", lit(RECORD_ID)))

    def probe(self, plan: DataFrame) -> DataFrame:
        """Add ``source_bytes`` and ``problem``, which is null if the order is valid and its source exists."""
        require_columns(plan, [TRANSFER_ID, *TRANSFER_LOCATIONS, "tags"], "the plan")
        validated = plan.withColumn("_flaw", self.flaw())
        input_columns = ["_flaw", *TRANSFER_SOURCE]
        result_schema = "problem string, source_bytes bigint"
        return map_objects(
            validated,
            [self.source],
            _check_source,
            input_columns,
            result_schema,
            [TRANSFER_ID],
        ).drop("_flaw")

    def screen(self, plan: DataFrame) -> DataFrame:
        """Run :meth:`probe` and materialize the result so that it is evaluated only once."""
        return materialize(self.probe(plan))

    def pending(self, orders: DataFrame) -> DataFrame:
        """Return the latest valid order per destination, unless it or a later one was already delivered."""
        latest_orders = latest_by(
            orders.filter("problem IS NULL").drop("problem"),
            TRANSFER_DESTINATION,
            [TRANSFER_ID],
        )
        history = self.log.changes(
            TAGGED_OBJECTS,
            near=orders.select(*TRANSFER_DESTINATION).toDF(*OBJECT_KEY_COLUMNS),
        )
        delivered = history.select(
            *OBJECT_KEY_COLUMNS, col(TRANSFER_ID).alias("_delivered")
        )
        key_conditions = [
            col(order_key) == col(table_key)
            for order_key, table_key in _DESTINATION_TO_ADDRESS.items()
        ]
        return latest_orders.join(
            delivered,
            [*key_conditions, col("_delivered") >= col(TRANSFER_ID)],
            "left_anti",
        )

    def copy(self, pending: DataFrame) -> DataFrame:
        """Eagerly copy the objects and add each copy's size and checksum, or its ``error``."""
        stores = [self.source, self.destination]
        is_large = col("source_bytes") > self.part_bytes
        small = pending.filter(~is_large)
        large = pending.filter(is_large)
        attempts = try_map_objects(
            small,
            stores,
            _copy_if_changed,
            TRANSFER_LOCATIONS,
            FINGERPRINT_SCHEMA,
            [TRANSFER_ID],
        )
        small_results = materialize(attempts)
        return (
            small_results
            if large.isEmpty()
            else small_results.union(copy_in_parts(large, *stores, self.part_bytes))
        )

    def record(self, step: Version, orders: DataFrame, copy_results: DataFrame) -> None:
        """Write the non-null tags of successful copies, and quarantine rejected and failed orders."""
        copies = copy_results.filter("error IS NULL").withColumnsRenamed(
            _DESTINATION_TO_ADDRESS
        )
        tagged = copies.withColumn(
            "tags", map_filter("tags", lambda _, value: value.isNotNull())
        )
        step.write(TAGGED_OBJECTS.name, tagged.select(TAGGED_OBJECTS.columns))
        failed = copy_results.filter("error IS NOT NULL").withColumn(
            "problem", lit(FAILED)
        )
        quarantined = orders.filter("problem IS NOT NULL").unionByName(
            failed, allowMissingColumns=True
        )
        step.write(
            QUARANTINE.name,
            quarantined.select(TRANSFER_ID, *TRANSFER_LOCATIONS, "problem", "error"),
        )

    def _receipts(self, orders: DataFrame, copy_results: DataFrame) -> DataFrame:
        copies = self.objects().select(
            TRANSFER_ID,
            object_uri(*OBJECT_KEY_COLUMNS).alias("destination_uri"),
            "size_bytes",
            "content_md5",
            size("tags").alias("tag_count"),
        )
        errors = copy_results.filter("error IS NOT NULL").select(TRANSFER_ID, "error")
        status = (
            when(col("destination_uri").isNotNull(), "copied")
            .when(col("error").isNotNull(), FAILED)
            .otherwise(coalesce("problem", lit("superseded")))
        )
        joined = equi_join(
            equi_join(orders, copies, [TRANSFER_ID], "left"),
            errors,
            [TRANSFER_ID],
            "left",
        )
        return joined.select(TRANSFER_ID, status.alias("status"), *copies.columns[1:])


def copy_and_tag(
    plan: DataFrame,
    source: ObjectStore,
    destination: ObjectStore,
    out_dir: str,
    instalments: int = 1,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Copy and tag the objects in a transfer plan, resuming any previous run. See :class:`Delivery`."""
    return Delivery(plan.sparkSession, source, destination, out_dir, part_bytes).run(
        plan, instalments
    )
