"""Plan object transfers and reconcile them against the inventory feed.

Each manifest row is an order to copy and tag one object. Rows with the same ``transfer_id`` are
duplicates. If several orders share a destination, the highest id takes precedence. A "prefix" is
a full object key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, unix_micros, when

from curarium.functions import sql
from curarium.functions.cells import any_of, empty_as_null
from curarium.model import (
    OBJECT_KEY_COLUMNS,
    RECORD_ID,
    TRANSFER_DESTINATION,
    TRANSFER_ID,
    TRANSFER_LOCATIONS,
    TRANSFER_METADATA_COLUMNS,
    TRANSFER_SOURCE,
)
from curarium.operators.columns import require_columns, select_columns
from curarium.operators.objects import get_latest_objects
from curarium.runtime.scratch import materialize
from curarium.scaling.ordered import OrderedWindow
from curarium.scaling.skew import equi_join, latest_by, lookup, prefilter_by_keys


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """Return the manifest, raising an error if the record id or a location column is missing."""
    return require_columns(manifest, [RECORD_ID, *TRANSFER_LOCATIONS], "the manifest")


def get_tag_columns(manifest: DataFrame) -> list[str]:
    """Return the manifest columns that become tags: all except the locations and ingestion metadata."""
    return [
        name
        for name in manifest.columns
        if name not in (*TRANSFER_METADATA_COLUMNS, *TRANSFER_LOCATIONS)
    ]


def plan_transfers(manifest: DataFrame) -> DataFrame:
    """Return one order per transfer, with its id (if present), its locations and a ``tags`` map of the tag columns."""
    tag_columns = get_tag_columns(validate_manifest(manifest))
    entries = ", ".join(
        f"{sql.literal(name)}, {sql.as_text(manifest.schema[name])}"
        for name in tag_columns
    )
    tags = expr(f"map({entries})")
    # Deduplicating a stream would need unbounded state, so its consumer deduplicates by destination instead.
    orders = manifest if manifest.isStreaming else manifest.distinct()
    return select_columns(
        orders.withColumn("tags", tags), [TRANSFER_ID, *TRANSFER_LOCATIONS, "tags"]
    )


def order_validation_error(record_id: Column) -> Column:
    """Return an error code if an order is missing its record id or a location, and null otherwise."""
    is_location_missing = any_of(
        empty_as_null(name).isNull() for name in TRANSFER_LOCATIONS
    )
    return when(record_id.isNull() | (record_id == ""), "missing_molecular_id").when(
        is_location_missing, "bad_location"
    )


def verify_transfers(
    manifest: DataFrame, sources: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the latest valid order per destination, with a ``status`` indicating whether the copy arrived intact.

    Args:
        sources: The bucket, key, ``size_bytes`` and ``content_md5`` of each source object.
    """
    valid_orders = validate_manifest(manifest).filter(
        order_validation_error(col(RECORD_ID)).isNull()
    )
    latest_orders = latest_by(valid_orders, TRANSFER_DESTINATION, [TRANSFER_ID])
    source_objects = sources.select(*OBJECT_KEY_COLUMNS, "size_bytes", "content_md5")
    source_objects = source_objects.toDF(*TRANSFER_SOURCE, "source_bytes", "_md5")
    filtered_listing = prefilter_by_keys(
        listing, valid_orders.select(*TRANSFER_DESTINATION).toDF(*OBJECT_KEY_COLUMNS)
    )
    destination_objects = get_latest_objects(
        filtered_listing, ["size_bytes", "etag", RECORD_ID, "line_id"]
    )
    destination_objects = destination_objects.toDF(
        *TRANSFER_DESTINATION, "listed_bytes", "_etag", "_tag", "_line_id"
    )

    with_destination = equi_join(
        latest_orders, destination_objects, TRANSFER_DESTINATION, "left"
    )
    joined = lookup(
        with_destination,
        source_objects,
        TRANSFER_SOURCE,
        "left",
        spread_by=[TRANSFER_ID],
        keys_like=valid_orders,
    )
    status = (
        when(col("_line_id").isNull(), "not_listed")
        .when(col("source_bytes").isNull(), "source_missing")
        .when(
            expr(
                "listed_bytes IS DISTINCT FROM source_bytes OR _etag IS DISTINCT FROM _md5"
            ),
            "content_differs",
        )
        .when(expr(f"_tag IS DISTINCT FROM {RECORD_ID}"), "tag_differs")
        .otherwise("verified")
    )
    return joined.select(
        *map(sql.quote, manifest.columns),
        status.alias("status"),
        "source_bytes",
        "listed_bytes",
    )


def confirm_deliveries(
    orders: DataFrame, listing_events: DataFrame, deadline: timedelta
) -> DataFrame:
    """Add ``seen_at`` to each order: when its object was first listed between ``queued_at`` and the deadline.

    Both inputs identify objects by bucket and key. They are unioned and sorted by time per object, and
    each order takes the next listing event in that window, which avoids a many-to-many join.
    """
    order_keys = orders.select(*OBJECT_KEY_COLUMNS).distinct()
    matched_events = lookup(
        listing_events,
        order_keys,
        OBJECT_KEY_COLUMNS,
        "left_semi",
        spread_by=["listed_at"],
    )
    events = orders.unionByName(
        matched_events.select(*OBJECT_KEY_COLUMNS, "listed_at"),
        allowMissingColumns=True,
    )
    events = materialize(
        events.withColumn("_instant", coalesce("listed_at", "queued_at"))
    )
    # When timestamps tie, an order sorts first because its listed_at is null.
    window = OrderedWindow.of(
        events, OBJECT_KEY_COLUMNS, ["_instant", "listed_at"]
    ).with_next({"seen_at": "listed_at"})
    latency_micros = unix_micros("seen_at") - unix_micros("queued_at")
    seen_at = when(
        latency_micros <= deadline // timedelta(microseconds=1), col("seen_at")
    )
    return window.rows.filter("listed_at IS NULL").select(
        *orders.columns, seen_at.alias("seen_at")
    )
