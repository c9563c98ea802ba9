"""Replay copy requests in parallel, with the same result as applying them sequentially.

A request writes each of its fields independently and never sets a cell to null, so the replay
can be split into three parallel steps:

1. Find when each null cell is first populated. It stays non-null from then on.
2. Use that to determine which writes take effect. Each one copies exactly one earlier version
   of its source cell, so the versions form trees rooted at stored cells.
3. Trace each cell's latest version to its root and fetch the value stored there.

Values are fetched only in the last step, to avoid shuffling long text while resolving the chains.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    concat,
    elt,
    explode,
    expr,
    inline,
    max_by,
    struct,
    transform,
)

from curarium.functions import sql
from curarium.functions.cells import col, string_array_literal
from curarium.model import ID_ANNOTATION_TYPE, RECORD_ID
from curarium.operators.columns import blank_to_null, select_columns
from curarium.operators.copies import (
    COPY_ID,
    DESTINATION,
    OVERWRITE,
    SOURCE,
    ANNOTATION_TYPES_COLUMN,
    CopiedCells,
    CopyableFields,
    join_source_and_destination,
    fill_request_defaults,
)
from curarium.runtime.scratch import materialize
from curarium.scaling.graphs import find_roots
from curarium.scaling.ordered import OrderedWindow
from curarium.scaling.skew import lookup, prefilter_by_keys

# Intermediate steps identify a field by its index in the copyable fields, which is much cheaper to shuffle and sort.
_FIELD = "field"
_WRITE_COLUMNS = (_FIELD, COPY_ID, SOURCE, DESTINATION)


def replay_copies(
    requests: DataFrame, records: DataFrame, dictionary: DataFrame
) -> CopiedCells:
    """Return the cells that change when each request sees the edits of all earlier requests."""
    copyable_fields = CopyableFields.of(records, dictionary)
    stored = blank_to_null(select_columns(records, [RECORD_ID, *copyable_fields.names]))
    writes = materialize(_explode_field_writes(requests, stored, copyable_fields))
    effective_writes = materialize(
        _filter_effective_writes(_filter_non_null_writes(writes))
    )
    origins = materialize(_resolve_origins(effective_writes))

    def value_at(index: Column) -> Column:
        return elt(
            index + 1, *(col(name).cast("string") for name in copyable_fields.names)
        )

    origin_rows = lookup(
        origins,
        stored.withColumnRenamed(RECORD_ID, "origin"),
        ["origin"],
        spread_by=[RECORD_ID],
    )
    new_values = transform(
        "_places",
        lambda index: struct(index.alias("_place"), value_at(index).alias("_value")),
    )
    changes = (
        origin_rows.select(RECORD_ID, new_values.alias("_offered"))
        .join(
            prefilter_by_keys(stored, origins.select(RECORD_ID)).hint("merge"),
            RECORD_ID,
        )
        .select("*", inline("_offered"))
        .select(
            RECORD_ID,
            string_array_literal(copyable_fields.names)[F.col("_place")].alias(
                "field_name"
            ),
            value_at(F.col("_place")).alias("old_value"),
            F.col("_value").alias("new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
    return CopiedCells(changes, copyable_fields.names)


def _selected_field_indices(copyable_fields: CopyableFields) -> Column:
    """Return an array of the indices of the copyable fields that a request selects."""
    conditions = {None: f"NOT {OVERWRITE}", ID_ANNOTATION_TYPE: "true"}
    indices = defaultdict(list)
    for index, name in enumerate(copyable_fields.names):
        kind = copyable_fields.types.get(name)
        indices[
            conditions.get(kind)
            or f"array_contains({ANNOTATION_TYPES_COLUMN}, {sql.literal(kind)})"
        ].append(str(index))
    return concat(
        *(
            expr(f"IF({cond}, {sql.array(group, 'int')}, array())")
            for cond, group in indices.items()
        )
    )


def _explode_field_writes(
    requests: DataFrame, stored: DataFrame, copyable_fields: CopyableFields
) -> DataFrame:
    """Return one row per request and field it could change. ``has_value`` flags a non-null stored source cell."""
    valid_requests = fill_request_defaults(requests).filter(
        F.col(SOURCE) != F.col(DESTINATION)
    )
    non_null_flags = expr(
        sql.array(f"{sql.quote(name)} IS NOT NULL" for name in copyable_fields.names)
    )
    field_index = F.col(_FIELD)
    return (
        join_source_and_destination(valid_requests, stored, non_null_flags)
        .withColumn(_FIELD, explode(_selected_field_indices(copyable_fields)))
        .filter(F.col(OVERWRITE) | ~F.col("at_destination")[field_index])
        .select(
            *_WRITE_COLUMNS,
            OVERWRITE,
            F.col("at_source")[field_index].alias("has_value"),
            F.col("at_destination")[field_index].alias("was_filled"),
        )
    )


def _with_previous_write(readers: DataFrame, writers: DataFrame) -> DataFrame:
    """Add ``previous`` to each reader: the id of the latest earlier write in ``writers`` to its source cell."""
    reads = readers.withColumn("record", F.col(SOURCE))
    writes = writers.select(
        _FIELD,
        COPY_ID,
        F.col(DESTINATION).alias("record"),
        F.col(COPY_ID).alias("write_id"),
    )
    window = OrderedWindow.of(
        reads.unionByName(writes, allowMissingColumns=True),
        ["record", _FIELD],
        [COPY_ID],
    )
    events = window.with_previous({"previous": "write_id"}).rows
    return events.filter("write_id IS NULL").drop("record", "write_id")


def _filter_non_null_writes(writes: DataFrame) -> DataFrame:
    """Return the writes whose source cell is non-null by the time they run.

    A write is non-null if an earlier non-null write has populated its source. Each iteration applies
    that rule to the frontier (the writes found by the previous iteration) and then resolves whole
    chains at once. The loop ends when the frontier populates no pending write's source.
    """
    non_null_writes = frontier = writes.filter("has_value")
    writes_by_null_cell = writes.filter("NOT was_filled").groupBy(
        F.col(DESTINATION).alias(SOURCE), _FIELD
    )
    first_writes = writes_by_null_cell.agg(F.min(COPY_ID).alias("first_write"))
    pending = lookup(
        writes.filter("NOT has_value"),
        first_writes,
        [SOURCE, _FIELD],
        spread_by=[COPY_ID],
    )
    pending = materialize(
        pending.filter(f"first_write < {COPY_ID}").select(writes.columns)
    )
    while not pending.isEmpty():
        linked = materialize(_link_to_previous_writes(pending, frontier))
        if linked.filter("has_value").isEmpty():
            break
        propagated = materialize(_look_upstream(linked).select(writes.columns))
        frontier = propagated.filter("has_value")
        pending = propagated.filter("has_value IS NULL")
        non_null_writes = non_null_writes.union(frontier)
    return non_null_writes


def _link_to_previous_writes(pending: DataFrame, frontier: DataFrame) -> DataFrame:
    """Resolve ``has_value`` where one hop decides it; otherwise leave it null and link the ``previous`` pending write.

    ``is_sole`` is true if no other pending write could populate the source in time.
    """
    writers = pending.filter("NOT was_filled")
    first_writes = (
        writers.union(frontier.filter("NOT was_filled"))
        .groupBy(F.col(DESTINATION).alias(SOURCE), _FIELD)
        .agg(
            F.min(COPY_ID).alias("first_write"),
            expr(f"min(IF(has_value, {COPY_ID}, NULL)) AS filled_by"),
        )
    )
    with_previous = _with_previous_write(pending, writers)
    joined = lookup(
        with_previous,
        first_writes,
        [SOURCE, _FIELD],
        "left",
        spread_by=[COPY_ID],
        keys_like=pending,
    )
    has_value_expr = f"CASE WHEN filled_by < {COPY_ID} THEN true WHEN previous IS NULL THEN false END"
    return joined.withColumns(
        {"has_value": expr(has_value_expr), "is_sole": expr("previous = first_write")}
    )


def _look_upstream(linked: DataFrame) -> DataFrame:
    """Propagate ``has_value`` from resolved writes along dependency chains of any length.

    True propagates along any chain of previous writes, but false only through sole writers, so
    each outcome has its own forest of edges. Writes that resolve to false no longer mask earlier
    writers in the next iteration.
    """

    def node_expr(outcome: str, write_id: str) -> str:
        return f"struct({outcome} AS outcome, {_FIELD}, {write_id} AS {COPY_ID})"

    outcomes_expr = "explode(IF(is_sole, array(true, false), array(true))) AS outcome"
    unresolved = linked.filter("has_value IS NULL").selectExpr("*", outcomes_expr)
    edges = unresolved.selectExpr(
        f"{node_expr('outcome', COPY_ID)} AS node",
        f"{node_expr('outcome', 'previous')} AS parent",
    )
    roots = find_roots(edges)
    resolved = linked.filter("has_value IS NOT NULL").selectExpr(
        f"{node_expr('has_value', COPY_ID)} AS root"
    )
    reachable = lookup(
        roots, resolved, ["root"], "left_semi", spread_by=["node"]
    ).select("node.*")
    return linked.join(reachable, [_FIELD, COPY_ID], "left").withColumn(
        "has_value", coalesce("has_value", "outcome")
    )


def _filter_effective_writes(non_null_writes: DataFrame) -> DataFrame:
    """Return the non-null writes that take effect: all overwrites, plus the first write to each null cell."""
    first_fills = (
        non_null_writes.filter("NOT was_filled")
        .groupBy(DESTINATION, _FIELD)
        .agg(F.min(struct(COPY_ID, SOURCE, OVERWRITE)).alias("first"))
        .select(DESTINATION, _FIELD, "first.*")
        .filter(~F.col(OVERWRITE))
    )
    return (
        non_null_writes.filter(OVERWRITE)
        .select(*_WRITE_COLUMNS)
        .unionByName(first_fills.select(*_WRITE_COLUMNS))
    )


def _resolve_origins(effective_writes: DataFrame) -> DataFrame:
    """Return one row per written record and ``origin`` of its final values, with the field indices in ``_places``.

    A write that reads a stored cell is its own root, so only writes that depend on another write are traversed.
    """

    def write_key(write_id: str) -> Column:
        return struct(_FIELD, F.col(write_id).alias(COPY_ID))

    dependent = _with_previous_write(
        effective_writes.drop(DESTINATION), effective_writes
    ).dropna(subset=["previous"])
    roots = find_roots(
        dependent.select(
            write_key(COPY_ID).alias("node"), write_key("previous").alias("parent")
        )
    )
    chained = roots.selectExpr("node.*", f"root.{COPY_ID} AS first_write")
    sources = effective_writes.selectExpr(
        f"{COPY_ID} AS first_write", f"{SOURCE} AS origin"
    ).distinct()
    chain_origins = lookup(
        chained, sources, ["first_write"], spread_by=[_FIELD, COPY_ID]
    )
    return (
        effective_writes.join(chain_origins, [_FIELD, COPY_ID], "left")
        .groupBy(F.col(DESTINATION).alias(RECORD_ID), _FIELD)
        .agg(max_by(coalesce("origin", SOURCE), COPY_ID).alias("origin"))
        .groupBy(RECORD_ID, "origin")
        .agg(collect_list(_FIELD).alias("_places"))
    )
