"""Copy annotations between records for a batch of requests.

Each request has a ``copy_id`` that defines its chronological order, the record ids ``copy_from`` and ``copy_to``,
the ``annotation_types`` to copy (null defaults to submission and study) and ``overwrite_existing``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from curarium.functions.cells import (
    select_field_by_name,
    empty_as_null,
    string_array_literal,
    map_values,
)
from curarium.model import (
    ANNOTATION_TYPES,
    DEFAULT_ANNOTATION_TYPES,
    GROUP,
    ID_ANNOTATION_TYPE,
    RECORD_ID,
)
from curarium.operators.columns import (
    blank_to_null,
    require_columns,
    select_columns,
    unpivot_to_cells,
)
from curarium.operators.dictionary import describe_fields
from curarium.runtime.session import fits_broadcast
from curarium.scaling.graphs import find_roots
from curarium.scaling.skew import (
    equi_join,
    lookup,
    measure_key_distribution,
    prefilter_by_keys,
    estimate_partition_count,
)

COPY_ID = "copy_id"
SOURCE = "copy_from"
DESTINATION = "copy_to"
ANNOTATION_TYPES_COLUMN = "annotation_types"
OVERWRITE = "overwrite_existing"


class CopyableFields(NamedTuple):
    """The registry columns that a copy can write, and their annotation types."""

    names: list[str]
    types: dict[str, str]

    @classmethod
    def of(cls, records: DataFrame, dictionary: DataFrame) -> CopyableFields:
        """Read the copyable fields from the dictionary. The access group is in ``names`` but has no type."""
        require_columns(records, [RECORD_ID, GROUP], "the registry")
        types = {
            field.name: field.annotation_type
            for field in describe_fields(records.drop(RECORD_ID, GROUP), dictionary)
            if field.annotation_type in (ID_ANNOTATION_TYPE, *ANNOTATION_TYPES)
        }
        return cls([GROUP, *types], types)

    def asked_for(self, requests: DataFrame) -> CopyableFields:
        """Prune fields of unrequested annotation types so they are never read. Id fields and the group are kept."""
        types_df = requests.select(
            explode(ANNOTATION_TYPES_COLUMN).alias("type")
        ).filter(col("type").isin(*ANNOTATION_TYPES))
        requested_types = {
            ID_ANNOTATION_TYPE,
            *(annotation_type for (annotation_type,) in types_df.distinct().collect()),
        }
        types = {
            name: annotation_type
            for name, annotation_type in self.types.items()
            if annotation_type in requested_types
        }
        return CopyableFields([GROUP, *types], types)

    def is_selected(self) -> Column:
        """Return whether a request selects the field in ``field_name``. The group is filled but never overwritten."""
        annotation_type = map_values("field_name", self.types)
        matches_type = (annotation_type == ID_ANNOTATION_TYPE) | array_contains(
            ANNOTATION_TYPES_COLUMN, annotation_type
        )
        return when(col("field_name") == GROUP, ~col(OVERWRITE)).otherwise(matches_type)


class CopiedCells(NamedTuple):
    """The cells targeted by a copy, with ``old_value`` and ``new_value``, and the fields they may belong to."""

    cells: DataFrame
    fields: list[str]


def fill_request_defaults(requests: DataFrame) -> DataFrame:
    """Apply the default annotation types and overwrite flag where they are missing or null."""
    require_columns(
        requests, [COPY_ID, SOURCE, DESTINATION], "the table of copy requests"
    )
    defaults = {
        ANNOTATION_TYPES_COLUMN: string_array_literal(DEFAULT_ANNOTATION_TYPES),
        OVERWRITE: lit(False),
    }
    return requests.withColumns(
        {
            name: coalesce(name, default) if name in requests.columns else default
            for name, default in defaults.items()
        }
    )


def join_source_and_destination(
    requests: DataFrame, records: DataFrame, value_expr: Column, how: str = "inner"
) -> DataFrame:
    """Add ``value_expr``, evaluated on each request's two records, as ``at_source`` and ``at_destination``.

    The lookup is broadcast only if the full records table fits, because Spark can mistake millions of ids for a small table.
    """
    joined_df = requests
    can_broadcast = fits_broadcast(records)
    for join_key, output_column in (
        (SOURCE, "at_source"),
        (DESTINATION, "at_destination"),
    ):
        lookup_df = records.select(
            col(RECORD_ID).alias(join_key), value_expr.alias(output_column)
        )
        joined_df = lookup(
            joined_df,
            lookup_df,
            [join_key],
            how,
            spread_by=[COPY_ID],
            keys_like=requests,
            may_broadcast=can_broadcast,
        )
    return joined_df


def validate_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Apply request defaults and add a ``problem`` column, which is null for valid requests."""
    known_types = string_array_literal(ANNOTATION_TYPES)
    problem = (
        when(
            empty_as_null(SOURCE).isNull() | empty_as_null(DESTINATION).isNull(),
            "missing_id",
        )
        .when(
            size(array_except(ANNOTATION_TYPES_COLUMN, known_types)) > 0,
            "unknown_annotation_type",
        )
        .when(col("at_source").isNull(), "unknown_source")
        .when(col("at_destination").isNull(), "unknown_destination")
    )
    joined_df = join_source_and_destination(
        fill_request_defaults(requests), records, lit(True), "left"
    )
    return joined_df.withColumn("problem", problem).drop("at_source", "at_destination")


def copy_annotations(
    requests: DataFrame,
    records: DataFrame,
    dictionary: DataFrame,
    *,
    overwrite: bool = False,
) -> CopiedCells:
    """Compute the new value of every cell the requests select, reading only the current registry snapshot.

    Fill mode updates only null cells, using the earliest request with a non-null source value.
    Overwrite mode sets each cell to the ``patch_value`` of the latest request, unless that is null.
    ``copied_from`` identifies the source record. Requests for unknown records are ignored; use
    :func:`validate_requests` to report them, and ``apply_cell_changes`` to get the updated registry.
    """
    requests_df = fill_request_defaults(requests).select(
        COPY_ID,
        SOURCE,
        DESTINATION,
        ANNOTATION_TYPES_COLUMN,
        lit(overwrite).alias(OVERWRITE),
    )
    copyable_fields = CopyableFields.of(records, dictionary).asked_for(requests_df)
    stored_df = blank_to_null(
        select_columns(records, [RECORD_ID, *copyable_fields.names])
    )
    # Spark underestimates the size of both join sides: a narrow projection of a wide table, and requests with array columns.
    sources_df = stored_df.withColumnRenamed(RECORD_ID, SOURCE)
    can_broadcast = fits_broadcast(records)
    num_partitions = max(
        estimate_partition_count(df, len(stored_df.columns))
        for df in (requests_df, stored_df)
    )
    joined_df = lookup(
        requests_df,
        sources_df,
        [SOURCE],
        spread_by=[COPY_ID],
        may_broadcast=can_broadcast,
        partitions=num_partitions,
    )
    writes_df = unpivot_to_cells(
        joined_df, requests_df.columns, copyable_fields.names, value="patch_value"
    ).filter(copyable_fields.is_selected())

    resolved_df = _resolve_competing_writes(
        writes_df, requests_df, overwrite, num_partitions
    )
    destinations_df = prefilter_by_keys(
        stored_df, requests.select(DESTINATION).toDF(RECORD_ID)
    )
    cells_df = equi_join(
        resolved_df, destinations_df, [RECORD_ID], partitions=num_partitions
    ).select(
        RECORD_ID,
        "field_name",
        select_field_by_name("field_name", copyable_fields.names).alias("old_value"),
        "_winner.*",
    )
    if overwrite:
        output_exprs = [
            "patch_value",
            "coalesce(patch_value, old_value) AS new_value",
            f"{SOURCE} AS copied_from",
        ]
    else:
        output_exprs = [
            "coalesce(old_value, patch_value) AS new_value",
            f"IF(old_value IS NULL, {SOURCE}, NULL) AS copied_from",
        ]
    return CopiedCells(
        cells_df.selectExpr(RECORD_ID, "field_name", "old_value", *output_exprs),
        copyable_fields.names,
    )


def _resolve_competing_writes(
    writes_df: DataFrame, requests: DataFrame, overwrite: bool, num_partitions: int
) -> DataFrame:
    """Select each cell's ``_winner``, partitioned by record id. Hot destinations are salted and pre-aggregated."""
    write_struct = struct(COPY_ID, SOURCE, "patch_value")
    eligible_write = (
        write_struct
        if overwrite
        else when(col("patch_value").isNotNull(), write_struct)
    )
    winner_agg = (F.max if overwrite else F.min)("_winner").alias("_winner")
    candidates_df = writes_df.select(
        col(DESTINATION).alias(RECORD_ID),
        "field_name",
        COPY_ID,
        eligible_write.alias("_winner"),
    )
    key_distribution = measure_key_distribution(
        requests.select(DESTINATION).toDF(RECORD_ID), [RECORD_ID]
    )
    if key_distribution.hot_buckets:
        salted_df = candidates_df.withColumn(
            "_piece", pmod(xxhash64(COPY_ID), key_distribution.pieces())
        )
        repartitioned_df = salted_df.repartition(num_partitions, RECORD_ID, "_piece")
        candidates_df = repartitioned_df.groupBy(RECORD_ID, "_piece", "field_name").agg(
            winner_agg
        )
    return (
        candidates_df.repartition(num_partitions, RECORD_ID)
        .groupBy(RECORD_ID, "field_name")
        .agg(winner_agg)
    )


def copy_lineage(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Trace each destination to its root record by following the latest source at each step.

    If the path reaches a cycle, there is no root and ``reaches_ring`` is true.
    """
    edges_df = requests.select(COPY_ID, SOURCE, DESTINATION).filter(
        col(SOURCE) != col(DESTINATION)
    )
    parents_df = (
        join_source_and_destination(edges_df, records, lit(True))
        .groupBy(col(DESTINATION).alias("node"))
        .agg(max_by(SOURCE, COPY_ID).alias("parent"))
    )
    return find_roots(parents_df).selectExpr(
        f"node AS {RECORD_ID}",
        "parent AS parent_id",
        "root AS root_id",
        "steps AS chain_length",
        "root IS NULL AS reaches_ring",
    )
