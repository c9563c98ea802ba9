"""Validate proposed identifiers, allocate record ids and audit the id sequence."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from curarium.functions.identifiers import format_id, parse_id_number
from curarium.model import (
    DEFAULT_ANNOTATION_TYPES,
    GROUP,
    ID_ANNOTATION_TYPE,
    MATERIAL_ID,
    RECORD_ID,
    SPECIMEN_ID,
    SUBJECT_ID,
)
from curarium.operators.columns import (
    blank_to_null,
    select_or_null,
    require_columns,
    select_columns,
    unpivot_to_cells,
)
from curarium.operators.dictionary import select_fields
from curarium.runtime.scratch import materialize
from curarium.scaling.ordered import number_rows, with_previous_value
from curarium.scaling.skew import lookup

ID_TYPES = (RECORD_ID, SUBJECT_ID, SPECIMEN_ID, MATERIAL_ID)

REQUEST_ID = "request_id"
ALLOCATED = "allocated"
ISSUED_TABLE = "issued_ids"
ALLOCATION_SCHEMA = (
    f"{REQUEST_ID} bigint, {GROUP} string, status string, {RECORD_ID} string"
)


def _normalize_proposals(proposals: DataFrame) -> DataFrame:
    require_columns(proposals, ["proposed_id"], "the table of proposals")
    normalized_df = blank_to_null(
        select_or_null(proposals, [*proposals.columns, "id_type"])
    )
    return normalized_df.withColumns(
        {
            "id_type": coalesce("id_type", lit(RECORD_ID)),
            "proposed_id": col("proposed_id").cast("string"),
        }
    )


def unknown_id_types(proposals: DataFrame) -> DataFrame:
    """Return the proposals that cannot be checked because their ``id_type`` is not a known id column."""
    return _normalize_proposals(proposals).filter(~col("id_type").isin(*ID_TYPES))


def available_ids(
    proposals: DataFrame, records: DataFrame, *, within_group: bool = False
) -> DataFrame:
    """Return the proposals whose ``proposed_id`` is not already used in the column named by ``id_type``.

    ``id_type`` defaults to the record id. Proposals are not checked against each other, and their other
    columns are passed through. With ``within_group``, a proposal is checked only against records in its
    own access group; a proposal without a group is still checked against all records.
    """
    valid_df = _normalize_proposals(proposals).filter(col("id_type").isin(*ID_TYPES))
    scope_columns = [GROUP] if within_group else []
    id_columns = [name for name in ID_TYPES if name in records.columns]
    stored_df = blank_to_null(select_columns(records, [*scope_columns, *id_columns]))
    existing_ids_df = unpivot_to_cells(
        stored_df, scope_columns, id_columns, "id_type", "proposed_id"
    )
    if within_group:
        require_columns(proposals, scope_columns, "the table of proposals")
        existing_ids_df = existing_ids_df.withColumn(
            GROUP, explode(array(GROUP, lit(None)))
        )
    join_keys = [*scope_columns, "id_type", "proposed_id"]
    return lookup(
        valid_df,
        existing_ids_df.distinct(),
        join_keys,
        "left_anti",
        spread_by=valid_df.columns,
        nulls_match=True,
    )


def get_max_id_numbers(records: DataFrame) -> DataFrame:
    """Return the highest id number per access group, which is the only registry state that allocation needs."""
    return records.groupBy(GROUP).agg(
        F.max(parse_id_number(RECORD_ID)).alias("highest")
    )


def assign_sequence_numbers(
    requests: DataFrame, groups: DataFrame, after: int
) -> DataFrame:
    """Add a status to deduplicated requests, and assign those in known ``groups`` sequential ids from ``after + 1``."""
    known_groups_df = groups.select(GROUP, lit(True).alias("is_known"))
    status = (
        when(col(GROUP).isNull(), "missing_group")
        .when(col("is_known"), ALLOCATED)
        .otherwise("unknown_group")
    )
    validated_df = lookup(
        requests, known_groups_df, [GROUP], "left", spread_by=[REQUEST_ID]
    ).withColumn("status", status)
    is_allocated = col("status") == ALLOCATED
    numbered_df = number_rows(
        validated_df.drop("is_known"), [is_allocated.desc(), REQUEST_ID], "place"
    )
    return numbered_df.withColumn(
        RECORD_ID, when(is_allocated, format_id(col("place") + after))
    ).drop("place")


def filter_new_requests(
    requests: DataFrame, issued: DataFrame | None = None
) -> DataFrame:
    """Deduplicate requests and drop those already in ``issued``."""
    require_columns(requests, [REQUEST_ID, GROUP], "the table of id requests")
    deduplicated_df = blank_to_null(requests).distinct()
    return (
        deduplicated_df
        if issued is None
        else deduplicated_df.join(issued.select(REQUEST_ID), REQUEST_ID, "left_anti")
    )


def allocate_ids(
    requests: DataFrame, records: DataFrame, issued: DataFrame | None = None
) -> DataFrame:
    """Add ``status`` and the next sequential ``molecular_id`` to each new request, in request order.

    Numbering continues from the highest well-formed id across all groups, and gaps are never reused. A
    request is rejected, without consuming a number, unless its group already owns a record. The calling
    jobs commit the result in a way that prevents concurrent allocations from colliding.

    Args:
        issued: Previous results of this function. Requests found there are skipped.
    """
    groups_df = materialize(get_max_id_numbers(records))
    max_id_number = groups_df.agg(F.max("highest")).first()[0] or 0
    return assign_sequence_numbers(
        filter_new_requests(requests, issued), groups_df, max_id_number
    )


def stub_records(allocations: DataFrame) -> DataFrame:
    """Return stub records (id and access group only) that reserve the allocated ids."""
    return allocations.filter(col("status") == ALLOCATED).select(RECORD_ID, GROUP)


class RegistrationResult(NamedTuple):
    """New records created from templates.

    Attributes:
        requests: The allocations with their template's field values, and a ``problem`` if the request was
            rejected or its template is unknown.
        fields: The names of the template fields.
    """

    requests: DataFrame
    fields: list[str]


def prefill_from_templates(
    allocations: DataFrame, records: DataFrame, dictionary: DataFrame
) -> RegistrationResult:
    """Join each allocation to the submission and study annotations of the record referenced by ``template_id``."""
    annotation_types = [ID_ANNOTATION_TYPE, *DEFAULT_ANNOTATION_TYPES]
    annotations_df = blank_to_null(
        select_fields(
            records.drop(GROUP),
            dictionary,
            annotation_types=annotation_types,
            keep=[RECORD_ID],
        )
    )
    templates_df = annotations_df.withColumnRenamed(
        RECORD_ID, "template_id"
    ).withColumn("has_template", lit(True))
    joined_df = lookup(
        allocations, templates_df, ["template_id"], "left", spread_by=[REQUEST_ID]
    )
    is_unknown_template = col("template_id").isNotNull() & col("has_template").isNull()
    problem = when(col("status") != ALLOCATED, col("status")).when(
        is_unknown_template, "unknown_template"
    )
    return RegistrationResult(
        materialize(joined_df.withColumn("problem", problem).drop("has_template")),
        annotations_df.columns[1:],
    )


def audit_sequence(records: DataFrame) -> DataFrame:
    """Report malformed ids, ids with nonstandard padding, and gaps in the id sequence."""
    number = col("number")
    parsed_df = records.select(RECORD_ID, parse_id_number(RECORD_ID).alias("number"))
    used_numbers_df = with_previous_value(
        parsed_df.filter(number.isNotNull()).groupBy(number).count(), "number", "lower"
    )

    malformed_df = parsed_df.filter(number.isNull()).select(
        lit("malformed"), RECORD_ID, number, number, lit(1)
    )
    nonstandard_df = (
        parsed_df.filter(col(RECORD_ID) != format_id(number))
        .join(used_numbers_df, "number")
        .select(lit("nonstandard"), RECORD_ID, number, number, "count")
    )
    gap_size = number - col("lower") - 1
    gaps_df = used_numbers_df.filter(gap_size > 0).select(
        lit("gap"), lit(None), col("lower") + 1, number - 1, gap_size
    )
    findings_df = malformed_df.union(nonstandard_df).union(gaps_df)
    return findings_df.toDF(
        "finding", RECORD_ID, "first_number", "last_number", "id_count"
    )
