"""Validate submitted sheets and convert them to patches.

Uploads contain rows from many sheets, each assigned a row id, batch id and timestamp at ingestion.
Rows with the same row id are duplicates. Null, empty strings and ``NA`` all count as missing values.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import BooleanType

from curarium.functions.cells import any_of, missing_as_null
from curarium.functions.sql import quote
from curarium.model import (
    BATCH_ID,
    GROUP,
    RECORD_ID,
    SUBJECT,
    SUBJECT_ID,
    SUBMITTED_AT,
    UPLOAD_ORDER,
    UPLOAD_METADATA_COLUMNS,
    UPLOAD_ROW_ID,
)
from curarium.operators.columns import (
    blank_to_null,
    missing_to_null,
    null_to_blank,
    select_or_null,
    require_columns,
    select_columns,
    cast_to_string,
)
from curarium.operators.dictionary import describe_fields
from curarium.operators.vocabulary import get_categorical_fields, find_undefined_cells
from curarium.runtime.scratch import materialize
from curarium.runtime.session import create_literal_dataframe
from curarium.scaling.ordered import OrderedWindow
from curarium.scaling.skew import latest_by, lookup

ACCEPTED = "accepted"
VALID_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
SUGGESTIONS_BY_ISSUE = {
    "unknown_field": "Rename the column to a field of the dictionary, or remove it.",
    "boolean_type": "Write 1 and 0 instead of true and false.",
    "bad_name": "Use only lower-case letters, digits and underscores, starting with a letter.",
}
ASSESSMENT_SCHEMA = (
    "field_name string, field_index int, concern string, suggestion string"
)


class UploadValidationResult(NamedTuple):
    """A sheet prepared for import. The first three DataFrames each contain all of its rows.

    Attributes:
        cleaned: All sheet columns cast to string, with missing values as empty strings.
        valid: The columns that the record store accepts.
        invalid: The columns that the record store does not recognize.
        assessment: One row per column and import issue, with a suggested fix.
    """

    cleaned: DataFrame
    valid: DataFrame
    invalid: DataFrame
    assessment: DataFrame


def get_sheet_columns(uploads: DataFrame) -> list[str]:
    """Return the submitted columns, excluding ingestion metadata."""
    return [name for name in uploads.columns if name not in UPLOAD_METADATA_COLUMNS]


def get_writable_fields(uploads: DataFrame, records: DataFrame) -> list[str]:
    """Return the sheet columns that can be written to the registry, excluding the record id."""
    return [
        name
        for name in get_sheet_columns(uploads)
        if name != RECORD_ID and name in records.columns
    ]


def require_valid_upload(uploads: DataFrame) -> DataFrame:
    """Return the upload, raising an error if it has no record id column or no rows."""
    if require_columns(uploads, [RECORD_ID], "the upload").isEmpty():
        raise ValueError("the upload has no rows")
    return uploads


def _find_column_issues(
    uploads: DataFrame, dictionary: DataFrame
) -> list[tuple[str, int, str, str]]:
    known_fields = {
        RECORD_ID,
        GROUP,
        *(field.name for field in describe_fields(uploads, dictionary)),
    }
    return [
        (name, index, issue, SUGGESTIONS_BY_ISSUE[issue])
        for index, name in enumerate(get_sheet_columns(uploads), start=1)
        for issue, applies in (
            ("unknown_field", name not in known_fields),
            ("boolean_type", isinstance(uploads.schema[name].dataType, BooleanType)),
            ("bad_name", not VALID_NAME_PATTERN.fullmatch(name)),
        )
        if applies
    ]


def validate_upload(upload: DataFrame, dictionary: DataFrame) -> UploadValidationResult:
    """Replace a sheet's missing values with empty strings and split its columns into known and unknown."""
    cleaned = null_to_blank(require_valid_upload(upload), keep=UPLOAD_METADATA_COLUMNS)
    issues = _find_column_issues(upload, dictionary)
    unknown_columns = [name for name, _, issue, _ in issues if issue == "unknown_field"]
    return UploadValidationResult(
        cleaned=cleaned,
        valid=select_columns(
            cleaned,
            [name for name in get_sheet_columns(upload) if name not in unknown_columns],
        ),
        invalid=select_columns(cleaned, unknown_columns),
        assessment=create_literal_dataframe(
            upload.sparkSession, issues, ASSESSMENT_SCHEMA
        ),
    )


def assess_batches(uploads: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Report the issues in each batch's populated columns, with the number of affected rows."""
    issues = _find_column_issues(uploads, dictionary)
    rows = missing_to_null(
        select_columns(
            uploads, [BATCH_ID, UPLOAD_ROW_ID, *(name for name, *_ in issues)]
        )
    )
    issue_structs = [
        struct(lit(name), lit(index), lit(issue), count(quote(name)), lit(suggestion))
        for name, index, issue, suggestion in issues
    ]
    issue_schema = "struct<field_name: string, field_index: int, concern: string, affected_rows: bigint, suggestion: string>"
    issue_array = array(*[entry.cast(issue_schema) for entry in issue_structs]).cast(
        f"array<{issue_schema}>"
    )
    per_batch = rows.distinct().groupBy(BATCH_ID).agg(issue_array.alias("findings"))
    return per_batch.select(BATCH_ID, inline("findings")).filter("affected_rows > 0")


def find_rows_without_id(uploads: DataFrame) -> DataFrame:
    """Return the rows with a missing record id, deduplicated but otherwise unmodified."""
    return uploads.filter(missing_as_null(RECORD_ID).isNull()).distinct()


def select_edits(uploads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the rows that have a record id, with their ordering columns and ``fields`` as nullable strings."""
    require_columns(uploads, [RECORD_ID, *UPLOAD_ORDER], "the upload")
    rows = cast_to_string(
        select_columns(uploads, [RECORD_ID, *UPLOAD_ORDER, *fields]), keep=UPLOAD_ORDER
    )
    return missing_to_null(rows).dropna(subset=[RECORD_ID])


def get_latest_rows(uploads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the latest submitted row for each record."""
    return latest_by(select_edits(uploads, fields), [RECORD_ID], UPLOAD_ORDER)


def wrap_cells_with_order(uploads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Wrap each non-null cell in a struct with its row's ordering columns, so that ``max`` selects the latest."""
    order_columns = ", ".join(UPLOAD_ORDER)
    cells = [
        f"IF({name} IS NULL, NULL, struct({order_columns}, {name} AS value)) AS {name}"
        for name in map(quote, fields)
    ]
    return select_edits(uploads, fields).selectExpr(RECORD_ID, SUBMITTED_AT, *cells)


def latest_stamps(stamped: DataFrame) -> DataFrame:
    """Aggregate wrapped cells to the latest per record and field. Results can be merged again in any order."""
    max_exprs = [
        F.max(quote(name)).alias(name) for name in stamped.columns if name != RECORD_ID
    ]
    return stamped.groupBy(RECORD_ID).agg(*max_exprs)


def unwrap_cells(stamped: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract the values of wrapped cells into a patch."""
    return stamped.selectExpr(
        RECORD_ID, *[f"{name}.value AS {name}" for name in map(quote, fields)]
    )


def get_latest_cells(uploads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build a patch of each cell's latest non-null value, so a late-arriving row never overwrites a newer one."""
    return unwrap_cells(latest_stamps(wrap_cells_with_order(uploads, fields)), fields)


def validate_upload_rows(
    uploads: DataFrame, records: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Deduplicate rows, convert missing values to null and set ``verdict`` to the first status that applies.

    * ``missing_id``: the row has no record id.
    * ``unknown_group``: no existing record belongs to its access group.
    * ``undefined_value``: a categorical cell holds a value that the vocabulary does not allow.
    * ``subject_conflict``: its batch has conflicting values for an attribute of its subject.
    * ``accepted``.
    """
    require_columns(uploads, [RECORD_ID, *UPLOAD_METADATA_COLUMNS], "the upload")
    rows = missing_to_null(uploads)
    return rows.dropDuplicates([UPLOAD_ROW_ID]).join(
        _compute_validation_status(rows, records, definitions), UPLOAD_ROW_ID
    )


def _compute_validation_status(
    uploads: DataFrame, records: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Compute each row's ``verdict``, selecting only the checked columns to keep free text out of the joins."""
    subject_key = [BATCH_ID, SUBJECT_ID]
    categorical_fields = get_categorical_fields(uploads, definitions)
    checked_columns = [
        UPLOAD_ROW_ID,
        RECORD_ID,
        GROUP,
        *subject_key,
        *SUBJECT.sheet_fields,
        *categorical_fields,
    ]
    rows = materialize(select_or_null(uploads, checked_columns).distinct())

    has_conflict = any_of(F.min(name) != F.max(name) for name in SUBJECT.sheet_fields)
    conflicts = (
        rows.dropna(subset=subject_key)
        .groupBy(*subject_key)
        .agg(has_conflict.alias("_disputed"))
        .filter("_disputed")
    )
    known_groups = materialize(
        records.select(GROUP, lit(True).alias("_known_group")).distinct()
    )
    undefined_cells = find_undefined_cells(
        rows, definitions, categorical_fields, [UPLOAD_ROW_ID]
    )

    flagged = lookup(rows, known_groups, [GROUP], "left", spread_by=[UPLOAD_ROW_ID])
    flagged = lookup(
        flagged,
        conflicts,
        subject_key,
        "left",
        spread_by=[UPLOAD_ROW_ID],
        keys_like=rows,
    )
    flagged = flagged.join(
        undefined_cells.selectExpr(UPLOAD_ROW_ID, "true AS _undefined").distinct(),
        UPLOAD_ROW_ID,
        "left",
    )
    status = (
        when(col(RECORD_ID).isNull(), "missing_id")
        .when(col(GROUP).isNotNull() & col("_known_group").isNull(), "unknown_group")
        .when(col("_undefined"), "undefined_value")
        .when(col("_disputed"), "subject_conflict")
        .otherwise(ACCEPTED)
    )
    return flagged.select(UPLOAD_ROW_ID, status.alias("verdict"))


def change_history(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per uploaded cell change, valid until the cell's next change.

    Rows stay in wide format for the sort and are unpivoted afterwards, keeping only the changed cells.
    """
    fields = get_writable_fields(uploads, records)
    if not fields:
        raise ValueError("the upload and the registry have no field in common")
    edits = select_edits(uploads, fields)
    # Include the stored record as a baseline row. Its timestamp is null, so it sorts first.
    stored = blank_to_null(
        cast_to_string(select_columns(records, [RECORD_ID, *fields]))
    )
    stored = stored.join(edits.select(RECORD_ID).distinct(), RECORD_ID, "left_semi")
    rows = edits.distinct().unionByName(stored, allowMissingColumns=True)
    window = OrderedWindow.of(rows, [RECORD_ID], UPLOAD_ORDER, keys_like=edits)

    indices = range(len(fields))
    names = [quote(name) for name in fields]
    changed_at = [
        f"IF({names[i]} IS NULL OR {names[i]} <=> _old_{i}, NULL, {SUBMITTED_AT})"
        for i in indices
    ]
    window = window.with_previous({f"_old_{i}": names[i] for i in indices})
    window = window.with_next({f"_until_{i}": changed_at[i] for i in indices})
    changes = [
        f"struct(_old_{i} AS old_value, {names[i]} AS new_value, {changed_at[i]} AS valid_from, _until_{i} AS valid_to)"
        f" AS {names[i]}"
        for i in indices
    ]
    id_columns = [UPLOAD_ROW_ID, RECORD_ID]
    cells = window.rows.selectExpr(*id_columns, *changes).unpivot(
        id_columns, None, "field_name", "change"
    )
    return cells.select(*id_columns, "field_name", "change.*").filter(
        "valid_from IS NOT NULL"
    )
