"""Detect consent conflicts in released records and trace the items affected by a withdrawal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_remove,
    col,
    expr,
    isnull,
    levenshtein,
    size,
    transform,
    when,
)

from curarium.functions.cells import normalize_text, string_array_literal
from curarium.model import (
    GROUP,
    OBJECT_KEY_COLUMNS,
    RECORD_ID,
    SUBJECT_ID,
    TRANSFER_ID,
    UPLOAD_ROW_ID,
)
from curarium.operators.columns import blank_to_null, missing_to_null
from curarium.operators.releases import GENERAL_CONSENT, is_released
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import lookup

CONSENT = "consent_scope"
WITHDRAWN = "withdrawn"
# Restricted consent scopes, from least to most restrictive.
RESTRICTED_CONSENTS = ("health", "disease")
# A consent is fuzzy-matched to the nearest allowed value within this edit distance, unless there is a tie.
MAX_EDIT_DISTANCE = 2


def _restrictiveness_rank(consent: Column, scopes: Sequence[str]) -> Column:
    """Return the zero-based index of the consent's fuzzy match in ``scopes``, or null if there is no unique match."""
    distances = transform(
        string_array_literal(scopes),
        lambda scope: levenshtein(normalize_text(consent), normalize_text(scope)),
    )
    min_distance = array_min(distances)
    is_unique_match = (min_distance <= MAX_EDIT_DISTANCE) & (
        size(array_remove(distances, min_distance)) == len(scopes) - 1
    )
    return when(
        is_unique_match, array_position(distances, min_distance).cast("int") - 1
    )


def find_consent_conflicts(
    records: DataFrame, allowed_scopes: Sequence[str] = ()
) -> DataFrame:
    """Find released records whose subject has a narrower, withdrawn or unrecognized consent on another record.

    Matching ignores case, surrounding whitespace and small typos. ``restriction`` is the subject's
    most restrictive consent, ``restricted_records`` counts the records with any restriction, and
    ``status`` is ``withdrawn``, ``narrower`` or, if the only conflicts are unrecognized values, ``unreadable``.

    Args:
        allowed_scopes: The vocabulary's consent values. Those unknown to the library rank just below a withdrawal.
    """
    known_scopes = [GENERAL_CONSENT, *RESTRICTED_CONSENTS]
    scopes = [
        *known_scopes,
        *sorted(
            {value.strip().lower() for value in allowed_scopes}
            - {*known_scopes, WITHDRAWN}
        ),
        WITHDRAWN,
    ]
    consents = (
        missing_to_null(records.select(SUBJECT_ID, CONSENT))
        .dropna()
        .filter(col(CONSENT) != GENERAL_CONSENT)
    )
    ranked = (
        consents.groupBy(SUBJECT_ID, CONSENT)
        .count()
        .withColumn("rank", _restrictiveness_rank(col(CONSENT), scopes))
    )
    flagged_subjects = (
        ranked.filter("rank IS DISTINCT FROM 0")
        .groupBy(SUBJECT_ID)
        .agg(
            string_array_literal(scopes)[F.max("rank")].alias("restriction"),
            expr("sum(IF(rank IS NULL, 0, count)) AS restricted_records"),
            expr("sum(IF(rank IS NULL, count, 0)) AS unreadable_records"),
        )
    )
    status = when(col("restriction") == WITHDRAWN, WITHDRAWN).when(
        isnull("restriction"), "unreadable"
    )
    released = blank_to_null(
        records.filter(is_released()).select(RECORD_ID, GROUP, SUBJECT_ID)
    )
    conflicts = lookup(released, flagged_subjects, [SUBJECT_ID], spread_by=[RECORD_ID])
    return conflicts.withColumn("status", status.otherwise("narrower"))


class WithdrawalResult(NamedTuple):
    """The items to put on hold, and the withdrawal rows that have no subject id."""

    holds: DataFrame
    without_subject: DataFrame


def trace_withdrawals(
    records: DataFrame, uploads: DataFrame, manifest: DataFrame, listing: DataFrame
) -> WithdrawalResult:
    """Find all downstream items of subjects who withdrew consent on any record or uploaded row.

    Each hold has an ``item_kind``: a subject's ``record``, an ``upload`` row or ``transfer`` that references
    the subject or their datasets, an ``object`` ever tagged with one of those datasets, or a ``copy`` of such
    an object's content under other tags. ``subject_id`` is the smallest subject id linked to the item.
    """
    consent_columns = [RECORD_ID, SUBJECT_ID, CONSENT]
    rows = missing_to_null(
        records.select(consent_columns).unionByName(
            uploads.select(UPLOAD_ROW_ID, *consent_columns), True
        )
    )
    withdrawals = rows.filter(col(CONSENT).rlike(rf"(?i)\A *{WITHDRAWN} *\z"))
    subjects = materialize(withdrawals.select(SUBJECT_ID).dropna().distinct())
    subject_rows = materialize(
        lookup(
            rows,
            subjects,
            [SUBJECT_ID],
            "left_semi",
            spread_by=[RECORD_ID, UPLOAD_ROW_ID],
        )
    )
    min_subject_id = F.min(SUBJECT_ID).alias(SUBJECT_ID)
    datasets = materialize(
        subject_rows.dropna(subset=[RECORD_ID]).groupBy(RECORD_ID).agg(min_subject_id)
    )

    def join_withdrawn_datasets(df: DataFrame, *columns: str) -> DataFrame:
        return lookup(
            df.select(RECORD_ID, *columns),
            datasets,
            [RECORD_ID],
            spread_by=columns or [RECORD_ID],
        )

    tagged = materialize(
        join_withdrawn_datasets(
            listing, "line_id", *OBJECT_KEY_COLUMNS, "etag", "size_bytes"
        )
    )
    content_keys = ["etag", "size_bytes"]
    has_content = "etag NOT IN ('', 'NA') AND size_bytes > 0"
    fingerprints = materialize(
        tagged.filter(has_content).groupBy(content_keys).agg(min_subject_id)
    )
    candidates = listing.filter(has_content).select(
        "line_id", *OBJECT_KEY_COLUMNS, *content_keys
    )
    matches = (
        lookup(candidates, fingerprints, content_keys, spread_by=["line_id"])
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(min_subject_id)
    )
    copies = matches.join(
        tagged.select(*OBJECT_KEY_COLUMNS).distinct(),
        list(OBJECT_KEY_COLUMNS),
        "left_anti",
    )

    def build_holds(kind: str, df: DataFrame, id_col: str) -> DataFrame:
        bucket = (
            "bucket_name"
            if "bucket_name" in df.columns
            else "CAST(NULL AS STRING) AS bucket_name"
        )
        return df.selectExpr(
            f"'{kind}' AS item_kind",
            bucket,
            f"CAST({id_col} AS STRING) AS item_id",
            SUBJECT_ID,
        )

    hold_dfs = [
        build_holds("record", join_withdrawn_datasets(records), RECORD_ID),
        build_holds(
            "upload", subject_rows.dropna(subset=[UPLOAD_ROW_ID]), UPLOAD_ROW_ID
        ),
        build_holds(
            "upload", join_withdrawn_datasets(uploads, UPLOAD_ROW_ID), UPLOAD_ROW_ID
        ),
        build_holds(
            "transfer", join_withdrawn_datasets(manifest, TRANSFER_ID), TRANSFER_ID
        ),
        build_holds("object", tagged, "object_key"),
        build_holds("copy", copies, "object_key"),
    ]
    holds = (
        reduce(DataFrame.union, hold_dfs)
        .groupBy("item_kind", "bucket_name", "item_id")
        .agg(min_subject_id)
    )
    return WithdrawalResult(
        holds,
        withdrawals.filter(isnull(SUBJECT_ID))
        .select(UPLOAD_ROW_ID, RECORD_ID)
        .distinct(),
    )
