"""Detect fillers (placeholders entered instead of a missing value) without a predefined list.

A real value belongs to one vocabulary, which several fields may share, such as numbers or yes/no. A
filler belongs to none, so it can be detected when it appears in unrelated fields of the same subject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    collect_list,
    collect_set,
    exists,
    expr,
    size,
    sort_array,
    struct,
)

from curarium.functions.cells import string_array_literal
from curarium.model import SUBJECT_ID
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import lookup

# A value in more than this fraction of a person's fields (at least three) is a filler even if the fields are related.
FILLER_SHARE_THRESHOLD = 0.75


def _find_unrelated_field_pairs(value_counts_df: DataFrame) -> DataFrame:
    """For each value, return the ``pairs`` of its fields where neither shares most of its other values with the other."""
    # The collected list is bounded: a value has at most one entry per field.
    value_fields_df = value_counts_df.groupBy("field_value").agg(
        collect_list(struct("field_name", "holders")).alias("places")
    )
    pairs_df = value_fields_df.selectExpr(
        "field_value", "places", "inline(places)"
    ).selectExpr(
        "field_value", "field_name", "holders", "explode(places.field_name) AS other"
    )
    shared_df = materialize(
        pairs_df.groupBy("field_name", "other").agg(F.sum("holders").alias("shared"))
    )
    totals_df = shared_df.filter("field_name = other").selectExpr(
        "field_name", "shared AS total"
    )
    overlaps_df = materialize(shared_df.join(totals_df, "field_name"))
    pair_stats_df = lookup(
        pairs_df.filter("field_name != other"),
        overlaps_df,
        ["field_name", "other"],
        spread_by=["field_value"],
    )
    return (
        pair_stats_df.groupBy(
            "field_value", sort_array(array("field_name", "other")).alias("pair")
        )
        .agg(expr("bool_or(2 * (shared - holders) > total - holders) AS related"))
        .filter("NOT related")
        .groupBy("field_value")
        .agg(collect_list("pair").alias("pairs"))
    )


def find_filler_values(
    traits_df: DataFrame, value_counts_df: DataFrame, person_fields: Sequence[str]
) -> DataFrame:
    """Return each subject's filler values as ``(subject_id, field_value, fields)``.

    Args:
        traits_df: The subjects' values, as ``(subject_id, field_name, field_value)``.
        value_counts_df: The subject count (``holders``) for each ``(field_name, field_value)``.
        person_fields: The fields that describe a person.
    """
    field_threshold = max(FILLER_SHARE_THRESHOLD * len(person_fields), 2)
    field_counts_df = (
        value_counts_df.filter(col("field_name").isin(*person_fields))
        .groupBy("field_value")
        .count()
    )
    widespread_df = field_counts_df.filter(col("count") > field_threshold).select(
        "field_value"
    )
    # Prefilter: a value that meets neither criterion across all subjects cannot meet one for a single subject.
    candidates_df = materialize(
        _find_unrelated_field_pairs(value_counts_df).join(
            widespread_df, "field_value", "full"
        )
    )
    join_keys = ["field_value"]
    salt_cols = [SUBJECT_ID, "field_name"]
    candidate_traits_df = lookup(
        traits_df,
        candidates_df.select(join_keys),
        join_keys,
        "left_semi",
        spread_by=salt_cols,
    )
    fields_agg = sort_array(collect_set("field_name")).alias("fields")
    repeated_df = (
        candidate_traits_df.groupBy(SUBJECT_ID, "field_value")
        .agg(fields_agg)
        .filter("size(fields) > 1")
    )
    with_pairs_df = lookup(
        repeated_df,
        candidates_df,
        join_keys,
        "left",
        spread_by=[SUBJECT_ID],
        keys_like=traits_df,
    )
    in_unrelated_fields = exists(
        "pairs", lambda pair: size(array_except(pair, "fields")) == 0
    )
    in_most_fields = (
        size(array_intersect("fields", string_array_literal(person_fields)))
        > field_threshold
    )
    return materialize(
        with_pairs_df.filter(in_unrelated_fields | in_most_fields).drop("pairs")
    )
