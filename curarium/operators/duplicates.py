"""Detect exact and near-duplicate dataset records in the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, to_json, unhex

from curarium.functions import sql
from curarium.functions.cells import empty_as_null
from curarium.model import MATERIAL_ID, RECORD_ID
from curarium.operators.columns import drop_status_columns, cast_to_string
from curarium.runtime.scratch import materialize
from curarium.scaling.similarity import find_similar_pairs
from curarium.scaling.skew import lookup, tiled_join


def _pack_fields_as_array(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    return cast_to_string(records).selectExpr(
        RECORD_ID, f"{sql.array(map(sql.empty_as_null, fields))} AS cells"
    )


def _group_exact_duplicates(packed_df: DataFrame) -> DataFrame:
    """Group duplicates by a SHA-256 digest of their cells, to avoid shuffling long notes."""
    digests_df = materialize(
        packed_df.select(RECORD_ID, unhex(sha2(to_json("cells"), 256)).alias("digest"))
    )
    sets_df = digests_df.groupBy("digest").agg(
        F.min(RECORD_ID).alias("keeper_id"), count("*").alias("set_size")
    )
    return lookup(
        digests_df, sets_df.filter("set_size > 1"), ["digest"], spread_by=[RECORD_ID]
    ).drop("digest")


def duplicate_records(records: DataFrame) -> DataFrame:
    """Find records identical except for id and form status, each with its duplicate set's minimum id and size.

    Records without an assay material are excluded, because empty stubs would all match each other.
    """
    compared_fields = drop_status_columns(records).drop(RECORD_ID).columns
    return _group_exact_duplicates(
        _pack_fields_as_array(
            records.filter(empty_as_null(MATERIAL_ID).isNotNull()), compared_fields
        )
    )


def near_duplicate_records(
    records: DataFrame,
    fields: Sequence[str],
    threshold: float = 0.9,
    min_filled: int = 10,
) -> DataFrame:
    """Return every pair of records whose populated cells have a Jaccard similarity of at least ``threshold``.

    The search is exact. Identical records are deduplicated to one representative before the
    similarity join, and its matches are then expanded to the whole duplicate set.

    Args:
        fields: The columns to compare.
        min_filled: Records with fewer populated cells are treated as stubs and excluded.
    """
    if not 0 < threshold <= 1 or min_filled < 1:
        raise ValueError("threshold must lie in (0, 1] and min_filled must be positive")
    filled_count = sql.count_true(f"{sql.quote(name)} != ''" for name in fields)
    packed_df = _pack_fields_as_array(
        cast_to_string(records).filter(f"{filled_count} >= {min_filled}"), fields
    )
    duplicates_df = materialize(
        _group_exact_duplicates(packed_df).filter(col(RECORD_ID) != col("keeper_id"))
    )
    deduplicated_df = packed_df.join(
        duplicates_df, RECORD_ID, "left_anti"
    ).withColumnRenamed(RECORD_ID, "id")

    self_pairs_df = duplicates_df.selectExpr(
        "keeper_id", "keeper_id", "1.0D", "true"
    ).distinct()
    pairs_df = (
        find_similar_pairs(deduplicated_df, len(fields), threshold)
        .withColumn("same_set", lit(False))
        .union(self_pairs_df)
    )
    for join_key in ("left_id", "right_id"):
        pairs_df = materialize(pairs_df)
        expanded_df = tiled_join(
            pairs_df,
            duplicates_df.selectExpr(f"keeper_id AS {join_key}", RECORD_ID),
            [join_key],
        )
        pairs_df = pairs_df.unionByName(
            expanded_df.drop(join_key).withColumnRenamed(RECORD_ID, join_key)
        )
    return pairs_df.filter("NOT same_set OR left_id < right_id").selectExpr(
        "least(left_id, right_id) AS left_id",
        "greatest(left_id, right_id) AS right_id",
        "similarity",
    )
