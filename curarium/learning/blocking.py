"""Lossless blocking using a weighted prefix filter, applied recursively to oversized blocks.

Each profile's values are sorted rarest first. Two profiles that agree on enough bits have a first
shared value, and both suffixes starting at that value still contain enough bits. A profile is therefore
assigned to the block of every value whose suffix could reach the threshold. The same applies to the second
shared value within a block, and so on. A block is split until it is small or its prefix reaches the threshold.

Block sizes are computed from ids alone. Only members of large blocks are materialized with their remaining values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    least,
    map_values,
    sort_array,
    xxhash64,
)

from curarium.runtime.scratch import materialize
from curarium.runtime.session import get_shuffle_partitions
from curarium.scaling.skew import lookup

# At this many profiles, pairwise comparison of a block costs about as much as splitting it.
SMALL_BLOCK = 128
_PROFILE_HOLDER_COLUMNS = ["number", "first_holder", "last_holder"]


def _split_blocks(members_df: DataFrame, min_bits: float) -> DataFrame:
    """Extend each member's block key with each remaining value from which ``min_bits`` is still reachable."""
    exploded_df = members_df.selectExpr(
        "*", "posexplode(rest) AS (place, next)"
    ).filter(f"bits + next.onwards >= {min_bits}D")
    return exploded_df.selectExpr(
        *_PROFILE_HOLDER_COLUMNS,
        "xxhash64(block, next.code) AS block",
        "bits + next.bits AS bits",
        "slice(rest, place + 2, size(rest)) AS rest",
    )


def _find_shared_blocks(members_df: DataFrame) -> DataFrame:
    """Return the blocks that contain more than one subject, with an ``is_small`` flag."""
    subject_hashes = xxhash64("first_holder"), xxhash64("last_holder")
    blocks_df = members_df.groupBy("block").agg(
        (F.min(least(*subject_hashes)) < F.max(greatest(*subject_hashes))).alias(
            "is_shared"
        ),
        (count("*") <= SMALL_BLOCK).alias("is_small"),
    )
    return materialize(blocks_df.filter("is_shared").drop("is_shared"))


def assign_blocks(profiles_df: DataFrame, min_bits: float) -> DataFrame:
    """Assign profiles to blocks so that any two subjects' profiles that agree on ``min_bits`` share a block.

    Args:
        profiles_df: ``(number, traits, first_holder, last_holder)``, where a trait is ``(bits, field_name, value)``.

    Returns:
        One row per ``block`` and profile ``number``. Rows of large blocks also include the block's
        minimum and maximum subject ids as ``earliest`` and ``latest``.
    """
    suffix_bits_sql = "aggregate(slice(rest.bits, place + 1, size(rest)), 0D, (total, bits) -> total + bits)"
    token_sql = f"struct(xxhash64(trait.field_name, trait.value) AS code, trait.bits AS bits, {suffix_bits_sql} AS onwards)"
    sorted_df = profiles_df.select(
        *_PROFILE_HOLDER_COLUMNS,
        sort_array(map_values("traits"), asc=False).alias("rest"),
    )
    tokens_sql = f"transform(rest, (trait, place) -> {token_sql}) AS rest"
    root_block_df = sorted_df.selectExpr(
        *_PROFILE_HOLDER_COLUMNS, "0L AS block", "0D AS bits", tokens_sql
    )
    # Repartition for parallelism: profiles are small but expensive to process, so a scan would create too few tasks.
    pending_df = materialize(
        root_block_df.repartition(
            get_shuffle_partitions(profiles_df.sparkSession), "number"
        )
    )
    small_member_dfs, large_member_dfs = [], []
    while True:
        members_df = _split_blocks(pending_df, min_bits)
        blocks_df = _find_shared_blocks(members_df)
        small_df, large_df = (
            blocks_df.filter(predicate).select("block")
            for predicate in ("is_small", "NOT is_small")
        )
        small_member_dfs.append(
            lookup(
                members_df.select("block", "number"),
                small_df,
                ["block"],
                spread_by=["number"],
            )
        )
        if large_df.isEmpty():
            break
        assigned_df = materialize(
            lookup(members_df, materialize(large_df), ["block"], spread_by=["number"])
        )
        large_member_dfs.append(
            assigned_df.filter(f"bits >= {min_bits}D").select(
                "block", *_PROFILE_HOLDER_COLUMNS
            )
        )
        pending_df = assigned_df.filter(f"bits < {min_bits}D")
    unsplit_df = reduce(
        DataFrame.union,
        large_member_dfs,
        pending_df.select("block", *_PROFILE_HOLDER_COLUMNS).limit(0),
    )
    bounds_df = unsplit_df.groupBy("block").agg(
        F.min("first_holder").alias("earliest"), F.max("last_holder").alias("latest")
    )
    with_bounds_df = lookup(
        unsplit_df.select("block", "number"),
        materialize(bounds_df),
        ["block"],
        spread_by=["number"],
    )
    return materialize(
        reduce(DataFrame.union, small_member_dfs).unionByName(
            with_bounds_df, allowMissingColumns=True
        )
    )
