"""An exact Jaccard self-join for fixed-width rows, whose cost scales with the input and output size.

Similar rows differ in at most ``max_diffs`` columns. When the columns are grouped into blocks, such
rows match on all but that many blocks, and so share a signature. Rows whose signature is too frequent for
pairwise comparison are retried with more blocks, which gives more selective signatures. Any remaining rows
are matched on the exact subset of cells that they have in common.

The ``marks`` column holds a hash of each cell's position and text, or 0 for null. A signature is the XOR
of these hashes. Hashes only generate candidates; the similarity itself is computed on the full strings.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
)

from curarium.functions import sql
from curarium.runtime.scratch import materialize
from curarium.scaling.skew import lookup, tiled_join

# Maximum number of rows sharing a signature that are compared pairwise.
DIRECT_COMPARISON_LIMIT = 32
# Blocks covered by a signature in each pass. Passes that need more than MAX_SIGNATURES per row are skipped.
MATCHING_BLOCK_COUNTS = (1, 3, 6)
MAX_SIGNATURES = 100


def find_similar_pairs(df: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` for all pairs whose non-null cells meet the Jaccard threshold.

    Args:
        df: Rows with an ``id`` and ``cells``, an array of ``width`` strings. Should be deduplicated first.
    """
    hashes_sql = sql.array(
        f"IF(cells[{index}] IS NULL, 0L, xxhash64({index}, cells[{index}]))"
        for index in range(width)
    )
    pairs_df = candidates_df = materialize(
        _generate_candidate_pairs(
            df.selectExpr("id", f"{hashes_sql} AS marks"), width, threshold
        )
    )
    candidate_ids_df = candidates_df.selectExpr(
        "explode(array(left_id, right_id)) AS id"
    ).distinct()
    candidate_rows_df = materialize(df.join(candidate_ids_df, "id", "left_semi"))
    for side, other in (("left", "right"), ("right", "left")):
        cells_df = candidate_rows_df.selectExpr(
            f"id AS {side}_id", f"cells AS {side}_cells"
        )
        # Don't broadcast: similar rows compress so well that even their file size understates their real size.
        pairs_df = lookup(
            pairs_df,
            cells_df,
            [f"{side}_id"],
            spread_by=[f"{other}_id"],
            keys_like=candidates_df,
            may_broadcast=False,
        )
    set_template = "array_compact(transform({0}_cells, (cell, place) -> concat(place, ':', cell))) AS {0}_set"
    pairs_df = pairs_df.selectExpr(
        "left_id", "right_id", *map(set_template.format, ("left", "right"))
    )
    similarity = size(array_intersect("left_set", "right_set")) / size(
        array_union("left_set", "right_set")
    )
    scored_df = pairs_df.select("left_id", "right_id", similarity.alias("similarity"))
    return scored_df.filter(col("similarity") >= threshold)


def _generate_candidate_pairs(
    hashed_df: DataFrame, width: int, threshold: float
) -> DataFrame:
    max_diffs = sum(
        (width - diff_count) / width >= threshold for diff_count in range(1, width)
    )
    block_counts = [
        n
        for n in MATCHING_BLOCK_COUNTS
        if max_diffs + n <= width and comb(max_diffs + n, n) <= MAX_SIGNATURES
    ]
    pair_dfs = []
    for matching_blocks in block_counts:
        shared_df = _filter_shared_signatures(
            _build_block_signatures(
                hashed_df, width, max_diffs + matching_blocks, max_diffs
            )
        )
        is_frequent = col("sharers") > DIRECT_COMPARISON_LIMIT
        rare_df = shared_df.filter(~is_frequent).select("signature", "id")
        pair_dfs.append(
            rare_df.toDF("signature", "left_id").join(
                rare_df.toDF("signature", "right_id"), "signature"
            )
        )
        retry_ids_df = shared_df.filter(is_frequent).select("id")
        if retry_ids_df.isEmpty():
            break
        hashed_df = materialize(
            hashed_df.join(retry_ids_df.distinct(), "id", "left_semi")
        )
    else:
        pair_dfs.append(_find_pairs_by_common_subset(hashed_df, max_diffs, threshold))
    ordered_dfs = [
        df.selectExpr("least(left_id, right_id)", "greatest(left_id, right_id)")
        for df in pair_dfs
    ]
    return (
        reduce(DataFrame.union, ordered_dfs)
        .toDF("left_id", "right_id")
        .filter("left_id != right_id")
        .distinct()
    )


def _build_block_signatures(
    hashed_df: DataFrame, width: int, block_count: int, max_diffs: int
) -> DataFrame:
    """Build one signature per way of omitting ``max_diffs`` blocks. Columns are assigned to blocks round-robin."""
    blocks = {
        f"block_{block_id}": " ^ ".join(
            f"marks[{index}]" for index in range(block_id, width, block_count)
        )
        for block_id in range(block_count)
    }
    signatures = [
        " ^ ".join(["whole", *omitted, str(n)])
        for n, omitted in enumerate(combinations(blocks, max_diffs))
    ]
    return (
        hashed_df.selectExpr(
            "id",
            *[
                f"coalesce({block_sql}, 0L) AS {name}"
                for name, block_sql in blocks.items()
            ],
        )
        .withColumn("whole", expr(" ^ ".join(blocks)))
        .selectExpr("id", f"explode({sql.array(signatures)}) AS signature")
    )


def _filter_shared_signatures(signatures_df: DataFrame) -> DataFrame:
    """Keep the rows whose signature occurs more than once, and add its frequency as ``sharers``."""
    signatures_df = materialize(signatures_df)
    counts_df = (
        signatures_df.groupBy("signature")
        .agg(count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    return materialize(
        lookup(signatures_df, counts_df, ["signature"], spread_by=["id"])
    )


def _find_pairs_by_common_subset(
    hashed_df: DataFrame, max_diffs: int, threshold: float
) -> DataFrame:
    """Find similar pairs by omitting from each row the cells that a matching row might lack.

    Two rows join only if their remaining subsets are equal and large enough, so the join yields no
    false positives. The cells worth omitting are computed once per pattern of non-null columns.
    """
    subset_size = size("kept")
    omitted_count = size("omitted")

    def meets_threshold(other_omitted_count: Column | int) -> Column:
        return (
            subset_size / (subset_size + omitted_count + other_omitted_count)
            >= threshold
        )

    with_pattern_df = hashed_df.withColumn(
        "filled",
        expr("filter(sequence(0, size(marks) - 1), place -> marks[place] != 0)"),
    )
    subset_dfs = [
        with_pattern_df.select("filled")
        .distinct()
        .selectExpr("filled", "filled AS kept", "-1 AS last")
    ]
    for _ in range(max_diffs):
        exploded_df = subset_dfs[-1].withColumn(
            "last", explode(expr("filter(kept, place -> place > last)"))
        )
        subset_dfs.append(
            exploded_df.withColumn("kept", expr("array_remove(kept, last)"))
        )
    subsets_df = reduce(DataFrame.union, subset_dfs).selectExpr(
        "filled", "kept", "array_except(filled, kept) AS omitted"
    )
    subsets_df = materialize(subsets_df.filter(meets_threshold(0)))
    min_omitted_df = subsets_df.groupBy("kept").agg(
        F.min(omitted_count).alias("fewest")
    )
    # A row only probes for matches that omit no more cells than it does; the other matches probe for it.
    probe_counts = F.filter(sequence(lit(0), omitted_count), meets_threshold).alias(
        "sought"
    )
    viable_df = (
        subsets_df.join(min_omitted_df, "kept")
        .filter(meets_threshold(col("fewest")))
        .select("filled", "omitted", probe_counts)
    )

    row_hash_df = with_pattern_df.withColumn(
        "whole", expr("aggregate(marks, 0L, (signature, mark) -> signature ^ mark)")
    )
    signature_sql = " ^ ".join(
        [
            "whole",
            *(f"coalesce(marks[get(omitted, {n})], 0L)" for n in range(max_diffs)),
        ]
    )
    expanded_df = tiled_join(
        materialize(row_hash_df), materialize(viable_df), ["filled"]
    )
    signatures_df = _filter_shared_signatures(
        expanded_df.selectExpr(
            "id",
            f"{signature_sql} AS signature",
            "size(omitted) AS omissions",
            "sought",
        )
    )
    probe_df = signatures_df.selectExpr(
        "id AS left_id", "signature", "explode(sought) AS omissions"
    )
    index_df = signatures_df.selectExpr("id AS right_id", "signature", "omissions")
    return tiled_join(probe_df, index_df, ["signature", "omissions"])
