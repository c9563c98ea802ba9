"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Anchors are hash-partitioned by id into blocks, and all rows into shards. Both have bounded size, so a
frequent label or vector causes no task skew. Each (block, shard) tile is searched using length buckets
and coordinate pruning, and emits only the top-k rows per anchor. Nothing is broadcast, and the result
is identical to a brute-force search over all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    row_number,
    sort_array,
    struct,
)

from curarium.functions.sql import quote
from curarium.llm.length_buckets import (
    MAX_BUCKET_ROWS,
    LabelledVectors,
    TopKTracker,
    search,
)
from curarium.llm.vectors import as_matrix, to_fixed_point, is_finite_vector
from curarium.runtime.scratch import materialize
from curarium.runtime.session import get_shuffle_partitions

# Approximate size limit for each side of a tile. A row is estimated as its vector in doubles plus a fixed overhead.
TILE_BYTES = 32 << 20
ROW_BYTES = 256
# Doubles represent integers exactly up to this limit, and no partial sum of a score exceeds the larger squared norm.
MAX_SCORE = 2**53
_SEARCH_RESULT_SCHEMA = "anchor_id bigint, window int, id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Attributes:
        positives: Number of top-scoring rows with the same label to pair with each anchor, excluding itself.
        negatives: Number of top-scoring rows with a different label to find for each anchor-positive pair.
        min_percent: Minimum negative score as a percentage of the positive's. Lower scores are too easy.
        max_percent: Maximum negative score on the same basis. Higher scores may be mislabelled positives.
        scale: Each vector element ``x`` is quantized to ``floor(scale * x)``, which makes scores and ties exact.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: float = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 1000
        ):
            raise ValueError(
                "mining takes at least one positive and one negative, and rising percentages up to 1000"
            )


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, dimension: int, k: int, same_label: bool
) -> pa.Table:
    """Return the top ``k`` candidates in one shard for each anchor and score window, bounded by ``lows`` and ``highs``."""
    distinct_labels = pc.unique(candidates["label"])

    def to_labelled_vectors(side: pa.Table) -> LabelledVectors:
        label_codes = (
            pc.index_in(side["label"], distinct_labels).fill_null(-1).to_numpy()
        )
        return LabelledVectors(
            side["id"].to_numpy(),
            label_codes,
            as_matrix(side["vector"], dimension).astype(float),
        )

    window_counts = pc.list_value_length(anchors["lows"]).to_numpy()
    max_windows = window_counts.max(initial=1)
    lower_bounds = np.where(
        np.arange(max_windows) < window_counts[:, None],
        as_matrix(anchors["lows"], max_windows),
        np.inf,
    )
    top_k = TopKTracker(lower_bounds, as_matrix(anchors["highs"], max_windows), k)
    search(
        to_labelled_vectors(anchors), to_labelled_vectors(candidates), top_k, same_label
    )
    anchor_indices, window_indices, _ = filled_slots = np.nonzero(
        np.isfinite(top_k.scores)
    )
    result_arrays = [
        window_indices.astype(np.int32),
        top_k.ids[filled_slots],
        top_k.scores[filled_slots].astype(np.int64),
    ]
    return pa.table(
        [anchors["id"].take(anchor_indices), *result_arrays],
        ["anchor_id", "window", "id", "score"],
    )


@dataclass(frozen=True)
class _TileGrid:
    """The materialized rows ``(id, label, vector, is_anchor)`` and their partitioning into tiles."""

    rows: DataFrame
    dimension: int
    blocks: int
    shards: int

    @classmethod
    def of(cls, df: DataFrame) -> _TileGrid:
        observation = Observation()
        metric_exprs = [
            "count(*) AS rows",
            "count_if(is_anchor) AS anchors",
            "max(size(vector)) AS dimension",
            "max(aggregate(vector, 0D, (total, entry) -> total + double(entry) * entry)) AS square",
        ]
        materialized_df = materialize(df.observe(observation, *map(expr, metric_exprs)))
        row_count, anchor_count, dimension, max_squared_norm = (
            value or 0 for value in observation.get.values()
        )
        if max_squared_norm >= MAX_SCORE:
            raise ValueError(
                "the vectors are too long for exact scores; choose a smaller scale"
            )
        rows_per_side = max(TILE_BYTES // (8 * dimension + ROW_BYTES), 1)
        blocks = max(ceil(anchor_count / rows_per_side), 1)
        # Smaller shards improve core utilisation, but each needs several buckets for its pruning thresholds to tighten.
        parallel_shards = min(
            df.sparkSession.sparkContext.defaultParallelism // blocks,
            row_count // (4 * MAX_BUCKET_ROWS),
        )
        return cls(
            materialized_df,
            max(dimension, 1),
            blocks,
            max(ceil(row_count / rows_per_side), parallel_shards, 1),
        )

    def _in_tiles(self, side: DataFrame, tiles_expr: str) -> GroupedData:
        # An explicit partition count stops Spark from coalescing tiles, which are small but compute-heavy.
        num_partitions = min(
            get_shuffle_partitions(side.sparkSession), 4 * self.blocks * self.shards
        )
        tiled_df = side.select("*", explode(expr(tiles_expr))).toDF(
            *side.columns, "tile"
        )
        return tiled_df.repartition(num_partitions, "tile").groupBy("tile")

    def best(self, anchors_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows and their ``rank`` per score window of each anchor ``(id, label, vector, lows, highs)``."""
        blocks = self.blocks
        shards = self.shards
        dimension = self.dimension
        anchor_tiles_expr = f"transform(sequence(0L, {shards - 1}), shard -> pmod(xxhash64(id), {blocks}) * {shards} + shard)"
        candidate_tiles_expr = f"transform(sequence(0L, {blocks - 1}), block -> block * {shards} + pmod(xxhash64(id), {shards}))"
        tiles = self._in_tiles(anchors_df, anchor_tiles_expr).cogroup(
            self._in_tiles(self.rows.drop("is_anchor"), candidate_tiles_expr)
        )
        scored_df = tiles.applyInArrow(
            lambda anchors, candidates: _search_tile(
                anchors, candidates, dimension, k, same_label
            ),
            _SEARCH_RESULT_SCHEMA,
        )
        rank_window = Window.partitionBy("anchor_id", "window").orderBy(
            desc("score"), "id"
        )
        return scored_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return training triplets as ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    The score is the inner product with the anchor. Rows are ranked by descending score, with ties
    broken by the smaller id. A positive with a score below zero gets no negatives.

    Rows with a null id, label or vector, or a null or non-finite vector element, are excluded. Rows are
    deduplicated by id, keeping the smallest (label, vector) pair. Shorter vectors, including empty ones,
    are zero-padded. Empty input gives no triplets, and other columns are ignored.

    The worst-case cost is O(anchors * rows). Pruning is most effective when norms vary or vectors are
    clustered, and has no effect when directions are uniformly distributed in high dimensions.

    Args:
        is_anchor: Boolean column that selects the rows to find positives and negatives for.
    """
    raw_vector = col(quote(vector_column))
    valid_df = embeddings.filter(
        is_finite_vector(raw_vector)
        & isnotnull(quote(id_column))
        & isnotnull(quote(label))
    )
    row_struct = struct(
        col(quote(label)).alias("label"),
        to_fixed_point(raw_vector, config.scale).alias("vector"),
    )
    quantized_df = valid_df.select(
        col(quote(id_column)).cast("bigint"), row_struct, is_anchor
    ).toDF("id", "row", "is_anchor")
    deduplicated_df = quantized_df.groupBy("id").agg(
        F.min("row").alias("row"), bool_or("is_anchor").alias("is_anchor")
    )
    grid = _TileGrid.of(
        deduplicated_df.selectExpr(
            "id", "string(row.label) AS label", "row.vector", "is_anchor"
        )
    )
    anchors_df = grid.rows.filter("is_anchor").drop("is_anchor")

    unbounded_anchors_df = anchors_df.selectExpr(
        "*", f"array(-{MAX_SCORE}L) AS lows", f"array({MAX_SCORE}L) AS highs"
    )
    top_matches_df = grid.best(unbounded_anchors_df, config.positives, same_label=True)
    positives_df = materialize(
        top_matches_df.selectExpr(
            "anchor_id", "rank - 1 AS window", "id AS positive_id", "score AS top"
        )
    )

    def floor_div_100(numerator: str) -> str:
        return (
            f"transform(tops, top -> (({numerator}) - pmod({numerator}, 100)) DIV 100)"
        )

    positives_by_anchor = positives_df.filter("top >= 0").groupBy(
        col("anchor_id").alias("id")
    )
    score_windows_df = positives_by_anchor.agg(
        sort_array(collect_list("top"), asc=False).alias("tops")
    ).selectExpr(
        "id",
        f"{floor_div_100(f'top * {config.min_percent} + 99')} AS lows",
        f"{floor_div_100(f'top * {config.max_percent}')} AS highs",
    )
    negatives_df = grid.best(
        anchors_df.join(score_windows_df, "id"), config.negatives, same_label=False
    )
    return negatives_df.join(positives_df, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "top AS positive_score",
        "score AS negative_score",
    )
