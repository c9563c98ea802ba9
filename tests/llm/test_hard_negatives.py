from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from curarium.llm import hard_negatives, queries
from curarium.llm.hard_negatives import MiningConfig, mine_hard_negatives
from curarium.llm.length_buckets import (
    LengthBucket,
    FocusCoordinates,
    LabelledVectors,
    TopKTracker,
    search,
)
from tests.support import assert_same_table, to_multiset, rows, run_sql, table

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triplets(records, is_anchor, config):
    """Yield the expected triplets by scoring every row against every anchor."""
    ids, vectors, labels = zip(*records, strict=True)
    quantized = np.floor(config.scale * np.array(vectors)).astype(np.int64)
    for anchor_id, vector, anchor_label in zip(ids, quantized, labels, strict=True):
        if is_anchor(anchor_id):
            ranked = sorted(
                zip((quantized @ vector).tolist(), ids, labels, strict=True),
                key=lambda row: (-row[0], row[1]),
            )
            positives = [
                (score, vec_id)
                for score, vec_id, label in ranked
                if label == anchor_label and vec_id != anchor_id
            ]
            for positive_score, positive_id in positives[: config.positives]:
                low, high = (
                    config.min_percent * positive_score,
                    config.max_percent * positive_score,
                )
                negatives = [
                    (score, vec_id)
                    for score, vec_id, label in ranked
                    if label != anchor_label and low <= 100 * score <= high
                ]
                for rank, (score, negative_id) in enumerate(
                    negatives[: config.negatives], 1
                ):
                    yield anchor_id, positive_id, rank, negative_id, positive_score, score


def make_unlabelled(vectors):
    return LabelledVectors(
        np.arange(len(vectors)), np.zeros(len(vectors), int), np.floor(vectors)
    )


@pytest.mark.parametrize("dimension", [1, 2, 3, 16])
def test_feasible_ranges_keep_all_rows_at_or_above_threshold(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.integers(-3, 4, (400, dimension)) * rng.choice(
        [1.0, 1.0, 10_000.0], (400, dimension)
    )
    bucket = LengthBucket(make_unlabelled(vectors))
    focus = FocusCoordinates.of(vectors)
    scores = vectors @ vectors.T
    for thresholds in (
        scores.max(axis=1),
        scores.min(axis=1),
        scores.diagonal(),
        scores[:, 0],
        np.zeros(400),
    ):
        min_cosines = bucket.least_cosines(focus.lengths, thresholds)
        assert (min_cosines <= 1).all()
        assert bucket.candidates(focus, min_cosines)[
            scores >= thresholds[:, None]
        ].all()


@pytest.mark.parametrize("kind", ["clustered directions", "skewed lengths"])
def test_search_prunes_most_pairs_and_returns_exact_top_k(kind):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((8000, 16))
    if kind == "clustered directions":
        vectors = (
            rng.standard_normal((200, 16))[rng.integers(0, 200, 8000)] + 0.05 * vectors
        )
    vectors *= 1000 / np.linalg.norm(vectors, axis=1, keepdims=True)
    dataset = make_unlabelled(
        vectors * (rng.lognormal(0, 1, (8000, 1)) if kind == "skewed lengths" else 1)
    )
    top_k = TopKTracker(np.full((100, 1), -np.inf), np.full((100, 1), np.inf), 3)
    n_verified = search(dataset.take(np.arange(100)), dataset, top_k, same_label=True)
    scores = dataset.vectors[:100] @ dataset.vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (top_k.ids[:, 0] == np.argsort(-scores, axis=1, stable=True)[:, :3]).all()
    assert n_verified < scores.size / 5


@pytest.mark.parametrize(
    ("dimension", "mining"),
    [(3, MiningConfig(2, 4, 0, 100, scale=2)), (24, MiningConfig())],
)
def test_small_tiles_match_brute_force_with_ties_and_skew(
    shuffling, monkeypatch, dimension, mining
):
    monkeypatch.setattr(
        hard_negatives, "TILE_BYTES", 120 * (8 * dimension + hard_negatives.ROW_BYTES)
    )
    rng = np.random.default_rng(dimension)
    vectors = rng.standard_normal((900, dimension)) * rng.lognormal(0, 0.6, (900, 1))
    vectors[rng.choice(900, 300)], vectors[:8] = vectors[9], 0
    labels = [*rng.choice(6, 897, p=[0.5, 0.2, 0.1, 0.1, 0.09, 0.01]).tolist(), 7, 8, 8]
    records = list(
        zip(
            (rng.permutation(900) - 450).tolist(), vectors.tolist(), labels, strict=True
        )
    )
    triplets_df = mine_hard_negatives(
        table(shuffling, EMBEDDING_SCHEMA, *records), expr("vec_id % 3 = 0"), mining
    )
    expected = to_multiset(
        *brute_force_triplets(records, lambda vec_id: vec_id % 3 == 0, mining)
    )
    assert len(expected) > 2000
    assert rows(triplets_df) == expected


def test_handles_invalid_rows_duplicates_short_vectors_column_collisions_and_empty_input(
    spark,
):
    valid_rows = [
        (0, [1.0, 0], 1),
        (1, [100.0, 5], 1),
        (1, [100.0, 5], 1),
        (1, [99.0, 0], 2),
        (2, [-3.0, 0], 1),
    ]
    valid_rows += [
        (3, [96.0, 0], 2),
        (4, [95.0], 2),
        (5, [50.0, 1], 3),
        (6, [49.0, 0], 2),
        (7, [], 1),
        (8, [0.0, 9], 2),
    ]
    invalid_vectors = [None, [90.0, None], [90.0, float("nan")], [90.0, float("inf")]]
    invalid_rows = [
        (None, [90.0, 0], 2),
        (9, [90.0, 0], None),
        *[(10 + n, vector, 2) for n, vector in enumerate(invalid_vectors)],
    ]
    embeddings = table(
        spark,
        f"{EMBEDDING_SCHEMA}, id, row, is_anchor",
        *[(*row, *"xyz") for row in valid_rows + invalid_rows],
    )
    triplets_df = mine_hard_negatives(
        embeddings, expr("vec_id = 0"), MiningConfig(scale=1)
    )
    assert rows(triplets_df) == to_multiset(
        (0, 1, 1, 4, 100, 95), (0, 1, 2, 5, 100, 50), (0, 7, 1, 8, 0, 0)
    )
    assert mine_hard_negatives(table(spark, EMBEDDING_SCHEMA), lit(True)).isEmpty()
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(embeddings, lit(True), MiningConfig(scale=2**40))


def test_sample_triplets_match_reference_sql(spark, sample_dir):
    expected = run_sql(
        sample_dir, Path(hard_negatives.__file__).with_suffix(".sql").read_text()
    )
    assert expected.num_rows > 100
    assert_same_table(queries.hard_negatives(spark, sample_dir).toArrow(), expected)
