import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from curarium.scaling import skew
from curarium.scaling.graphs import connected_components, find_roots
from curarium.scaling.ordered import OrderedWindow, number_rows
from curarium.scaling.skew import lookup, measure_key_distribution, tiled_join
from tests import brute_force
from tests.support import to_multiset, get_physical_plan, rows, table


def largest_partition_fraction(df):
    partition_sizes = rows(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def lopsided(partitioned):
    """Return a skewed DataFrame in which a third of the rows have key 0 and another third have a null key."""
    return partitioned.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_only_hot_keys_are_salted(partitioned, lopsided):
    distribution = measure_key_distribution(lopsided, ["key"])
    assert (distribution.row_count, sorted(distribution.hot_buckets.values())) == (
        6000,
        [86, 86],
    )
    assert not measure_key_distribution(partitioned.range(6000), ["id"]).hot_buckets


@pytest.mark.parametrize(
    ("how", "nulls_match"), [("inner", True), ("left", False), ("left_anti", False)]
)
def test_salted_join_is_balanced_and_matches_unsalted_join(
    partitioned, lopsided, how, nulls_match
):
    lookup_df = table(
        partitioned,
        "key bigint, name",
        (0, "hot"),
        (0, "twice"),
        (1, "cold"),
        (None, "none"),
    )
    joined = lookup(
        lopsided, lookup_df, ["key"], how, spread_by=["id"], nulls_match=nulls_match
    )
    assert rows(joined) == rows(
        skew.equi_join(lopsided, lookup_df, ["key"], how, nulls_match=nulls_match)
    )
    assert largest_partition_fraction(joined) < 0.22
    assert "Broadcast" not in get_physical_plan(joined)


def test_salted_join_preserves_columns_that_collide_with_temporary_names(
    partitioned, lopsided
):
    lookup_df = table(partitioned, "key bigint, _right_1, _salt_", (0, "c", "d"))
    joined = lookup(
        lopsided.selectExpr("*", "'a' AS _SALT", "'b' AS _right_0"),
        lookup_df,
        ["key"],
        spread_by=["id"],
    )
    assert rows(joined, "_SALT", "_right_0", "_right_1", "_salt_") == {
        ("a", "b", "c", "d"): 2000
    }


def test_small_table_is_broadcast_without_salting(spark):
    skewed_df = spark.range(10**9).selectExpr("id", "id % 2 AS key")
    joined = lookup(
        skewed_df, table(spark, "key bigint", (0,)), ["key"], spread_by=["id"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined)
    assert "_salt" not in get_physical_plan(joined)


def test_large_lookup_table_is_filtered_by_semi_join_before_shuffle(spark):
    squares = spark.range(3_000_000).selectExpr("id AS key", "id * id AS square")
    joined = lookup(
        table(spark, "key bigint", (3,), (3,), (-1,)),
        squares,
        ["key"],
        "left",
        spread_by=["key"],
    )
    assert "LeftSemi, BuildRight" in get_physical_plan(joined)
    assert rows(joined) == to_multiset((3, 9), (3, 9), (-1, None))


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="differ in type"):
        lookup(
            table(spark, "key int", (1,)),
            table(spark, "key bigint", (1,)),
            ["key"],
            spread_by=["key"],
        )


def test_tiled_join_spreads_hot_key_across_partitions(partitioned, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 8)
    left = (
        [("big", n) for n in range(60)]
        + [("small", 0)]
        + [("unmatched", n) for n in range(20)]
    )
    right = [("big", n) for n in range(50)] + [("small", 0), ("small", 1)]
    joined = tiled_join(
        table(partitioned, "key, a int", *left),
        table(partitioned, "key, b int", *right),
        ["key"],
    )
    assert rows(joined) == Counter(
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    )
    assert largest_partition_fraction(joined) < 0.3


def test_row_numbers_are_global_across_partitions(partitioned):
    scores = random.Random(0).sample(range(1000), 200)
    numbered = number_rows(
        table(partitioned, "score int", *zip(scores)), [desc("score")], "place"
    )
    assert rows(numbered, "place", "score") == to_multiset(
        *enumerate(sorted(scores, reverse=True), start=1)
    )
    assert len(numbered.inputFiles()) == 8


def test_ordered_window_fills_forward_and_backward_across_hot_key_partitions(
    partitioned,
):
    rng = random.Random(1)
    events = [
        (
            "hot" if n % 4 else f"k{n % 80}",
            n,
            n if rng.random() < 0.02 or n % 12 == 0 else None,
        )
        for n in range(400)
    ]
    window = OrderedWindow.of(
        table(partitioned, "key, place int, value int", *events), ["key"], ["place"]
    )
    filled = (
        window.with_previous({"before": "value"}).with_next({"after": "value"}).rows
    )

    def get_adjacent_values(key, position):
        values = [
            value
            for event_key, _, value in events
            if event_key == key and value is not None
        ]
        return max((v for v in values if v < position), default=None), min(
            (v for v in values if v > position), default=None
        )

    assert rows(filled) == to_multiset(
        *[
            (key, position, value, *get_adjacent_values(key, position))
            for key, position, value in events
        ]
    )
    assert len(rows(window.sliced.filter("key = 'hot'"), "_slice")) > 4


@pytest.mark.parametrize(("session", "length"), [("spark", 700), ("shuffling", 6)])
def test_find_roots_resolves_chains_and_returns_null_for_cycles(
    request, session, length
):
    chain_edges = [(node, node - 1) for node in range(1, length + 1)]
    cyclic_edges = [(-1, -2), (-2, -3), (-3, -1), (-4, -3), (-5, -5)]
    roots = find_roots(
        table(
            request.getfixturevalue(session),
            "node int, parent int",
            *chain_edges,
            *cyclic_edges,
        )
    )
    assert rows(roots) == to_multiset(
        *[(node, parent, 0, node) for node, parent in chain_edges],
        *[(*edge, None, None) for edge in cyclic_edges],
    )


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(500, leaf) for leaf in range(200, 260)],
        (900, 900),
    ]
    expected = [
        (node, min(component))
        for node, component in brute_force.components(edges).items()
        if node != min(component)
    ]
    assert rows(
        connected_components(table(spark, "node int, neighbour int", *edges))
    ) == to_multiset(*expected)
