"""Graph algorithms implemented as iterative joins. The iteration count is logarithmic in the path length."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curarium.runtime.scratch import materialize
from curarium.runtime.session import fits_broadcast
from curarium.scaling.skew import lookup

# Hops per iteration when the links are small enough to broadcast, since those joins need no shuffle.
BROADCAST_HOPS = 7


def find_roots(links: DataFrame) -> DataFrame:
    """Find each node's root by following ``(node, parent)`` links. Each node may have at most one parent.

    Returns the links with ``root`` and the number of ``steps`` to it, both null where the path leads
    to a cycle.

    Uses pointer jumping: each iteration advances every unresolved node to its ancestor's ancestor. The
    unresolved node nearest to a root always resolves, so if none resolves, all remaining paths lead to cycles.
    """
    pending = materialize(
        links.selectExpr(
            "node", "parent", "parent AS root", "1L AS steps", "false AS done"
        )
    )
    resolved: list[DataFrame] = []
    previous_count = None
    while (pending_count := pending.count()) not in (0, previous_count):
        previous_count = pending_count
        ancestors = reduce(DataFrame.union, resolved, pending).selectExpr(
            "node AS root",
            "root AS next_root",
            "steps AS next_steps",
            "done AS next_done",
        )
        for _ in range(BROADCAST_HOPS if fits_broadcast(ancestors) else 1):
            pending = lookup(
                pending, ancestors, ["root"], "left", spread_by=["node"]
            ).selectExpr(
                "node",
                "parent",
                "coalesce(next_root, root) AS root",
                "steps + coalesce(next_steps, 0) AS steps",
                "coalesce(next_done, true) AS done",
            )
        updated = materialize(pending)
        resolved.append(updated.filter("done"))
        pending = updated.filter("NOT done")
    return reduce(DataFrame.union, resolved, pending).selectExpr(
        "node",
        "parent",
        "IF(done, root, NULL) AS root",
        "IF(done, steps, NULL) AS steps",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph of ``(node, neighbour)`` edges.

    Returns ``(node, component)``, where each component is labelled with its smallest node. That node
    itself and isolated nodes are omitted from the result.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which rewires edges until every component is a star centred on its smallest node.
    """
    oriented_edges = edges.filter("node != neighbour").selectExpr(
        "greatest(node, neighbour)", "least(node, neighbour)"
    )
    oriented_edges = materialize(oriented_edges.toDF("node", "neighbour").distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.toDF("node", "component")


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning that a node with a smaller neighbour has no other neighbour."""
    symmetric_edges = oriented_edges.union(oriented_edges.select("neighbour", "node"))
    neighbour_bounds = symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("low"), F.max("neighbour").alias("high")
    )
    return neighbour_bounds.filter("low < node AND low < high").isEmpty()


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = oriented_edges.groupBy(col("node").alias("hub")).agg(
        F.min("neighbour").alias("lowest")
    )
    edges_with_min = lookup(
        oriented_edges.toDF("node", "hub"),
        min_neighbours,
        ["hub"],
        "left",
        spread_by=["node"],
    )
    return edges_with_min.selectExpr(
        "node", "coalesce(lowest, hub) AS neighbour"
    ).distinct()


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = oriented_edges.groupBy("node").agg(
        F.min("neighbour").alias("lowest")
    )
    edges_with_min = lookup(
        oriented_edges, min_neighbours, ["node"], spread_by=["neighbour"]
    )
    return (
        edges_with_min.selectExpr("IF(neighbour = lowest, node, neighbour)", "lowest")
        .toDF("node", "neighbour")
        .distinct()
    )
