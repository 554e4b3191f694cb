"""Connected components by hooking and shortcutting (after Liu and Tarjan, 2019), in polylogarithmically many rounds."""

from pyspark.sql import DataFrame

from riskloom.operators.joins import join_lookup, broadcast_if_small
from riskloom.operators.reshaping import aggregate
from riskloom.workspace import materialize_parquet

# Each iteration creates a new broadcast that the driver retains for a while, so limit each to a few megabytes.
MAX_BROADCAST_NODES = 50_000


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes are omitted from the result. The edge count never grows, and a node's edges are only aggregated with
    ``min`` or joined, so high-degree nodes are partially aggregated before the shuffle and split in the join.
    """
    edges = _to_canonical_edges(node_pairs.toDF("one", "other"))
    while not _is_star_forest(edges):
        parents = aggregate(
            broadcast_if_small(edges, MAX_BROADCAST_NODES),
            ["node"],
            "min(root) AS parent",
        )
        with_parents = join_lookup(
            join_lookup(edges, parents, ["node"]),
            parents.toDF("root", "roots_parent"),
            ["root"],
        )
        # Shortcut each parent edge to the grandparent; move every other edge to the parents of its endpoints.
        edges = _to_canonical_edges(
            with_parents.selectExpr(
                "IF(root = parent, node, parent) AS one",
                "coalesce(roots_parent, root) AS other",
            )
        )
    return edges


def _to_canonical_edges(node_pairs: DataFrame) -> DataFrame:
    edges = node_pairs.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    return materialize_parquet(edges.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_greater)"
    )
    degrees = aggregate(
        endpoints, ["node"], "count(*) AS degree", "any(is_greater) AS has_parent"
    )
    return not degrees.filter("has_parent AND degree > 1").count()
