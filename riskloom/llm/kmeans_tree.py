"""A hierarchical k-means tree with best-bin-first traversal (after Muja and Lowe, 2014), built level by level."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.randomness import random_uniform
from riskloom.operators.distances import fit_kmeans, find_nearest_target
from riskloom.operators.ordering import top_n_per_group
from riskloom.operators.vectors import to_matrix, to_vectors
from riskloom.sources.tables import create_small_df
from riskloom.workspace import materialize_parquet

# Spark pushes a per-group limit below the shuffle only for limits up to this size.
_VECTORS_PER_SPLIT = 1_000


@dataclass(frozen=True)
class KMeansTreeConfig:
    """Size limits and sampling settings for building a k-means tree.

    Nodes are split until they hold about ``leaf_rows`` rows, or more if the leaf count would exceed ``max_leaves``.
    Centres are fitted on a sample of about ``sample_rows`` rows. Each level has at most twice ``max_leaves`` nodes,
    which bounds the broadcast size. Leaves are searched exhaustively regardless of their size.
    """

    branching: int = 32
    leaf_rows: int = 128
    max_leaves: int = 32_768
    max_depth: int = 6
    sample_rows: int = 2_000_000


@dataclass(frozen=True, eq=False)
class KMeansTree:
    """Array-backed tree rooted at node 0.

    ``children`` holds each node's first child index and child count. Siblings are stored contiguously.
    """

    centres: np.ndarray
    children: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centre at every level."""
        leaves = np.empty(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            first_child, num_children = self.children[node]
            if num_children and len(row_indices):
                nearest = find_nearest_target(
                    vectors[row_indices],
                    self.centres[first_child : first_child + num_children],
                )
                stack += [
                    (first_child + child, row_indices[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaves[row_indices] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-bin-first: descend to a leaf, queue the other branches, and resume from the nearest."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            while num_children := self.children[node, 1]:
                first_child = self.children[node, 0]
                squared_distances = np.square(
                    self.centres[first_child : first_child + num_children] - query
                ).sum(axis=1)
                (_, node), *siblings = sorted(
                    zip(
                        squared_distances.tolist(),
                        range(first_child, first_child + num_children),
                    )
                )
                for branch in siblings:
                    heappush(queue, branch)
            yield node

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the constructor arguments so that tasks can rebuild the tree."""
        return spark.sparkContext.broadcast((self.centres, self.children))


def leaf_id_column(broadcast_tree: Broadcast) -> Column:
    """Return the leaf id for each value of the ``vector`` column."""

    @F.arrow_udf("bigint")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        tree = KMeansTree(*broadcast_tree.value)
        return pa.array(tree.leaves_of(to_matrix(vectors, tree.centres.shape[1])))

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again in a null check before a join.
    return assign_leaves.asNondeterministic()("vector")


def build_kmeans_tree(
    vectors: DataFrame,
    num_rows: int,
    dim: int,
    config: KMeansTreeConfig = KMeansTreeConfig(),
) -> KMeansTree:
    """Build a tree over ``num_rows`` rows of ``id`` and ``vector``, splitting the nodes of each level in parallel."""
    spark = vectors.sparkSession
    with_random = vectors.selectExpr(
        "vector", f"{random_uniform('id, vector', 0, 'tree')} AS draw"
    )
    sample = materialize_parquet(
        with_random.filter(F.col("draw") * num_rows < config.sample_rows)
    )
    leaf_rows = max(config.leaf_rows, num_rows / config.max_leaves)

    def split_node(group: pa.Table) -> pa.Table:
        centres, sizes = fit_kmeans(
            to_matrix(group.sort_by("draw")["vector"], dim),
            group["branches"][0].as_py(),
        )
        columns = {
            "branch": np.arange(len(sizes)),
            "centre": to_vectors(centres),
            "share": sizes / sizes.sum(),
        }
        return pa.table({"node": group["node"][: len(sizes)]} | columns)

    tree, node_sizes = KMeansTree(
        np.zeros((1, dim)), np.zeros((1, 2), np.int64)
    ), np.array([num_rows], float)
    level_nodes = range(1)
    for _ in range(config.max_depth):
        branch_counts = [
            (
                node,
                min(config.branching, math.floor(node_sizes[node] / leaf_rows + 0.5)),
            )
            for node in level_nodes
        ]
        if not (
            nodes_to_split := [
                (node, branches) for node, branches in branch_counts if branches > 1
            ]
        ):
            break
        assigned = sample.withColumn("node", leaf_id_column(tree.broadcast(spark)))
        assigned = assigned.join(
            F.broadcast(
                create_small_df(spark, nodes_to_split, "node bigint, branches bigint")
            ),
            "node",
        )
        child_nodes = (
            top_n_per_group(assigned, ["node"], ["draw"], _VECTORS_PER_SPLIT, "place")
            .groupBy("node")
            .applyInArrow(
                split_node,
                "node bigint, branch bigint, centre array<double>, share double",
            )
            .filter("share < 1")
            .toArrow()
            .sort_by([("node", "ascending"), ("branch", "ascending")])
        )
        level_nodes = range(len(node_sizes), len(node_sizes) + len(child_nodes))
        tree = _add_child_nodes(
            tree, child_nodes["node"].to_numpy(), to_matrix(child_nodes["centre"], dim)
        )
        node_sizes = np.append(
            node_sizes,
            node_sizes[child_nodes["node"].to_numpy()]
            * child_nodes["share"].to_numpy(),
        )
    return tree


def _add_child_nodes(
    tree: KMeansTree, parents: np.ndarray, centres: np.ndarray
) -> KMeansTree:
    children = np.vstack([tree.children, np.zeros((len(parents), 2), np.int64)])
    nodes, first_indices, counts = np.unique(
        parents, return_index=True, return_counts=True
    )
    children[nodes] = np.column_stack([len(tree.centres) + first_indices, counts])
    return KMeansTree(np.vstack([tree.centres, centres]), children)
