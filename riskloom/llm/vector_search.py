"""Approximate nearest neighbour search by Euclidean distance, with empirically calibrated recall.

1. Each vector is assigned to a leaf of a k-means tree.
2. Exact neighbours are computed by brute force for a bounded sample of queries. The number of leaves probed per query,
   in best-bin-first order, is increased until the sample reaches the target recall.
3. Adjacent leaves are grouped into shards (the ``shelf`` column), and each query is routed once to every shard that
   contains a leaf it probes. Queries and vectors are compared in tiles of bounded size, and each task keeps only the
   top k matches per query.

Inputs must have ``id`` and ``vector``; other columns are ignored. A row is skipped if its id is null, or if its vector
is null, is all zeros, contains a null or non-finite value, or does not have the index's most common dimension.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.randomness import random_int64
from riskloom.llm.kmeans_tree import (
    KMeansTree,
    KMeansTreeConfig,
    build_kmeans_tree,
    leaf_id_column,
)
from riskloom.llm.tasks import rebatch_by_group
from riskloom.operators.distances import DISTANCE_TOLERANCE, iter_squared_distances
from riskloom.operators.ordering import top_n_per_group
from riskloom.operators.reshaping import aggregate
from riskloom.operators.vectors import to_matrix, to_vectors
from riskloom.sources.tables import read_table, create_small_df, get_table_path
from riskloom.workspace import materialize_parquet

MAX_CALIBRATION_QUERIES = 512
TILE_ROWS = 4_096

_MATCH_DTYPE = np.dtype(
    [
        ("query_id", np.int64),
        ("distance", np.float64),
        ("id", np.int64),
        ("leaf", np.int64),
    ]
)
_MATCH_SCHEMA = "query_id bigint, distance double, id bigint, leaf bigint"
_MATCHES_BEFORE_PRUNING = 1 << 17
_PAIR_BATCH_SIZE = 1 << 13
_PROBE_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the materialized table of ``id``, ``vector`` and ``leaf``, and the row count per node."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return self.tree.centres.shape[1]

    def shelves(self, max_shard_rows: int) -> list[int]:
        """Return each node's shard id. A shard is consecutive leaves up to ``max_shard_rows`` rows, or one larger leaf."""
        shard_ids, shard_id, shard_rows = [], 0, 0
        for size in self.leaf_sizes.tolist():
            if shard_rows and shard_rows + size > max_shard_rows:
                shard_id, shard_rows = shard_id + 1, 0
            shard_rows += size
            shard_ids.append(shard_id)
        return shard_ids

    def extended(self, vectors: DataFrame) -> "VectorIndex":
        """Return a new index with the valid vectors appended. The tree is not retrained, so recalibrate afterwards."""
        new_vectors = _filter_valid_vectors(vectors).filter(
            F.size("vector") == self.width
        )
        return _materialise_index(
            self.tree, self.rows.unionByName(_assign_leaves(new_vectors, self.tree))
        )

    def save(self, directory: str) -> None:
        """Write the ``vectors`` and ``tree`` tables. Fails if the directory already contains an index."""
        first_child, num_children = self.tree.children.T
        nodes = {
            "node": np.arange(len(first_child)),
            "centre": to_vectors(self.tree.centres),
            "size": self.leaf_sizes,
        }
        tree_table = pa.table(
            nodes | {"first_child": first_child, "children": num_children}
        )
        self.rows.write.parquet(get_table_path(directory, "vectors"))
        self.rows.sparkSession.createDataFrame(tree_table).write.parquet(
            get_table_path(directory, "tree")
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "VectorIndex":
        """Load an index written by :meth:`save`. Only the tree is collected to the driver; vectors are read lazily."""
        nodes = read_table(spark, directory, "tree").toArrow().sort_by("node")
        centres = to_matrix(nodes["centre"], len(nodes["centre"][0]))
        tree = KMeansTree(
            centres, np.column_stack([nodes["first_child"], nodes["children"]])
        )
        return cls(
            tree, read_table(spark, directory, "vectors"), nodes["size"].to_numpy()
        )


@dataclass(frozen=True)
class ProbeCalibration:
    """The number of leaves to probe per query and the resulting recall on the calibration sample."""

    visits: int
    recall: float


def build_index(
    vectors: DataFrame, config: KMeansTreeConfig = KMeansTreeConfig()
) -> VectorIndex:
    """Index all valid rows, including duplicates. Empty input produces an index that returns no matches."""
    valid_vectors = _filter_valid_vectors(vectors)
    dim_counts = valid_vectors.groupBy(F.size("vector").alias("width")).count()
    dim, num_rows = dim_counts.orderBy(F.desc("count"), "width").first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dim)
    tree = build_kmeans_tree(valid_vectors, num_rows, dim, config)
    return _materialise_index(tree, _assign_leaves(valid_vectors, tree))


def calibrate_probes(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 10,
    recall: float = 0.95,
    trials: int = MAX_CALIBRATION_QUERIES,
) -> ProbeCalibration:
    """Add probes until the mean recall on up to ``trials`` queries, minus two standard errors, reaches ``recall``."""
    if not 0 < recall <= 1:
        raise ValueError("The recall must be above 0 and at most 1.")
    dim = index.width
    sample = (
        _deduplicate_queries(queries, dim)
        .orderBy(F.expr(random_int64("id", 0, "trial")))
        .limit(trials)
        .toArrow()
    )
    query_ids = sample["id"].to_numpy()
    query_vectors = to_matrix(sample["vector"], dim)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in filter(len, batches)
            for chunk in _find_nearest_matches(query_ids, query_vectors, batch, count)
        )
        yield _merge_top_k(chunks, count)

    ground_truth = _rank_matches(
        index.rows.mapInArrow(brute_force_search, _MATCH_SCHEMA), count
    )
    missed_leaves = dict(
        aggregate(ground_truth, ["query_id"], "collect_list(leaf)").collect()
    )
    if not missed_leaves:
        return ProbeCalibration(1, 1.0)
    leaf_iterators = {
        query_id: index.tree.best_bins(vector)
        for query_id, vector in zip(query_ids.tolist(), query_vectors)
    }
    neighbour_counts = np.array(list(map(len, missed_leaves.values())))
    num_probes = 0
    while True:
        extra_probes = max(1, math.ceil(num_probes * _PROBE_GROWTH_FACTOR) - num_probes)
        num_probes += extra_probes
        for query_id, leaves in missed_leaves.items():
            probed_leaves = set(
                islice(leaf_iterators[query_id], extra_probes if leaves else 0)
            )
            missed_leaves[query_id] = [
                leaf for leaf in leaves if leaf not in probed_leaves
            ]
        recalls = np.sort(
            1 - np.array(list(map(len, missed_leaves.values()))) / neighbour_counts
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            return ProbeCalibration(num_probes, float(recalls.mean()))


def search(
    index: VectorIndex,
    queries: DataFrame,
    visits: int,
    count: int = 10,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``distance`` for the ``count`` nearest rows in each query's probed leaves.

    Distances are exact, in double precision, and ties are broken by the smaller id. Rows with the query's own id are
    excluded. A query probes more than ``visits`` leaves if needed, until it has enough candidates or exhausts the
    index. Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    shard_ids = index.shelves(tile_rows)
    dim = index.width
    routed_queries = materialize_parquet(
        _route_queries(
            index, _deduplicate_queries(queries, dim), visits, count, shard_ids
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            batch[tile_slice]
            for batch, tile_slices in rebatch_by_group(batches, "tile")
            for tile_slice in tile_slices
        )
        yield _merge_top_k(
            (chunk for tile in tiles for chunk in _search_tile(tile, dim, count)), count
        )

    matches = _build_search_tiles(
        index, routed_queries, shard_ids, tile_rows
    ).mapInArrow(search_partition, _MATCH_SCHEMA)
    return _rank_matches(matches, count).select("query_id", "rank", "id", "distance")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(id) AS id", "CAST(vector AS ARRAY<DOUBLE>) AS vector"
    )
    # Spark orders NaN above infinity, so the maximum absolute value detects both zero and non-finite vectors.
    max_abs_sql = "greatest(array_max(vector), -array_min(vector))"
    return typed_vectors.filter(
        f"id IS NOT NULL AND {max_abs_sql} > 0 AND {max_abs_sql} < double('inf') AND size(array_compact(vector)) = size(vector)"
    )


def _assign_leaves(vectors: DataFrame, tree: KMeansTree) -> DataFrame:
    return vectors.withColumn(
        "leaf", leaf_id_column(tree.broadcast(vectors.sparkSession))
    )


def _materialise_index(tree: KMeansTree, rows: DataFrame) -> VectorIndex:
    indexed_rows = materialize_parquet(rows)
    leaf_counts = indexed_rows.groupBy("leaf").count().toArrow()
    return VectorIndex(
        tree,
        indexed_rows,
        np.bincount(leaf_counts["leaf"], leaf_counts["count"], len(tree.centres)),
    )


def _deduplicate_queries(queries: DataFrame, dim: int) -> DataFrame:
    return aggregate(
        _filter_valid_vectors(queries).filter(F.size("vector") == dim),
        ["id"],
        "min(vector) AS vector",
    )


def _route_queries(
    index: VectorIndex,
    queries: DataFrame,
    visits: int,
    count: int,
    shard_ids: list[int],
) -> DataFrame:
    """Add ``stops``: each query's leaves to probe, grouped by shard, covering ``count`` rows other than its own id."""
    spark, dim = queries.sparkSession, index.width
    broadcast_tree = index.tree.broadcast(spark)
    broadcast_layout = spark.sparkContext.broadcast((index.leaf_sizes, shard_ids))

    def route_query(
        vector: np.ndarray, rows_needed: int
    ) -> list[tuple[int, list[int]]]:
        (leaf_sizes, shard_by_leaf), leaves = broadcast_layout.value, []
        for leaf in KMeansTree(*broadcast_tree.value).best_bins(vector):
            leaves.append(leaf)
            rows_needed -= leaf_sizes[leaf]
            if len(leaves) >= visits and rows_needed <= 0:
                break
        return [
            (shard_id, list(shard_leaves))
            for shard_id, shard_leaves in groupby(
                sorted(leaves), lambda leaf: shard_by_leaf[leaf]
            )
        ]

    @F.arrow_udf("array<struct<shelf: bigint, leaves: array<bigint>>>")
    def route_batch(vectors: pa.Array, rows_needed: pa.Array) -> pa.Array:
        probe_type = pa.struct({"shelf": pa.int64(), "leaves": pa.list_(pa.int64())})
        return pa.array(
            map(route_query, to_matrix(vectors, dim), rows_needed.to_pylist()),
            pa.list_(probe_type),
        )

    with_self_match_counts = queries.join(
        index.rows.groupBy("id").count(), "id", "left"
    ).fillna({"count": 0})
    return with_self_match_counts.select(
        "id", "vector", route_batch("vector", F.col("count") + count).alias("stops")
    )


def _build_search_tiles(
    index: VectorIndex, routed_queries: DataFrame, shard_ids: list[int], tile_rows: int
) -> DataFrame:
    """Build a tile for every pair of a shard's row buckets (``block``) and query buckets (``lane``).

    Within a tile, indexed rows come first, sorted by leaf, followed by the queries.
    """
    spark = routed_queries.sparkSession
    shard_sizes = np.bincount(shard_ids, index.leaf_sizes)
    probes = routed_queries.selectExpr("id", "vector", "inline(stops)")
    # These tables are safe to broadcast: they have at most one row per tree node.
    leaf_to_shard = create_small_df(
        spark, enumerate(shard_ids), "leaf bigint, shelf bigint"
    )
    block_counts = [
        (shard_id, math.ceil(size / tile_rows))
        for shard_id, size in enumerate(shard_sizes)
        if size
    ]
    lane_counts = aggregate(probes, ["shelf"], f"ceil(count(*) / {tile_rows}) AS lanes")
    layout = F.broadcast(
        lane_counts.join(
            create_small_df(spark, block_counts, "shelf bigint, blocks bigint"), "shelf"
        )
    )

    def assign_tiles(
        df: DataFrame, block_sql: str, lane_sql: str, payload_col: str
    ) -> DataFrame:
        bucketed_df = df.join(layout, "shelf").selectExpr(
            "*", f"{block_sql} AS block", f"{lane_sql} AS lane"
        )
        return bucketed_df.selectExpr(
            "xxhash64(shelf, block, lane) AS tile", "id", "vector", payload_col
        )

    # Salt the hash with the file row index so that duplicate rows are also spread across blocks.
    salted_rows = index.rows.withColumn(
        "place", index.rows.metadataColumn("_metadata")["row_index"]
    )
    sharded_rows = salted_rows.join(F.broadcast(leaf_to_shard), "leaf")
    tiled_rows = assign_tiles(
        sharded_rows,
        "pmod(xxhash64(id, place), blocks)",
        "explode(sequence(0, lanes - 1))",
        "leaf",
    )
    tiled_queries = assign_tiles(
        probes,
        "explode(sequence(0, blocks - 1))",
        "pmod(xxhash64(id), lanes)",
        "leaves",
    )
    tiles = tiled_rows.unionByName(tiled_queries, allowMissingColumns=True)
    return tiles.repartition("tile").sortWithinPartitions(
        "tile", F.asc_nulls_last("leaf")
    )


def _search_tile(tile: pa.RecordBatch, dim: int, count: int) -> Iterator[np.ndarray]:
    """Search each leaf in a tile with the queries that probe it."""
    num_indexed_rows = tile["leaves"].null_count
    rows = tile[:num_indexed_rows]
    queries = tile[num_indexed_rows:]
    if not len(queries):
        return
    query_ids = queries["id"].to_numpy()
    query_vectors = to_matrix(queries["vector"], dim)
    probed_leaves = queries["leaves"].flatten().to_numpy()
    probe_to_query = np.repeat(
        np.arange(len(queries)), queries["leaves"].value_lengths().to_numpy()
    )
    for leaf, start, size in zip(
        *np.unique(rows["leaf"].to_numpy(), return_index=True, return_counts=True)
    ):
        if len(query_indices := probe_to_query[probed_leaves == leaf]):
            yield from _find_nearest_matches(
                query_ids[query_indices],
                query_vectors[query_indices],
                rows.slice(start, size),
                count,
            )


def _find_nearest_matches(
    query_ids: np.ndarray, query_vectors: np.ndarray, rows: pa.RecordBatch, count: int
) -> Iterator[np.ndarray]:
    """Yield each query's nearest rows. A matrix product selects candidates; exact distances use vector differences."""
    ids = rows["id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = to_matrix(rows["vector"], query_vectors.shape[1])
    kth = min(count, len(rows)) - 1
    for query_slice, squared_distances in iter_squared_distances(
        query_vectors, vectors
    ):
        is_not_self = query_ids[query_slice, None] != ids
        thresholds = np.partition(
            np.where(is_not_self, squared_distances, np.inf), kth, axis=1
        )[:, kth]
        thresholds += DISTANCE_TOLERANCE * (
            np.abs(thresholds) + np.square(query_vectors[query_slice]).sum(axis=1)
        )
        candidates = np.argwhere(
            is_not_self & (squared_distances <= thresholds[:, None])
        ) + [query_slice.start, 0]
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            query_indices, row_indices = candidates[start : start + _PAIR_BATCH_SIZE].T
            distances = np.sqrt(
                np.square(query_vectors[query_indices] - vectors[row_indices]).sum(
                    axis=1
                )
            )
            yield np.rec.fromarrays(
                [
                    query_ids[query_indices],
                    distances,
                    ids[row_indices],
                    leaves[row_indices],
                ],
                _MATCH_DTYPE,
            )


def _merge_top_k(chunks: Iterable[np.ndarray], count: int) -> pa.RecordBatch:
    """Return the top ``count`` matches per query, pruning incrementally so memory scales with the number of queries."""

    def prune(arrays: list[np.ndarray]) -> np.ndarray:
        matches = np.concatenate(arrays)
        matches = matches[
            np.lexsort((matches["id"], matches["distance"], matches["query_id"]))
        ]
        query_ids = np.ascontiguousarray(matches["query_id"])
        return matches[
            np.arange(len(matches)) - np.searchsorted(query_ids, query_ids) < count
        ]

    buffer = [np.empty(0, _MATCH_DTYPE)]
    num_unpruned = 0
    for chunk in chunks:
        buffer.append(chunk)
        num_unpruned += len(chunk)
        if num_unpruned > max(_MATCHES_BEFORE_PRUNING, len(buffer[0])):
            buffer, num_unpruned = [prune(buffer)], 0
    top_matches = prune(buffer)
    return pa.record_batch(
        {name: np.ascontiguousarray(top_matches[name]) for name in _MATCH_DTYPE.names}
    )


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], ["distance", "id"], count, "rank")
