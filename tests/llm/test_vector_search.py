import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from riskloom.llm.jobs import nearest_embeddings
from riskloom.llm.kmeans_tree import KMeansTree, KMeansTreeConfig
from riskloom.llm.vector_search import (
    VectorIndex,
    build_index,
    calibrate_probes,
    search,
)
from riskloom.sources.tables import create_small_df
from tests.llm.support import collect_sorted_tuples, with_conflicting_columns

SMALL_LEAVES = KMeansTreeConfig(branching=4, leaf_rows=20)


def vectors(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "id bigint, vector array<double>").repartition(3)
    )


def brute_force_knn(rows, queries, k):
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows], float)
    for query_id, query_vector in queries:
        distances = np.sqrt(np.square(points - query_vector).sum(axis=1))
        nearest_indices = [
            i for i in np.lexsort((ids, distances)) if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest_indices, 1)
        )


def recall(results, ground_truth):
    expected_pairs = {(row[0], row[2]) for row in ground_truth}
    return len({(row[0], row[2]) for row in results} & expected_pairs) / len(
        expected_pairs
    )


def test_leaves_are_visited_best_first_across_branches():
    centroids = np.array([[0.0], [-5], [5], [-9], [-1], [2], [8]])
    tree = KMeansTree(
        centroids, np.array([[1, 2], [3, 2], [5, 2], [0, 0], [0, 0], [0, 0], [0, 0]])
    )
    assert list(tree.best_bins(np.array([-0.7]))) == [4, 5, 3, 6]
    assert tree.leaves_of(np.array([[-0.7], [0.1], [99]])).tolist() == [4, 5, 6]


def test_small_leaves_share_a_bucket_and_hot_leaf_is_isolated():
    index = VectorIndex(
        tree=None, rows=None, leaf_sizes=np.array([0, 4, 6, 1, 90, 3, 0, 7])
    )
    assert index.shelves(10) == [0, 0, 0, 1, 2, 3, 3, 3]


def test_query_searches_only_probed_leaves_regardless_of_tile_size(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(400, 8)).tolist()))
    index = build_index(vectors(spark, rows), SMALL_LEAVES)
    queries_df = vectors(spark, rows[::10])
    small_tile_result, large_tile_result = (
        collect_sorted_tuples(search(index, queries_df, visits=2, tile_rows=size))
        for size in (8, 10**6)
    )
    assert (
        small_tile_result == large_tile_result
        and recall(large_tile_result, brute_force_knn(rows, rows[::10], 10)) < 0.9
    )


def test_probing_all_leaves_is_exact_with_heavily_duplicated_vector(spark, many_tasks):
    points = np.random.default_rng(1).integers(1, 6, (600, 4)).astype(float)
    points[::3] = 2
    rows = [*enumerate(points.tolist()), (4, points[4].tolist())]
    index = build_index(vectors(spark, rows), SMALL_LEAVES)
    result_df = search(
        index, vectors(spark, rows[:-1:7]), visits=10**6, count=5, tile_rows=32
    )
    assert sorted(collect_sorted_tuples(result_df)) == list(
        brute_force_knn(rows, rows[:-1:7], 5)
    )


def test_clustered_vectors_reach_target_recall_with_few_probes(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30, 16))[rng.integers(0, 30, 3_000)] + 0.2 * rng.normal(
        size=(3_000, 16)
    )
    rows = list(enumerate(points.tolist()))
    index = build_index(vectors(spark, rows), SMALL_LEAVES)
    queries_df = vectors(spark, rows[::10])
    calibration = calibrate_probes(index, queries_df, recall=0.92, trials=100)
    assert (
        index.leaf_sizes.sum() == len(rows)
        and calibration.visits < np.count_nonzero(index.leaf_sizes) / 8
    )
    assert (
        recall(
            search(index, queries_df, calibration.visits).collect(),
            brute_force_knn(rows, rows[::10], 10),
        )
        >= 0.9
    )
    assert search(index, queries_df, visits=1, count=60).count() == 300 * 60


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = vectors(
        spark,
        [
            *enumerate(invalid_vectors),
            (None, [1.0, 1.0]),
            (10, [3.0, 0.0]),
            (11, [0.0, -4.0]),
        ],
    )
    index = build_index(df)
    assert collect_sorted_tuples(
        search(index, df, calibrate_probes(index, df).visits)
    ) == [(10, 1, 11, 5.0), (11, 1, 10, 5.0)]


def test_saved_index_round_trips_and_can_be_extended(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(200, 4)).tolist()))
    index = build_index(vectors(spark, rows[:120]), SMALL_LEAVES)
    queries_df = vectors(spark, rows[::20])
    index.save(str(tmp_path))
    loaded_index = VectorIndex.load(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        loaded_index.save(str(tmp_path))
    assert collect_sorted_tuples(
        search(loaded_index, queries_df, visits=1)
    ) == collect_sorted_tuples(search(index, queries_df, visits=1))
    extended_index = loaded_index.extended(
        vectors(spark, [*rows[120:], (900, None), (901, [1.0])])
    )
    assert extended_index.leaf_sizes.sum() == len(rows)
    assert sorted(
        collect_sorted_tuples(search(extended_index, queries_df, visits=10**6))
    ) == list(brute_force_knn(rows, rows[::20], 10))


def test_empty_index_returns_no_results(spark):
    index = build_index(vectors(spark, []))
    queries_df = vectors(spark, [(1, [1.0])])
    assert (
        search(index, queries_df, calibrate_probes(index, queries_df).visits).collect()
        == []
    )


def test_nearest_embeddings_job_reaches_target_recall_with_exact_distances(
    spark, large_dir
):
    embeddings = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{large_dir}/embeddings.parquet").to_pylist()
    }
    queries = [row for row in embeddings.items() if row[0] % 100 == 0]
    result = nearest_embeddings(spark, large_dir).collect()
    assert (
        len(result) == 10 * len(queries)
        and recall(result, brute_force_knn(list(embeddings.items()), queries, 10))
        >= 0.9
    )
    expected_distances = [
        math.dist(embeddings[row.query_id], embeddings[row.vec_id]) for row in result
    ]
    assert [row.score for row in result] == pytest.approx(expected_distances, rel=1e-14)
