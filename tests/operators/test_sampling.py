from collections import Counter

import numpy as np
import pytest
from riskloom.operators.resampling import (
    undersampling_condition,
    generate_smote_samples,
    get_sampling_ratio,
)
from riskloom.operators.splitting import with_folds, with_holdout_split
from riskloom.sources.tables import create_small_df
from tests.brute_force import pairwise_distances


def labelled(spark, num_rows, num_positives):
    return spark.range(num_rows).selectExpr("id", f"int(id < {num_positives}) AS label")


def make_points_df(spark, vectors):
    return create_small_df(
        spark,
        enumerate(np.asarray(vectors, float).tolist()),
        "id bigint, vector array<double>",
    )


@pytest.mark.parametrize("size, held_out", [(0, 0), (1, 1), (15, 3), (20_001, 4_001)])
def test_holdout_split_has_exact_size(spark, size, held_out):
    assert (
        with_holdout_split(spark.range(size), "id")
        .filter("data_split = 'test'")
        .count()
        == held_out
    )


def test_folds_are_balanced_randomised_and_independent_of_partitioning(spark):
    df = spark.range(10_000)
    fold_by_id = dict(with_folds(df, "id", 7).collect())
    assert fold_by_id == dict(with_folds(df.repartition(7), "id", 7).collect())
    assert Counter(fold_by_id.values()) == {
        fold: 1429 if fold <= 4 else 1428 for fold in range(1, 8)
    }
    fold_delta_counts = Counter(
        (fold_by_id[key + 1] - fold_by_id[key]) % 7 for key in range(9_999)
    )
    assert max(fold_delta_counts.values()) < 1_600


@pytest.mark.parametrize("size, positives", [(103, 12), (20, 3), (4, 1)])
def test_stratified_folds_are_balanced_per_class_and_overall(spark, size, positives):
    rows = with_folds(
        labelled(spark, size, positives), "id", 7, stratify_by="label"
    ).collect()
    for classes in ({0}, {1}, {0, 1}):
        fold_sizes = [
            sum(row.fold == fold and row.label in classes for row in rows)
            for fold in range(1, 8)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    "positives, strategy, kept",
    [
        (10, "auto", {0: 10, 1: 10}),
        (10, 0.5, {0: 20, 1: 10}),
        (90, 0.1, {0: 10, 1: 90}),
        (10, {0: 7}, {0: 7, 1: 10}),
        (0, "auto", {0: 100}),
    ],
)
def test_undersampling_returns_exact_class_counts(spark, positives, strategy, kept):
    df = labelled(spark, 100, positives)
    assert (
        Counter(
            row.label
            for row in df.filter(
                undersampling_condition(df, "id", "label", strategy)
            ).collect()
        )
        == kept
    )


def test_sampling_ratio_above_one_raises():
    with pytest.raises(ValueError, match="sampling ratio"):
        get_sampling_ratio(2)


@pytest.mark.parametrize(
    "positives, strategy, added",
    [(10, 0.5, 35), (3, "auto", 94), (1, "auto", 0), (50, "auto", 0)],
)
def test_smote_interpolates_between_nearest_minority_neighbours(
    spark, positives, strategy, added
):
    vectors = np.random.default_rng(7).normal(size=(100, 2))
    points_df = make_points_df(spark, vectors).selectExpr(
        "*", f"int(id < {positives}) AS label"
    )
    synthetic_rows = generate_smote_samples(points_df, "label", 2, strategy).collect()
    nearest_ids = np.argsort(pairwise_distances(vectors[:positives]))[
        :, : min(5, positives - 1)
    ]
    assert sorted(row.synthetic_id for row in synthetic_rows) == list(
        range(1, added + 1)
    )
    for row in synthetic_rows:
        base = vectors[row.base_id]
        neighbour = vectors[row.neighbour_id]
        assert (
            row.label == 1
            and 0 <= row.gap < 1
            and row.neighbour_id in nearest_ids[row.base_id]
        )
        np.testing.assert_allclose(row.vector, base + row.gap * (neighbour - base))
