"""Test error bounds and invariants of jobs that use approximation or random sampling."""

import math

import numpy as np
import pandas as pd
import pytest
from riskloom.plans import evaluation, inspection, preparation
from riskloom.plans.sql import load_query
from tests.brute_force import impute_and_scale
from tests.support import (
    as_pandas,
    read_labelled_inputs,
    pairwise_auc,
    run_sql,
    read_output_table,
)


def test_approx_quartiles_are_within_rank_error_bound(spark, rough_dir):
    for name, quartiles in as_pandas(
        inspection.approx_column_quartiles(spark, rough_dir)
    ).groupby("table_name"):
        table = read_output_table(rough_dir, name).select_dtypes("number").astype(float)
        assert set(quartiles["column_name"]) == set(table.columns)
        for row in quartiles[quartiles["value_count"] > 0].itertuples():
            values = table[row.column_name].dropna()
            assert (row.value_count, row.min_value, row.max_value) == (
                len(values),
                values.min(),
                values.max(),
            )
            for quantile, estimate in (
                (0.25, row.q1),
                (0.5, row.median_value),
                (0.75, row.q3),
            ):
                assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
                assert (values <= estimate).sum() >= (quantile - 0.001) * len(
                    values
                ) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, rough_dir):
    exact = run_sql(load_query("inspect_tables"), rough_dir).to_pandas()
    merged = exact.merge(
        as_pandas(inspection.approx_distinct_counts(spark, rough_dir)), how="outer"
    )
    assert merged["value_count"].equals(merged["row_count"] - merged["missing_count"])
    np.testing.assert_allclose(
        merged["distinct_estimate"], merged["distinct_count"], rtol=0.05
    )


def test_approx_auc_is_close_to_exact_auc(spark, rough_dir):
    grouped_scores = (
        read_output_table(rough_dir, "model_scores")
        .dropna(subset=["target", "probability"])
        .groupby(["run_id", "data_split"])
    )
    exact = {
        key: pairwise_auc(group["target"], group["probability"])
        for key, group in grouped_scores
    }
    estimated = {
        row[:2]: row.auc_estimate
        for row in evaluation.approx_roc_auc(spark, rough_dir).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.0015)


@pytest.mark.parametrize("training_only", [False, True])
def test_impute_split_imputes_means_and_holds_out_twenty_percent(
    spark, rough_dir, tmp_path, training_only
):
    result = as_pandas(
        preparation.impute_split(
            spark, rough_dir, str(tmp_path), learn_from_training_only=training_only
        )
    )
    result = result.set_index("sk_id_curr").sort_index()
    inputs, _ = read_labelled_inputs(rough_dir)
    means = (
        inputs[result["data_split"] == "train"] if training_only else inputs
    ).mean()
    pd.testing.assert_frame_equal(result[inputs.columns], inputs.fillna(means))
    assert (
        len(read_output_table(tmp_path, "test_set"))
        == math.ceil(len(inputs) / 5)
        == len(inputs) - len(read_output_table(tmp_path, "train_set"))
    )


def test_fold_sizes_are_balanced(spark, rough_dir):
    assert (
        np.ptp(
            as_pandas(preparation.kfold_assign(spark, rough_dir))["fold"].value_counts()
        )
        <= 1
    )
    stratified = as_pandas(preparation.stratified_kfold_assign(spark, rough_dir))
    sizes = pd.crosstab(stratified["fold"], stratified["target"]).to_numpy()
    assert (
        sizes.shape == (7, 2)
        and np.ptp(sizes, axis=0).max() <= 1
        and np.ptp(sizes.sum(axis=1)) <= 1
    )


def test_undersampling_writes_sampled_rows_with_all_columns(spark, rough_dir, tmp_path):
    result = as_pandas(
        preparation.undersample_majority(spark, rough_dir, str(tmp_path))
    )
    applications = read_output_table(rough_dir, "application_train")
    for strategy, majority_ratio in (("auto", 1), ("0.5", 2)):
        sample = read_output_table(tmp_path, f"undersampled_{strategy}")
        minority_count = applications["target"].sum()
        assert sample["target"].value_counts().to_dict() == {
            0: majority_ratio * minority_count,
            1: minority_count,
        }
        assert list(sample.columns) == list(applications.columns)
        assert set(sample["sk_id_curr"]) == set(
            result.loc[result["kept"] & (result["strategy"] == strategy), "sk_id_curr"]
        )


def test_smote_balances_classes_by_interpolating_nearest_neighbours(
    spark, rough_dir, tmp_path
):
    synthetic = as_pandas(preparation.smote_oversample(spark, rough_dir, str(tmp_path)))
    scaled = impute_and_scale(read_labelled_inputs(rough_dir)[0])
    base = scaled.loc[synthetic["base_id"]].values
    neighbour = scaled.loc[synthetic["neighbour_id"]].values
    np.testing.assert_allclose(
        synthetic[scaled.columns],
        base + synthetic[["gap"]].values * (neighbour - base),
        atol=1e-9,
    )
    assert read_output_table(tmp_path, "oversampled")["target"].mean() == 0.5

    exact = run_sql(load_query("minority_neighbours"), rough_dir).to_pandas()
    exact_pairs = set(zip(exact["sk_id_curr"], exact["neighbour_id"]))
    assert (
        np.mean(
            [
                pair in exact_pairs
                for pair in zip(synthetic["base_id"], synthetic["neighbour_id"])
            ]
        )
        >= 0.9
    )
    full_recall_rows = preparation.approx_minority_neighbours(
        spark, rough_dir, recall=1
    ).collect()
    assert {
        (row.sk_id_curr, row.neighbour_id) for row in full_recall_rows
    } == exact_pairs
