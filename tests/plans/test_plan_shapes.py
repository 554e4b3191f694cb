"""Test the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from riskloom.features.matrix import feature_matrix, read_feature_tables
from riskloom.plans import evaluation, feature_building, preparation, run_history
from riskloom.serving.responses import build_responses
from riskloom.sources.tables import read_table, read_tables, write_table
from riskloom.tracking.registry import read_champion
from tests.support import get_executed_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_selecting_features_prunes_unused_tables_and_columns(spark, tiny_dir):
    plan = get_executed_plan(
        feature_matrix(read_tables(spark, tiny_dir)).select(
            "sk_id_curr", "pos_sk_dpd_max"
        )
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "sk_id_curr:bigint",
        "sk_id_curr:bigint,sk_dpd:bigint",
    }
    assert "partial_max" in plan and "Python" not in plan


def test_bureau_balance_is_not_scanned_when_unused(spark, tiny_dir):
    plan = get_executed_plan(
        feature_matrix(read_tables(spark, tiny_dir)).select("active_days_credit_max")
    )
    assert "bureau_balance" not in plan and plan.count("FileScan") == 3


@pytest.mark.parametrize(
    "job",
    [
        feature_building.payment_behaviour,
        preparation.stratified_kfold_assign,
        preparation.standard_scale,
    ],
)
def test_row_level_results_are_not_shuffled(spark, tiny_dir, job):
    assert "Exchange" not in get_executed_plan(job(spark, tiny_dir))


def test_threshold_search_uses_single_scan_with_filter_pushdown(spark, tiny_dir):
    plan = get_executed_plan(evaluation.best_threshold(spark, tiny_dir))
    assert plan.count("FileScan") == 1 and "EqualTo(data_split,train)" in plan


def test_latest_run_per_name_uses_window_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(run_history.child_runs(spark, tiny_dir)),
    )


def test_build_responses_parses_json_once_without_shuffle(spark, tiny_dir):
    responses_df = build_responses(
        read_table(spark, tiny_dir, "scoring_requests"), read_champion(spark, tiny_dir)
    )
    plan = get_executed_plan(responses_df.filter("outcome = 'valid'"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_skewed_bureau_keys_are_counted_once(spark, small_dir, tmp_path):
    tables = read_tables(spark, small_dir)
    duplicates_df = (
        tables["bureau"]
        .limit(1)
        .selectExpr("*", "explode(sequence(1, 3000)) AS copy")
        .drop("copy")
    )
    tables["bureau"] = write_table(
        tables["bureau"].union(duplicates_df), str(tmp_path), "bureau"
    )
    plan = get_executed_plan(
        feature_matrix(tables).select("buro_months_balance_size_sum")
    )
    assert (
        len(re.findall(r"keys=\[sk_id_bureau#\w+\], functions=\[partial_count", plan))
        == 1
    )


def test_history_tables_are_filtered_by_one_broadcast_bitmap(spark, tiny_dir):
    features_df = feature_matrix(
        read_feature_tables(spark, tiny_dir, "application_test")
    )
    plan = get_executed_plan(
        features_df.select("pos_count", "instal_count", "cc_count")
    )
    assert plan.count("LeftSemi") == 3 and plan.count("partial_bit_or") == 1
