"""Test jobs on small synthetic tables against hand-computed results."""

import math
from datetime import datetime

import pytest

from riskloom.features.matrix import feature_matrix
from riskloom.operators.preprocessing import FeatureScaling
from riskloom.plans import (
    cleaning,
    correlations,
    evaluation,
    exploration,
    feature_building,
    feature_selection,
    inspection,
    run_history,
    scoring,
)
from riskloom.serving.models import ServedModel
from riskloom.serving.trees import Node
from riskloom.sources.schemas import (
    LOAN_TABLE_SCHEMAS,
    MODEL_DEFINITION_SCHEMA,
    MISSING_DATE_SENTINEL,
    REQUEST_SCHEMA,
    RUN_SCHEMA,
)
from riskloom.sources.tables import read_tables
from tests.support import write_loan_table, write_rows

APPLICATION_COLUMNS = """code_gender name_type_suite days_birth days_employed amt_income_total amt_credit amt_annuity cnt_fam_members
    ext_source_2"""
LOANS = {
    "application_train": (
        f"sk_id_curr target {APPLICATION_COLUMNS}",
        (1, 1, "M", "a b", -10_000, -1_000, 100, 400, 20, 2, 0.1),
        (2, 1, "M", "A/B", -20_000, MISSING_DATE_SENTINEL, 0, 300, 0, 0, 0.3),
        (3, 0, "M", "c", -10_000, MISSING_DATE_SENTINEL, 100, None, 10, 1, 0.5),
        (4, 0, "F", None, -20_000, MISSING_DATE_SENTINEL, 100, math.nan, 10, 1, 0.7),
    ),
    "application_test": (
        f"sk_id_curr {APPLICATION_COLUMNS}",
        (5, "F", "c", -15_000, None, 100, 100, 10, 1, None),
    ),
    "bureau": (
        "sk_id_bureau sk_id_curr credit_active credit_type days_credit amt_credit_sum",
        (10, 1, "Active", "g", -100, 50),
        (10, 1, "Active", "g", -100, 50),
        (11, 1, "Closed", "f", -400, None),
        (12, 1, "active", None, -200, 20),
        (13, 2, "Closed", "e", -50, math.nan),
        (14, None, "Active", "d", -1, 1),
        (15, 2, None, "c", -70, None),
    ),
    "bureau_balance": (
        "sk_id_bureau months_balance status",
        (10, -3, "0"),
        (10, -3, "0"),
        (10, -1, "C"),
        (10, None, "c"),
        (11, -9, "X"),
        (99, 0, "0"),
    ),
    "previous_application": (
        "sk_id_prev sk_id_curr name_contract_status name_yield_group amt_application amt_credit cnt_payment",
        (20, 1, "Approved", "middle", 100, 200, 12),
        (21, 1, "Approved", None, 300, 200, None),
        (22, 1, "Refused", "high", 50, 0, 6),
        (23, 2, "Refused", "middle", 0, 0, None),
    ),
    "pos_cash_balance": ("sk_id_prev sk_id_curr sk_dpd", (20, 1, 0), (20, 1, 6)),
    "installments_payments": (
        "sk_id_prev sk_id_curr days_instalment days_entry_payment amt_instalment amt_payment",
        (20, 1, -30, -25, 100, 80),
        (21, 1, -30, -33, 0, 5),
        (22, None, -30, math.nan, 0, 0),
        (22, None, -30, None, 0, 0),
    ),
    "credit_card_balance": (
        "sk_id_prev sk_id_curr amt_balance",
        (23, 2, 10),
        (23, 2, 30),
        (24, 99, 1),
    ),
}


def make_stumps(*features):
    """Build one decision stump per feature, contributing +1 to the log-odds for values <= 0.4 and -1 otherwise."""
    return [
        node
        for tree_id, feature in enumerate(features)
        for node in (
            Node(tree_id, 0, feature, 0.4, 1, 2, None, 2),
            Node(tree_id, 1, None, None, None, None, 1.0, 1),
            Node(tree_id, 2, None, None, None, None, -1.0, 1),
        )
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    for name, (columns, *rows) in LOANS.items():
        write_loan_table(folder, name, columns.split(), rows)

    scalings = [
        FeatureScaling(name, 0.0, 0.0, 1.0)
        for name in ("EXT_SOURCE_2", "AMT_CREDIT", "AMT_ANNUITY")
    ]
    models = [
        (
            "trees",
            1,
            None,
            ServedModel(
                "boosted",
                0.9,
                0.0,
                scalings,
                nodes=make_stumps("AMT_CREDIT", *["EXT_SOURCE_2"] * 2),
            ),
        ),
        (
            "trees",
            2,
            "champion",
            ServedModel(
                "boosted", 0.5, 0.0, scalings, nodes=make_stumps("EXT_SOURCE_2")
            ),
        ),
        (
            "line",
            1,
            None,
            ServedModel("linear", 0.5, 0.6, scalings, weights=[-1.0, 0.0, 0.0]),
        ),
    ]
    registry_rows = [
        (*entry, *model.definition(f"run {n}"))
        for n, (*entry, model) in enumerate(models)
    ]
    schema = f"model_name string, model_version int, model_alias string, {MODEL_DEFINITION_SCHEMA}"
    write_rows(folder, "model_registry", schema, registry_rows)

    make_payload = '{{"features": {{"EXT_SOURCE_2": {}, "AMT_CREDIT": {}, "AMT_ANNUITY": 10}}}}'.format
    requests = [
        (1, make_payload(0.6, 350)),
        (1, make_payload(0.6, 350)),
        (2, make_payload(0.8, '"NaN"')),
        (3, make_payload(0, "null")),
    ]
    write_rows(
        folder,
        "scoring_requests",
        REQUEST_SCHEMA,
        [(n, datetime(2024, 1, 1), payload) for n, payload in requests],
    )

    scores = [
        ("train", 0, 0.105),
        ("train", 1, 0.3),
        ("train", 0, 0.6),
        ("train", None, 0.2),
    ]
    scores += [
        ("test", 1, 0.11),
        ("test", 0, 0.5),
        ("test", 0, 0.1),
        ("test", 1, math.nan),
    ]
    schema = "run_id string, data_split string, target int, probability double"
    write_rows(folder, "model_scores", schema, [("run", *score) for score in scores])

    runs = [
        ("old", None, "search", 1, None),
        ("new", None, "search", 2, None),
        ("a", "old", "Forest", 1, [("depth", "2")]),
        (
            "b",
            "new",
            "Forest",
            2,
            [
                ("depth", "4"),
                ("weights", "None"),
                ("depth", "6"),
                (None, "x"),
                ("seed", None),
            ],
        ),
        ("c", "new", None, 2, [("depth", "8")]),
    ]
    rows = [
        (run_id, "main", *fields, datetime(2024, 1, day), "FINISHED", params, None)
        for run_id, *fields, day, params in runs
    ]
    write_rows(folder, "experiment_runs", RUN_SCHEMA, rows)
    return str(folder)


def table(df, condition="TRUE", columns="*"):
    return sorted(
        map(tuple, df.filter(condition).selectExpr(*columns.split()).collect()),
        key=repr,
    )


def assert_column_values(df, sort_key, expected):
    """Assert that each column in ``expected`` has approximately the given values when ordered by ``sort_key``."""
    rows = df.orderBy(sort_key).collect()
    for name, values in expected.items():
        assert [row[name] for row in rows] == pytest.approx(values), name


def test_monthly_balance_rollup_per_credit(spark, folder):
    expected = {
        "sk_id_curr": [1, 1, 1, 1, 2, None, 2],
        "months_balance_min": [-3, -3, -9, None, None, None, None],
        "months_balance_max": [-1, -1, -9, None, None, None, None],
        "months_balance_size": [4, 4, 1, None, None, None, None],
        "status_0_mean": [0.5, 0.5, 0, None, None, None, None],
        "status_c_mean": [0.25, 0.25, 0, None, None, None, None],
    }
    assert_column_values(
        feature_building.credit_month_rollup(spark, folder), "sk_id_bureau", expected
    )


def test_bureau_features_per_applicant(spark, folder):
    expected = {
        "buro_days_credit_mean": [-200, -60],
        "buro_days_credit_var": [20_000, 200],
        "buro_amt_credit_sum_mean": [40, None],
        "buro_amt_credit_sum_sum": [120, 0],
        "buro_months_balance_min_min": [-9, None],
        "buro_months_balance_size_mean": [3, None],
        "active_amt_credit_sum_sum": [100, None],
        "active_days_credit_var": [0, None],
        "closed_amt_credit_sum_sum": [0, 0],
        "closed_days_credit_min": [-400, -50],
        "closed_days_credit_var": [None, None],
    }
    assert_column_values(
        feature_building.bureau_features(spark, folder), "sk_id_curr", expected
    )


def test_previous_application_features_per_applicant(spark, folder):
    expected = {
        "prev_amt_application_mean": [150, 0],
        "prev_app_credit_perc_min": [0.5, None],
        "prev_app_credit_perc_mean": [math.inf, None],
        "prev_app_credit_perc_var": [None, None],
        "prev_name_yield_group_middle_mean": [1 / 3, 1],
        "approved_app_credit_perc_var": [0.5, None],
        "approved_cnt_payment_sum": [12, None],
        "refused_cnt_payment_sum": [6, 0],
    }
    assert_column_values(
        feature_building.previous_application_features(spark, folder),
        "sk_id_curr",
        expected,
    )


def test_payment_behaviour(spark, folder):
    expected = {
        "payment_perc": [0.8, math.inf, None, None],
        "payment_diff": [20, -5, 0, 0],
        "dpd": [5, 0, 0, 0],
        "dbd": [0, 3, 0, 0],
    }
    assert_column_values(
        feature_building.payment_behaviour(spark, folder), "sk_id_prev", expected
    )


def test_feature_matrix_ratios_and_aggregates(spark, folder):
    expected = {
        "target": [1, 1, 0, 0, None],
        "credit_income_percent": [4, math.inf, None, None, 1],
        "annuity_income_percent": [0.2, None, 0.1, 0.1, 0.1],
        "days_employed_percent": [-0.1, None, None, None, None],
        "income_per_person": [50, None, 100, 100, 100],
        "payment_rate": [0.05, 0, None, None, 0.1],
        "days_employed_anom": [0, 1, 1, 1, 0],
        "buro_days_credit_min": [-400, -70, None, None, None],
        "pos_sk_dpd_mean": [3, None, None, None, None],
        "instal_count": [2, None, None, None, None],
        "cc_amt_balance_var": [None, 200, None, None, None],
    }
    assert_column_values(
        feature_matrix(read_tables(spark, folder)).select("sk_id_curr", *expected),
        "sk_id_curr",
        expected,
    )


def test_category_shares(spark, folder):
    shares_df = feature_building.category_shares(spark, folder)
    assert table(
        shares_df,
        "column_name = 'credit_active'",
        "sk_id_curr category row_count share",
    ) == [
        (1, "Active", 2, 0.5),
        (1, "Closed", 1, 0.25),
        (1, "active", 1, 0.25),
        (2, "Closed", 1, 0.5),
    ]


def test_duplicate_counts_category_samples_and_missing_patterns(spark, folder):
    duplicate_counts = dict.fromkeys(LOAN_TABLE_SCHEMAS, 0) | {
        "bureau": 1,
        "bureau_balance": 1,
        "installments_payments": 1,
    }
    assert (
        dict(
            table(
                inspection.duplicate_rows(spark, folder),
                columns="table_name duplicate_count",
            )
        )
        == duplicate_counts
    )
    samples_df = inspection.category_samples(spark, folder)
    assert table(
        samples_df, "column_name = 'credit_type'", "sample_position category first_id"
    ) == [(1, "g", 10), (2, "f", 11), (3, None, 12), (4, "e", 13), (5, "d", 14)]
    patterns_df = inspection.missing_patterns(spark, folder)
    assert table(
        patterns_df,
        "table_name = 'bureau_balance'",
        "pattern missing_columns row_count share",
    ) == [("", 0, 5, 5 / 6), ("months_balance", 1, 1, 1 / 6)]


def test_default_rate_by_employment_anomaly_flag(spark, folder):
    actual = table(exploration.anomaly_target_rate(spark, folder))
    assert actual == [(False, 2, 1, 100), (True, 3, 3, pytest.approx(100 / 3))]


def test_flags_sanitized_name_collisions(spark, folder):
    names_df = cleaning.sanitize_feature_names(spark, folder).filter(
        "table_name = 'application_train'"
    )
    assert table(names_df, "column_name = 'name_type_suite'", "safe_name collides") == [
        ("name_type_suite_A_B", True),
        ("name_type_suite_a_b", True),
        ("name_type_suite_c", False),
    ]


def test_target_correlations(spark, folder):
    inv_sqrt3 = 1 / math.sqrt(3)
    actual = dict(
        table(
            correlations.target_correlation(spark, folder),
            columns="feature correlation",
        )
    )
    expected = {
        "code_gender": inv_sqrt3,
        "name_type_suite_a b": inv_sqrt3,
        "name_type_suite_c": -inv_sqrt3,
        "days_birth": 0,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert table(correlations.top_correlations(spark, folder, count=2)) == [
        ("highest", 1, "code_gender", pytest.approx(inv_sqrt3)),
        ("highest", 2, "name_type_suite_A/B", pytest.approx(inv_sqrt3)),
        ("lowest", 1, "ext_source_2", pytest.approx(-2 / math.sqrt(5))),
        ("lowest", 2, "amt_income_total", pytest.approx(-inv_sqrt3)),
    ]


def test_strong_correlates_of_external_score(spark, folder):
    result_df = correlations.strong_correlates(spark, folder).filter("pair_count = 4")
    names = [
        "target",
        "days_employed_anom",
        "days_birth",
        "amt_annuity",
        "cnt_fam_members",
        "amt_income_total",
    ]
    r_squared = [4 / 5, 3 / 5, 1 / 5, 1 / 10, 1 / 10, 1 / 15]
    assert_column_values(
        result_df,
        "list_position",
        {"feature": names, "abs_correlation": list(map(math.sqrt, r_squared))},
    )


def test_feature_importance_across_boosted_model_versions(spark, folder):
    assert table(feature_selection.top_importances(spark, folder)) == [
        ("AMT_ANNUITY", 3, 0),
        ("AMT_CREDIT", 2, 0.5),
        ("EXT_SOURCE_2", 1, 1.5),
    ]


def test_request_drift_report(spark, folder):
    assert table(scoring.request_drift_report(spark, folder)) == [
        ("AMT_ANNUITY", 0, 0, 0.25),
        ("AMT_CREDIT", 0.5, 0.5, 0.5),
        ("EXT_SOURCE_2", 0, 0, 0.75),
    ]


def test_min_cost_threshold_neighbourhood_and_holdout_cost(spark, folder):
    assert table(evaluation.threshold_neighbourhood(spark, folder)) == [
        ("run", 10, -1, 0, 2, 0, 1, 2 / 3),
        ("run", 11, 0, 1, 1, 0, 1, 1 / 3),
        ("run", 12, 1, 1, 1, 0, 1, 1 / 3),
        ("run", 13, 2, 1, 1, 0, 1, 1 / 3),
    ]
    assert table(evaluation.tuned_threshold_holdout(spark, folder)) == [
        ("run", 0.11, 1 / 3, 1, 1, 0, 1, 1 / 3, 10 / 3)
    ]


def test_logged_params_under_latest_parent_run(spark, folder):
    assert table(
        run_history.logged_model_params(spark, folder),
        columns="run_id param param_value",
    ) == [("b", "depth", "6"), ("b", "seed", None), ("b", "weights", "None")]
