import math

import pytest

from riskloom.features import histories
from riskloom.operators.encoding import learn_vocabulary
from riskloom.operators.rollup import Rollup, compute_rollups
from riskloom.sources.tables import create_small_df

INF, NAN = math.inf, math.nan
STATISTICS = ("min", "max", "mean", "sum", "var", "size", "nunique")


def test_rollups_handle_missing_infinite_and_constant_values(spark):
    groups = {
        1: [4, None],
        2: [NAN, None],
        3: [1, INF],
        4: [INF, -INF],
        5: [INF, INF],
        6: [0.11] * 21,
        None: [7],
    }
    df = create_small_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key int, x double",
    )
    stats_by_key = {
        key: tuple(stats)
        for key, *stats in compute_rollups(
            df.repartition(4), "key", Rollup("", {"x": STATISTICS})
        ).collect()
    }
    assert stats_by_key == {
        1: (4, 4, 4, 4, None, 2, 1),
        2: (None, None, None, 0, None, 2, 0),
        3: (1, INF, INF, INF, None, 2, 2),
        4: (-INF, INF, None, None, None, 2, 2),
        5: (INF, INF, INF, INF, None, 2, 1),
        6: (0.11, 0.11, pytest.approx(0.11), pytest.approx(2.31), 0, 21, 1),
    }


def test_empty_segment_is_null_and_all_null_segment_sums_to_zero(spark):
    df = create_small_df(
        spark,
        [(1, "Active", None), (2, "Closed", 5), (2, None, 6)],
        "key int, state string, debt double",
    )
    result_df = compute_rollups(
        df,
        "key",
        Rollup(
            "active_", {"debt": ("sum", "nunique")}, "state = 'Active'", count_rows=True
        ),
    )
    assert result_df.columns == [
        "key",
        "active_debt_sum",
        "active_debt_nunique",
        "active_count",
    ]
    assert sorted(result_df.collect()) == [(1, 0, 0, 1), (2, None, None, None)]


def test_unknown_statistic_raises():
    with pytest.raises(ValueError, match="median"):
        Rollup("", {"x": ("median",)}).aggregates()


def test_category_name_collision_preserves_serving_feature_name(spark):
    schema = "sk_id_curr int, months_balance int, sk_dpd int, sk_dpd_def int, name_contract_status string"
    pos_cash_df = create_small_df(
        spark,
        [(1, -1, 0, 0, status) for status in ("ACTIVE", "ACTIVE", "Active", None)],
        schema,
    )
    features = histories.pos_cash_features(
        pos_cash_df, learn_vocabulary(pos_cash_df)
    ).first()
    assert (
        features.pos_name_contract_status_active_mean,
        features.pos_name_contract_status_active_2_mean,
    ) == (0.25, 0.5)
