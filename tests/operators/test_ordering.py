import numpy as np
import pandas as pd
import pytest

from riskloom.operators.ordering import (
    with_average_ranks,
    first_per_key,
    head_rows,
    with_row_number,
    with_running_totals,
)
from riskloom.operators.quantiles import describe_groups
from riskloom.sources.tables import create_small_df
from tests.support import as_pandas

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_running_totals_span_partitions_for_skewed_and_null_groups(spark):
    rng = np.random.default_rng(1)
    groups = ["hot"] * 300 + [None] * 200 + [f"small {i % 40}" for i in range(100)]
    rows = list(
        zip(groups, rng.permutation(600).tolist(), rng.integers(0, 9, 600).tolist())
    )
    df = create_small_df(spark, rows, "team string, place int, amount bigint")
    result_pdf = as_pandas(
        with_running_totals(df, ["team"], ["place"], ["amount"])
    ).sort_values("place")
    amounts_by_team = result_pdf.groupby("team", dropna=False)["amount"]
    assert len(result_pdf) == 600
    assert result_pdf["amount_before"].equals(
        amounts_by_team.cumsum() - result_pdf["amount"]
    )
    assert result_pdf["amount_total"].equals(amounts_by_team.transform("sum"))


def test_row_number_handles_no_group_keys_and_empty_input(spark):
    assert sorted(
        with_row_number(spark.range(500), [], ["id"], "number").collect()
    ) == [(n, n + 1) for n in range(500)]
    assert with_row_number(spark.range(0), [], ["id"], "number").collect() == []


def test_ties_get_average_rank_and_nulls_are_unranked(spark):
    rows = [("a", 1, 0.4), ("a", 2, 0.4), ("a", 3, 0.6), ("a", 4, None), ("b", 5, 0.9)]
    df = create_small_df(spark, rows, "team string, id int, cost double")
    ranked_df = with_average_ranks(df, ["team"], "id", {"up": "cost", "down": "-cost"})
    assert {row.id: (row.up, row.down) for row in ranked_df.collect()} == {
        1: (1.5, 2.5),
        2: (1.5, 2.5),
        3: (3, 1),
        4: (None, None),
        5: (1, 1),
    }


def test_head_rows_and_first_per_key(spark):
    df = create_small_df(
        spark, [(2, 1), (None, 0), (1, None), (1, 5), (1, 5)], "a int, b int"
    )
    assert head_rows(df, 4).collect() == [(1, 1, 5), (2, 1, 5), (3, 1, None), (4, 2, 1)]
    assert set(first_per_key(df, ["a"], ["b DESC"]).collect()) == {
        (1, 5),
        (2, 1),
        (None, 0),
    }


def test_infinities_sort_as_min_and_max(spark):
    df = create_small_df(
        spark,
        [(0, value, 1) for value in (-np.inf, 1, 2, 3, np.inf)],
        "id int, value double, frequency int",
    )
    stats = describe_groups(df, ["id"], {"median": 0.5}).first()
    assert (stats.lowest, stats.median, stats.highest, stats.mean) == (
        -np.inf,
        2,
        np.inf,
        None,
    )


def test_quantiles_and_moments_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(2)
    samples = {
        "wide": rng.normal(size=301) * 10.0 ** rng.integers(-30, 30, 301),
        "crowded": 1e9 + rng.random(400),
        "tied": np.array([-1.0, -0.0, 0.0, 0.0, 2.0, 2.0]),
        "constant": np.full(21, 0.11),
        "pair": np.array([1.0, 1000.0]),
        "single": np.array([-7.0]),
    }
    rows = [
        (name, float(value), 1 + i % 3)
        for name, values in samples.items()
        for i, value in enumerate(values)
    ]
    df = create_small_df(
        spark,
        [*rows, ("tied", None, 4), ("empty", None, 2)],
        "name string, value double, frequency bigint",
    )
    quantiles = {"bottom": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "top": 1.0}
    stats = {
        row.name: row for row in describe_groups(df, ["name"], quantiles).collect()
    }
    for name, values in samples.items():
        repeated_values = pd.Series(np.repeat(values, 1 + np.arange(len(values)) % 3))
        assert [
            stats[name][quantile_name] for quantile_name in quantiles
        ] == pytest.approx(
            list(repeated_values.quantile(list(quantiles.values()))), rel=1e-13
        )
        assert stats[name].mean == pytest.approx(repeated_values.mean())
        assert stats[name].spread == pytest.approx(
            repeated_values.var(ddof=0) * len(repeated_values)
        )
    assert (stats["constant"].mean, stats["constant"].spread) == (0.11, 0)
    assert (stats["tied"].gaps, stats["empty"].size, stats["empty"].median) == (
        4,
        0,
        None,
    )
