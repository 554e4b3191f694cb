import itertools

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import profiling
from riskloom.operators.comparison import compute_column_drift, compare_to_peers
from riskloom.operators.distributions import (
    Histogram,
    compute_box_plot_stats,
    compute_kde_curves,
    histograms,
    summarise_bins,
)
from riskloom.sources.tables import create_small_df
from tests.support import as_pandas

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_edge_case_columns(size=400):
    rng = np.random.default_rng(3)
    base = rng.normal(size=size)
    half_mask = rng.random(size) < 0.5
    return {
        "base": base,
        "far_from_zero": 1e7 + base + rng.normal(size=size),
        "with_infinities": np.where(rng.random(size) < 0.1, np.inf, -base),
        "constant": np.full(size, 0.11),
        "half": np.where(half_mask, base, np.nan),
        "other_half": np.where(half_mask, np.nan, base),
        "constant_in_half": np.where(half_mask, 0.3, rng.normal(size=size)),
        "tiny_in_half": np.where(half_mask, base * 1e-6, 1e12),
        "once": np.where(np.arange(size) == 5, 1.0, np.nan),
        "empty": np.full(size, np.nan),
    }


def test_kde_matches_brute_force_including_tails(spark):
    values = np.append(np.random.default_rng(4).lognormal(size=2000), 900.0)
    rows = [(0, float(x)) for x in values] + [
        (0, None),
        (0, np.inf),
        (None, 3.0),
        (1, 2.0),
        (1, 2.0),
    ]
    kde_pdf = as_pandas(
        compute_kde_curves(
            create_small_df(spark, rows, "label int, x double"), {"x": "x"}, "label"
        )
    )
    kde_pdf = kde_pdf.sort_values("point_index")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernel_mean = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / np.sqrt(2 * np.pi)
    assert set(kde_pdf["label"]) == {0}
    np.testing.assert_allclose(kde_pdf["x"], grid, rtol=1e-11)
    np.testing.assert_allclose(
        kde_pdf["density"],
        np.where(kernel_mean < 1e-15, 0, kernel_mean / bandwidth),
        rtol=1e-10,
    )


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    df = create_small_df(
        spark,
        [(x, 7, None) for x in (0, 3, 6, 9, 10, None)],
        "x int, same int, empty int",
    )
    specs = [
        Histogram("tenths", "x", unit=10),
        Histogram("same", "same", bins=2),
        Histogram("empty", "empty"),
    ]
    result = sorted(histograms(df, specs).collect())
    assert result[:2] == [("same", 1, 6.5, 7, 0), ("same", 2, 7, 7.5, 6)]
    assert [row.row_count for row in result[2:]] == [1, 0, 0, 1, 0, 0, 1, 0, 0, 2]


def test_summarise_bins_includes_upper_edge_and_keeps_empty_bins(spark):
    df = create_small_df(
        spark, [(age,) for age in (20, 25, 25.1, 40, 41, None, 1e30)], "age double"
    )
    result_df = summarise_bins(df, "age", range(20, 41, 5), oldest="max(age)")
    assert sorted(result_df.collect()) == [
        (20, 25, 1, 25),
        (25, 30, 1, 25.1),
        (30, 35, 0, None),
        (35, 40, 1, 40),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    stats = compute_box_plot_stats(
        create_small_df(spark, [(x,) for x in (-10, 2, 3, 4, 7)], "x int"), [], "x"
    ).first()
    assert (
        stats.q1,
        stats.q3,
        stats.whisker_low,
        stats.whisker_high,
        stats.outlier_count,
    ) == (2, 4, 2, 7, 1)


def test_drift_ranges_from_zero_to_one_and_is_null_when_one_side_has_no_values(spark):
    schema = "same double, apart int, gone double, text string"
    reference_df = create_small_df(spark, [(1, 1, 1, "a"), (2, 2, 1, "")], schema)
    current_df = create_small_df(
        spark, [(1, 8, None, "a"), (2, 9, np.nan, "A"), (None, 9, None, None)], schema
    )
    drift_by_column = {
        row.column_name: row.distance
        for row in compute_column_drift(
            reference_df, current_df, current_df.columns
        ).collect()
    }
    assert drift_by_column == {"same": 0, "apart": 1, "gone": None, "text": 0.5}


def test_peer_percentile_counts_only_strictly_lower_values(spark):
    reference_df = create_small_df(
        spark,
        [(None, x, label) for x, label in ((1, 0), (2, 1), (2, 0), (7, 0), (None, 1))],
        "job string, x double, label int",
    )
    current_df = create_small_df(
        spark,
        [(1, None, 2), (2, None, None), (3, "cook", 2)],
        "id int, job string, x double",
    )
    assert sorted(
        compare_to_peers(
            reference_df, current_df, "id", "label", {"trait": "job"}, ["x"]
        ).collect()
    ) == [
        (1, "x", 2, 4, 3, 0.25, 0.25),
        (2, "x", None, 4, 3, 0.25, None),
        (3, "x", 2, 0, None, None, None),
    ]


def test_approx_quartiles_and_distinct_counts_are_within_error_bounds(spark):
    num_rows = 300_000
    large_df = spark.range(0, num_rows, 1, 6).selectExpr(
        "id", "string(id % 5000) AS text", "double('nan') AS empty"
    )
    tables = {"big": large_df, "none": large_df.limit(0)}
    quartiles = {
        row[:2]: row[2:] for row in profiling.approx_quartiles(tables).collect()
    }
    assert quartiles["big", "id"] == pytest.approx(
        (num_rows, 0, num_rows / 4, num_rows / 2, 3 * num_rows / 4, num_rows - 1),
        abs=num_rows / 1000,
    )
    assert (
        quartiles["big", "empty"]
        == quartiles["none", "id"]
        == (0, None, None, None, None, None)
    )
    distinct_counts = {
        row[:2]: row.distinct_estimate
        for row in profiling.approx_distinct(tables).collect()
    }
    assert [distinct_counts["big", name] for name in large_df.columns] == pytest.approx(
        [num_rows, 5000, 0], rel=0.05
    )
    assert (
        distinct_counts["big", "id"] <= num_rows
        and distinct_counts["none", "text"] == 0
    )


def test_profile_distinguishes_large_ids_and_includes_empty_tables(spark):
    ids_df = create_small_df(spark, [(2**60,), (2**60 + 1,), (None,)], "id bigint")
    profiles = {
        row.table_name: row
        for row in profiling.profile_columns(
            {"ids": ids_df, "none": ids_df.limit(0)}
        ).collect()
    }
    assert (
        profiles["ids"].row_count,
        profiles["ids"].missing_count,
        profiles["ids"].distinct_count,
    ) == (3, 1, 2)
    assert (profiles["none"].row_count, profiles["none"].median_value) == (0, None)
