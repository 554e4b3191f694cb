"""Test that reports still return all expected rows when the application tables are empty."""

import pyarrow.parquet as pq
import pytest

from riskloom.cli import discover_jobs
from tests.support import TABLES


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        pq.write_table(
            table[:0] if name.startswith("application_") else table,
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(
    "job, rows, figures",
    [
        (
            "select_model_features",
            299,
            {"missing_pct": None, "outcome": "sparse", "refit_auc": None},
        ),
        ("external_score_correlations", 25, {"pair_count": 0, "correlation": None}),
        ("target_correlation", 42, {"pair_count": 0, "correlation": None}),
        ("feature_drift_report", 41, {"train_missing_share": None, "distance": None}),
        ("missing_rate_box", 2, {"median_pct": None, "outlier_count": 0}),
        (
            "drop_sparse_columns",
            299,
            {"missing_count": 0, "missing_pct": None, "kept": False},
        ),
        (
            "infinity_cleanup",
            299,
            {"infinite_count": 0, "missing_count": 0, "missing_share": None},
        ),
        ("global_attribution", 50, {"mean_abs_attribution": None}),
    ],
)
def test_report_returns_all_rows_for_empty_input(spark, empty_dir, job, rows, figures):
    actual = discover_jobs()[job](spark, empty_dir).collect()
    assert [{name: row[name] for name in figures} for row in actual] == [figures] * rows
