import math

import numpy as np
import pytest

from riskloom.operators.evaluation import (
    approx_roc_auc,
    compute_confusion_counts,
    roc_auc,
)
from riskloom.operators.thresholds import (
    ThresholdGrid,
    find_best_thresholds,
    sweep_thresholds,
    with_decisions,
)
from riskloom.sources.tables import create_small_df
from tests.support import pairwise_auc

SCHEMA = "run string, target int, probability double"
INVALID_ROWS = [("a", None, 0.9), ("a", 2, 0.9), ("a", 1, None), ("a", 1, math.nan)]


def test_confusion_counts_treat_one_half_as_negative_and_skip_invalid_rows(spark):
    scores_df = create_small_df(
        spark, [("a", 0, 0.5), ("a", 1, 0.5), ("a", 1, 0.51), *INVALID_ROWS], SCHEMA
    )
    assert compute_confusion_counts(scores_df, ["run"]).collect() == [("a", 1, 0, 1, 1)]


def test_exact_and_approx_auc_with_tied_and_tightly_clustered_scores(spark, many_tasks):
    rng = np.random.default_rng(8)
    targets = (rng.random(6_000) < 0.2).astype(int)
    signal = 1 / (1 + np.exp(-targets - rng.normal(size=6_000)))
    scores_by_run = {
        "plain": signal,
        "tied": signal.round(1),
        "crowded": 0.3 + signal * 1e-9,
        "constant": signal * 0,
    }
    rows = [
        (run, *pair)
        for run, scores in scores_by_run.items()
        for pair in zip(targets.tolist(), scores.tolist())
    ]
    scores_df = create_small_df(spark, [*rows, ("a", 0, 0.2), *INVALID_ROWS], SCHEMA)
    exact, approximate = (
        {row.run: row[1:] for row in auc_fn(scores_df, ["run"]).collect()}
        for auc_fn in (roc_auc, approx_roc_auc)
    )
    for run, scores in scores_by_run.items():
        expected = (targets.sum(), 6_000 - targets.sum(), pairwise_auc(targets, scores))
        assert exact[run] == pytest.approx(expected, abs=1e-12)
        assert approximate[run] == pytest.approx(expected, abs=0.0015)
    assert exact["a"] == approximate["a"] == (0, 1, None)


@pytest.mark.parametrize(
    "grid, size", [(ThresholdGrid(), 90), (ThresholdGrid(0.025, 0.5, 0.15), 4)]
)
def test_sweep_classifies_scores_at_threshold_boundaries(spark, grid, size):
    boundaries = [i / 200 for i in range(201)]
    scores = [
        -math.inf,
        math.inf,
        *boundaries,
        *(
            math.nextafter(boundary, toward)
            for boundary in boundaries
            for toward in (-1, 2)
        ),
    ]
    sweep = sweep_thresholds(
        create_small_df(spark, [("a", 1, score) for score in scores], SCHEMA), [], grid
    ).collect()
    assert [row.threshold for row in sweep] == [
        round(grid.start + step * grid.spacing, 3) for step in range(size)
    ]
    assert [row.tp for row in sweep] == [
        sum(score >= row.threshold for score in scores) for row in sweep
    ]


def test_best_threshold_breaks_ties_by_lowest_value(spark):
    sweep_df = sweep_thresholds(
        create_small_df(spark, [("a", 0, 0.2), ("a", 1, 0.5), ("b", 0, 0.2)], SCHEMA),
        ["run"],
    )
    assert sorted(
        find_best_thresholds(sweep_df, ["run"], ["custom_cost", "roc_auc"]).collect()
    ) == [
        ("a", "custom_cost", 0.21, 0),
        ("a", "roc_auc", 0.21, 1),
        ("b", "custom_cost", 0.21, 0),
        ("b", "roc_auc", None, None),
    ]


def test_score_equal_to_threshold_is_rejected(spark):
    df = create_small_df(
        spark,
        [(0.3, 0.3), (0.2, 0.3), (None, 0.3), (0.2, None)],
        "score double, threshold double",
    )
    decisions = [row[2:] for row in with_decisions(df, "score", "threshold").collect()]
    assert decisions == [(1, "Rejected"), (0, "Accepted"), (None, None), (None, None)]
