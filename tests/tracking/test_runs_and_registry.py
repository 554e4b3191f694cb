import math
from datetime import datetime

import pytest

from riskloom.sources.schemas import RUN_SCHEMA
from riskloom.sources.tables import create_small_df
from riskloom.tracking.registry import ModelRegistry, list_versions


def run(
    run_id,
    parent_run_id,
    run_name,
    start_day,
    metrics=None,
    experiment="main",
    status="FINISHED",
):
    return (
        run_id,
        experiment,
        parent_run_id,
        run_name,
        datetime(2024, 1, start_day),
        status,
        None,
        metrics,
    )


def make_threshold_entries(*values):
    return [("threshold_optimal", value) for value in values]


def test_versions_increment_and_registration_is_idempotent(spark, tmp_path):
    initial_runs = [
        run("p", None, "Search", 1),
        run("late", "p", "My Model", 5),
        run("failed", "p", "My Model", 2, status="FAILED"),
    ]
    new_runs = [
        run("early", "p", "my model", 3),
        run("orphan", "gone", "My Model", 4),
        run("unnamed", "p", None, 4),
    ]
    registry = ModelRegistry(spark, str(tmp_path))
    for runs in (initial_runs, initial_runs + new_runs, initial_runs + new_runs):
        registry.register(create_small_df(spark, runs, RUN_SCHEMA))
    assert sorted(list_versions(registry.entries()).collect()) == [
        ("early", "Search_my_model", 2, None, True),
        ("late", "Search_my_model", 1, None, False),
        ("orphan", "no_parent_my_model", 1, None, True),
    ]
    with pytest.raises(LookupError):
        registry.move_alias("champion", "Search_my_model", 3)
