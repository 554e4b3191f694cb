"""Jobs that query experiment run history and manage the model registry."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.ordering import first_per_key, with_row_number
from riskloom.serving.models import CHAMPION_ALIAS
from riskloom.sources.tables import read_table
from riskloom.tracking import runs as tracked
from riskloom.tracking.leaderboard import (
    BEST_FIRST,
    CANDIDATE_COLUMNS,
    RANK_COLUMNS,
    SELECTION_KEYWORD,
    ranked_candidates,
)
from riskloom.tracking.registry import ModelRegistry, read_registry, list_versions
from riskloom.workspace import resolve_output_folder

_CHILD_COLUMNS = ("experiment", "parent_run_name", "run_id", "model")


def child_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the child runs for each parent run name. Each name resolves to the latest run with that name."""
    return _get_child_runs_by_parent_name(spark, data_dir).select(
        *_CHILD_COLUMNS, "start_time", "run_status"
    )


def runs_by_keyword(
    spark: SparkSession, data_dir: str, keyword: str = SELECTION_KEYWORD
) -> DataFrame:
    """List the child runs of every top-level run whose name contains the keyword, including reruns."""
    runs_df = _read_runs(spark, data_dir)
    child_runs_df = tracked.children_of(
        runs_df, tracked.top_level_runs(runs_df, keyword)
    )
    return child_runs_df.select(*_CHILD_COLUMNS, "parent_run_id", "run_status")


def child_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all child run metrics for each parent run name, for side-by-side comparison."""
    return tracked.metrics_by_name(
        _get_child_runs_by_parent_name(spark, data_dir), _CHILD_COLUMNS
    )


def logged_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters logged for the named models under each parent run name."""
    return tracked.params_by_name(
        _get_child_runs_by_parent_name(spark, data_dir).filter("model IS NOT NULL"),
        _CHILD_COLUMNS,
    )


def lookup_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the tuned threshold for every experiment, parent run name and model name."""
    return tracked.thresholds_by_name(_read_runs(spark, data_dir))


def model_leaderboard(
    spark: SparkSession, data_dir: str, keyword: str = SELECTION_KEYWORD
) -> DataFrame:
    """Rank each experiment's model-selection runs by the sum of their cost, ROC AUC and accuracy ranks."""
    ranked_df = with_row_number(
        ranked_candidates(_read_runs(spark, data_dir), keyword),
        ["experiment"],
        BEST_FIRST,
        "place",
    )
    return ranked_df.selectExpr(
        *CANDIDATE_COLUMNS, *RANK_COLUMNS, "composite_score", "int(place) AS place"
    )


def best_model_across_runs(
    spark: SparkSession, data_dir: str, keyword: str = SELECTION_KEYWORD
) -> DataFrame:
    """Return the top-ranked model on each experiment's leaderboard."""
    best_df = first_per_key(
        ranked_candidates(_read_runs(spark, data_dir), keyword),
        ["experiment"],
        BEST_FIRST,
    )
    return best_df.select(*CANDIDATE_COLUMNS, "metrics_present", "composite_score")


def register_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register all finished training runs as new model versions and list the versions in the registry.

    The registry in ``output_dir`` is initialised from the one in ``data_dir``. Registration is idempotent.
    """
    registry = ModelRegistry(spark, resolve_output_folder(spark, output_dir, "models"))
    registry.start_from(read_registry(spark, data_dir))
    registry.register(_read_runs(spark, data_dir))
    return list_versions(registry.entries())


def promote_model(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    version: int,
    alias: str = CHAMPION_ALIAS,
) -> DataFrame:
    """Assign an alias (champion by default) to a model version in an experiment store, and list aliased versions."""
    registry = ModelRegistry(spark, data_dir)
    registry.move_alias(alias, model_name, version)
    return list_versions(registry.entries()).filter("model_alias IS NOT NULL")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_runs")


def _get_child_runs_by_parent_name(spark: SparkSession, data_dir: str) -> DataFrame:
    runs_df = _read_runs(spark, data_dir)
    return tracked.children_of(runs_df, tracked.newest_namesakes(runs_df))
