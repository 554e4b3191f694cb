"""Jobs that evaluate each run's stored scores. Rows with a missing label or probability are excluded from metrics."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.metrics import (
    CONFUSION_MATRIX_COLUMNS,
    COST_METRIC,
    SCORECARD_METRICS,
    THRESHOLD_METRICS,
    MisclassificationCosts,
)
from riskloom.operators import evaluation
from riskloom.operators.cleaning import nan_to_null
from riskloom.operators.evaluation import compute_confusion_counts, with_metrics
from riskloom.operators.joins import join_pruned_lookup
from riskloom.operators.reshaping import aggregate
from riskloom.operators.splitting import (
    IS_HOLDOUT,
    IS_TRAINING,
    filter_holdout_rows,
    filter_training_rows,
)
from riskloom.operators.thresholds import (
    find_best_thresholds,
    sweep_thresholds,
    with_decisions,
    with_steps_from_best,
)
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.tables import read_table
from riskloom.tracking.runs import THRESHOLD_METRIC, logged_metric

_RUN_KEYS = ("run_id",)
_RUN_SPLIT_KEYS = ("run_id", "data_split")
_THRESHOLD_PCT = "int(rint(100 * threshold)) AS threshold_pct"


def confusion_costs(
    spark: SparkSession,
    data_dir: str,
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Compute each run's confusion counts and business cost on its training and test scores, before threshold tuning."""
    return with_metrics(
        compute_confusion_counts(_read_scores(spark, data_dir), _RUN_SPLIT_KEYS),
        [COST_METRIC],
        costs,
    )


def model_scorecard(
    spark: SparkSession,
    data_dir: str,
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Compute each run's seven evaluation metrics from its untuned binary predictions."""
    confusion_counts = compute_confusion_counts(
        _read_scores(spark, data_dir), _RUN_SPLIT_KEYS
    )
    return with_metrics(confusion_counts, SCORECARD_METRICS, costs).drop(
        *CONFUSION_MATRIX_COLUMNS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC from its probabilities, per fold and pooled across folds."""
    return evaluation.compute_fold_and_overall_auc(
        _read_scores(spark, data_dir), _RUN_KEYS
    ).selectExpr(
        "run_id",
        "coalesce(concat('fold_', fold), 'overall') AS scope",
        "positives",
        "negatives",
        "auc",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC on its training and test scores to within 0.0015, without sorting them."""
    return evaluation.approx_roc_auc(_read_scores(spark, data_dir), _RUN_SPLIT_KEYS)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Compute each run's confusion counts and eight metrics at every threshold from 10% to 99%."""
    sweep = sweep_thresholds(_read_scores(spark, data_dir), _RUN_SPLIT_KEYS)
    return with_metrics(
        sweep.selectExpr(*_RUN_SPLIT_KEYS, _THRESHOLD_PCT, *CONFUSION_MATRIX_COLUMNS),
        THRESHOLD_METRICS,
        costs,
    )


def best_threshold(
    spark: SparkSession,
    data_dir: str,
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Find each run's best threshold on its training scores, for business cost and seven other metrics."""
    return find_best_thresholds(
        _sweep_training_thresholds(spark, data_dir), _RUN_KEYS, THRESHOLD_METRICS, costs
    )


def threshold_neighbourhood(
    spark: SparkSession,
    data_dir: str,
    steps: int = 2,
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Return the confusion counts within ``steps`` of each run's minimum-cost threshold, for sensitivity analysis."""
    sweep = with_steps_from_best(
        _sweep_training_thresholds(spark, data_dir), _RUN_KEYS, COST_METRIC, costs
    )
    near_best_df = sweep.filter(f"abs(steps_from_best) <= {steps}")
    confusion_counts = near_best_df.selectExpr(
        "run_id", _THRESHOLD_PCT, "steps_from_best", *CONFUSION_MATRIX_COLUMNS
    )
    return with_metrics(confusion_counts, [COST_METRIC], costs)


def tuned_threshold_holdout(
    spark: SparkSession,
    data_dir: str,
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Tune each run's threshold on its training scores and compare tuned and untuned costs on its holdout scores."""
    scores = _read_scores(spark, data_dir).filter(f"{IS_TRAINING} OR {IS_HOLDOUT}")
    sweep = with_steps_from_best(
        sweep_thresholds(scores, _RUN_SPLIT_KEYS),
        _RUN_KEYS,
        COST_METRIC,
        costs,
        tuned_on=IS_TRAINING,
    )
    tuned_df = aggregate(
        with_metrics(sweep.filter("steps_from_best = 0"), [COST_METRIC], costs),
        ["run_id", "threshold"],
        f"max(IF({IS_TRAINING}, {COST_METRIC}, NULL)) AS train_cost",
        *[
            f"sum(IF({IS_HOLDOUT}, {column}, 0)) AS {column}"
            for column in CONFUSION_MATRIX_COLUMNS
        ],
        f"max(IF({IS_HOLDOUT}, {COST_METRIC}, NULL)) AS test_cost",
    )
    untuned_df = with_metrics(
        compute_confusion_counts(filter_holdout_rows(scores), _RUN_KEYS),
        [COST_METRIC],
        costs,
    )
    return tuned_df.join(
        untuned_df.selectExpr("run_id", f"{COST_METRIC} AS untuned_test_cost"),
        "run_id",
        "left",
    )


def apply_model_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every stored score to a credit decision using the threshold logged for its run, if there is one."""
    scores = nan_to_null(
        _read_scores(spark, data_dir).select(
            "run_id", APPLICANT_ID, "data_split", "probability"
        )
    )
    runs = read_table(spark, data_dir, "experiment_runs")
    thresholds = runs.selectExpr(
        "run_id", f"{logged_metric(THRESHOLD_METRIC)} AS threshold"
    )
    return with_decisions(
        join_pruned_lookup(scores, thresholds, _RUN_KEYS), "probability", "threshold"
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _sweep_training_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_thresholds(
        filter_training_rows(_read_scores(spark, data_dir)), _RUN_KEYS
    )
