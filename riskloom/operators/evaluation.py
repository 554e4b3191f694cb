"""Evaluation metrics for binary classification scores.

A scores table has a 0/1 ``target`` and a ``probability`` of default; rows missing either are excluded. Every
operator takes grouping columns, so one pass covers all models, folds and splits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.metrics import MisclassificationCosts, metric
from riskloom.functions.sql_text import array_sql, literal
from riskloom.operators.ordering import with_running_totals, sum_preceding_sql
from riskloom.operators.reshaping import aggregate

# Decision rule for models without a tuned threshold.
DEFAULT_REJECTION_CONDITION = "probability > 0.5D"

# The error of an approximate AUC is at most 1 / _AUC_QUANTILES + 2 / _AUC_SKETCH_ACCURACY, which is 0.0015.
_AUC_QUANTILES = 1_000
_AUC_SKETCH_ACCURACY = 4_000

_AUC_SQL = "try_divide(sum(positives * (negatives_before + negatives / 2)), double(sum(positives)) * sum(negatives))"
CLASS_COUNT_AGGREGATES = (
    "count_if(target = 1) AS positives",
    "count_if(target = 0) AS negatives",
)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows with a 0/1 target and a probability that is neither null nor NaN."""
    return scores.filter(
        "target IN (0, 1) AND probability IS NOT NULL AND NOT isnan(probability)"
    )


def confusion_aggregates(rejection_condition: str) -> list[str]:
    """Return SQL aggregates for ``tn``, ``fp``, ``fn`` and ``tp``, predicting default where the condition holds."""
    return [
        f"count_if(target = 0 AND NOT ({rejection_condition})) AS tn",
        f"count_if(target = 0 AND ({rejection_condition})) AS fp",
        f"count_if(target = 1 AND NOT ({rejection_condition})) AS fn",
        f"count_if(target = 1 AND ({rejection_condition})) AS tp",
    ]


def compute_confusion_counts(
    scores: DataFrame,
    by: Sequence[str],
    rejection_condition: str = DEFAULT_REJECTION_CONDITION,
) -> DataFrame:
    """Compute the confusion matrix counts of each group; see :func:`confusion_aggregates`."""
    return aggregate(
        filter_valid_scores(scores), by, *confusion_aggregates(rejection_condition)
    )


def with_metrics(
    counts_df: DataFrame,
    metric_names: Sequence[str],
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Add the named metrics to a table of confusion counts."""
    return counts_df.selectExpr(
        "*", *[f"{metric(name, costs)} AS {name}" for name in metric_names]
    )


def roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group. The AUC is null if a class is absent.

    The AUC is the fraction of (defaulted, repaid) loan pairs in which the default scores higher, with ties counting
    half. A running total of negatives over the distinct probabilities counts those pairs without a cross join.
    """
    counts_df = aggregate(
        filter_valid_scores(scores), [*by, "probability"], *CLASS_COUNT_AGGREGATES
    )
    cumulative_df = with_running_totals(counts_df, by, ["probability"], ["negatives"])
    return aggregate(
        cumulative_df,
        by,
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        f"{_AUC_SQL} AS auc",
    )


def compute_fold_and_overall_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute :func:`roc_auc` for each ``fold`` and for all folds pooled. The pooled result has a null ``fold``."""
    fold_scores_df = scores.filter("fold IS NOT NULL")
    exploded_df = fold_scores_df.selectExpr(
        *by, "target", "probability", "explode(array(fold, NULL)) AS fold"
    )
    return roc_auc(exploded_df, [*by, "fold"])


def approx_roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and an ``auc_estimate`` within 0.0015, in one pass without shuffling scores.

    Each class is approximated by evenly spaced quantiles from a sketch. The error bound is rank-based, so it also
    holds for tied or tightly clustered probabilities.
    """
    quantile_levels = array_sql(
        literal((i + 0.5) / _AUC_QUANTILES) for i in range(_AUC_QUANTILES)
    )
    sketches_df = aggregate(
        filter_valid_scores(scores),
        [*by, "target"],
        "count(*) AS class_rows",
        f"approx_percentile(probability, {quantile_levels}, {_AUC_SKETCH_ACCURACY}) AS stand_ins",
    )
    counts_df = aggregate(
        sketches_df.selectExpr("*", "explode(stand_ins) AS probability"),
        [*by, "probability"],
        *CLASS_COUNT_AGGREGATES,
        "max(target * class_rows) AS all_positives",
        "max((1 - target) * class_rows) AS all_negatives",
    )
    cumulative_df = counts_df.selectExpr(
        "*",
        f"{sum_preceding_sql('negatives', by, ['probability'])} AS negatives_before",
    )
    return aggregate(
        cumulative_df,
        by,
        "max(all_positives) AS positives",
        "max(all_negatives) AS negatives",
        f"{_AUC_SQL} AS auc_estimate",
    )
