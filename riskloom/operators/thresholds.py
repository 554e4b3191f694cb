"""Tune and apply the probability threshold at or above which an application is rejected."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.functions.metrics import (
    COST_METRIC,
    MisclassificationCosts,
    loss_sign,
    metric,
)
from riskloom.functions.sql_text import array_sql, literal, struct_sql
from riskloom.operators.evaluation import CLASS_COUNT_AGGREGATES, filter_valid_scores
from riskloom.operators.ordering import over_clause
from riskloom.operators.reshaping import aggregate


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate thresholds from ``start`` (inclusive) to ``stop`` (exclusive). Steps are zero-indexed."""

    start: float = 0.1
    stop: float = 1.0
    spacing: float = 0.01

    @property
    def size(self) -> int:
        return math.ceil(
            (Fraction(str(self.stop)) - Fraction(str(self.start)))
            / Fraction(str(self.spacing))
        )

    def threshold(self, step: str) -> str:
        """Return the SQL expression for the threshold at ``step``.

        Uses a single division of integers to avoid accumulated rounding error, so 0.29 equals the double 0.29 exactly.
        """
        start = Fraction(str(self.start))
        spacing = Fraction(str(self.spacing))
        denominator = math.lcm(start.denominator, spacing.denominator)
        return f"(({start * denominator} + ({step}) * {spacing * denominator}) / {denominator}D)"

    def last_step_reached(self, probability: str) -> str:
        """Return the SQL expression for the highest step whose threshold is at most ``probability``, or -1 if none.

        Division alone would assign the wrong step to probabilities that fall exactly on a threshold.
        """
        nearest_step = (
            f"rint(({probability} - {literal(self.start)}) / {literal(self.spacing)})"
        )
        nearest_step = f"least(greatest({nearest_step}, 0), {self.size - 1})"
        return (
            f"int({nearest_step}) - int({probability} < {self.threshold(nearest_step)})"
        )


def sweep_thresholds(
    scores: DataFrame, group_cols: Sequence[str], grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Return the ``threshold`` and confusion counts per group and grid ``step``, rejecting at or above the threshold.

    The scores are scanned once and binned by the highest step they reach; the rest runs on the small per-bin counts.
    """
    binned_scores = filter_valid_scores(scores).selectExpr(
        *group_cols, "target", f"{grid.last_step_reached('probability')} AS reached"
    )
    bin_counts = aggregate(
        binned_scores, [*group_cols, "reached"], *CLASS_COUNT_AGGREGATES
    )
    histograms = aggregate(
        bin_counts,
        group_cols,
        "collect_list(struct(reached, positives, negatives)) AS tallies",
    )

    def sum_counts_expr(count_field: str, comparison: str) -> str:
        bin_count_expr = f"IF(tally.reached {comparison} step, tally.{count_field}, 0)"
        return f"aggregate(tallies, 0L, (so_far, tally) -> so_far + {bin_count_expr})"

    return histograms.selectExpr(
        "*", f"explode(sequence(0, {grid.size - 1})) AS step"
    ).selectExpr(
        *group_cols,
        "step",
        f"{grid.threshold('step')} AS threshold",
        f"{sum_counts_expr('negatives', '<')} AS tn",
        f"{sum_counts_expr('negatives', '>=')} AS fp",
        f"{sum_counts_expr('positives', '<')} AS fn",
        f"{sum_counts_expr('positives', '>=')} AS tp",
    )


def find_best_thresholds(
    sweep: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    costs: MisclassificationCosts = MisclassificationCosts(),
) -> DataFrame:
    """Return the best ``threshold`` and its ``metric_value`` per group and ``metric``. Ties go to the lowest threshold."""
    best_threshold_structs = [
        struct_sql(
            metric=literal(metric_name),
            threshold=_value_at_best_step_expr("threshold", metric_name, costs),
            metric_value=_value_at_best_step_expr(
                metric(metric_name, costs), metric_name, costs
            ),
        )
        for metric_name in metrics
    ]
    return aggregate(
        sweep, group_cols, f"{array_sql(best_threshold_structs)} AS choices"
    ).selectExpr(*group_cols, "inline(choices)")


def with_steps_from_best(
    sweep: DataFrame,
    group_cols: Sequence[str],
    metric_name: str = COST_METRIC,
    costs: MisclassificationCosts = MisclassificationCosts(),
    tuned_on: str = "TRUE",
) -> DataFrame:
    """Add ``steps_from_best``, the offset from the group's best step among rows matching the ``tuned_on`` predicate."""
    return sweep.selectExpr(
        "*",
        f"step - {_value_at_best_step_expr('step', metric_name, costs, tuned_on)} {over_clause(group_cols)} AS steps_from_best",
    )


def _value_at_best_step_expr(
    value_expr: str,
    metric_name: str,
    costs: MisclassificationCosts,
    predicate: str = "TRUE",
) -> str:
    loss = f"{loss_sign(metric_name)} * {metric(metric_name, costs)}"
    return f"min_by({value_expr}, IF(({predicate}) AND {loss} IS NOT NULL, {struct_sql(loss=loss, step='step')}, NULL))"


def with_decisions(df: DataFrame, probability: str, threshold: str) -> DataFrame:
    """Add ``predicted_class`` and ``prediction``: 1 and Rejected at or above the threshold, otherwise 0 and Accepted.

    Both columns are null if the probability or the threshold is null.
    """
    return df.selectExpr(
        "*", f"int({probability} >= {threshold}) AS predicted_class"
    ).selectExpr(
        "*",
        "CASE predicted_class WHEN 1 THEN 'Rejected' WHEN 0 THEN 'Accepted' END AS prediction",
    )
