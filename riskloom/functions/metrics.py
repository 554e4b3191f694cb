"""Classification metrics as SQL expressions over the confusion matrix columns ``tn``, ``fp``, ``fn`` and ``tp``."""

from dataclasses import dataclass

from riskloom.functions.numeric import divide_or_zero
from riskloom.functions.sql_text import literal

CONFUSION_MATRIX_COLUMNS = ("tn", "fp", "fn", "tp")

COST_METRIC = "custom_cost"
SCORECARD_METRICS = (
    "accuracy",
    "roc_auc",
    "precision",
    "recall",
    "aucpr",
    "fbeta",
    COST_METRIC,
)
THRESHOLD_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "specificity",
    "f1",
    "roc_auc",
    "fbeta",
    COST_METRIC,
)


@dataclass(frozen=True)
class MisclassificationCosts:
    """Error weights. By default a false negative (missed default) costs 10x a false positive (good customer denied)."""

    fp_weight: float = 1
    fn_weight: float = 10
    beta: float = 2


def metric(name: str, stakes: MisclassificationCosts = MisclassificationCosts()) -> str:
    """Return the SQL expression for a metric of hard 0/1 predictions.

    Rates are 0 when their denominator is 0. ROC AUC and PR AUC are computed from a single operating point and are
    null when a class is absent. Every threshold metric is a single division of exact counts, so equal fractions
    give equal doubles and ties between thresholds are exact.
    """
    total_count = "(tn + fp + fn + tp)"
    precision = divide_or_zero("tp", "tp + fp")
    recall = divide_or_zero("tp", "tp + fn")
    prevalence = divide_or_zero("tp + fn", total_count)
    beta_squared = literal(float(stakes.beta) ** 2)
    weighted_tp = f"(1 + {beta_squared}) * tp"
    roc_auc_numerator = (
        "CAST(tp AS DECIMAL(18)) * (tn + fp) + CAST(tn AS DECIMAL(18)) * (tp + fn)"
    )
    pr_auc = f"""IF(
        tp + fp = 0,
        (1 + {prevalence}) / 2,
        ({recall} * (1 + {precision}) + (1 - {recall}) * ({precision} + {prevalence})) / 2)"""
    formulas = {
        "accuracy": divide_or_zero("tp + tn", total_count),
        "precision": precision,
        "recall": recall,
        "specificity": divide_or_zero("tn", "tn + fp"),
        "f1": divide_or_zero("2 * tp", "2 * tp + fp + fn"),
        "fbeta": divide_or_zero(
            weighted_tp, f"{weighted_tp} + {beta_squared} * fn + fp"
        ),
        "roc_auc": f"try_divide(double({roc_auc_numerator}), 2D * (tp + fn) * (tn + fp))",
        "aucpr": f"IF(tp + fn > 0 AND tn + fp > 0, {pr_auc}, NULL)",
        COST_METRIC: divide_or_zero(
            f"{literal(stakes.fp_weight)} * fp + {literal(stakes.fn_weight)} * fn",
            total_count,
        ),
    }
    if name not in formulas:
        raise ValueError(f"Unknown metric {name!r}; choose from {', '.join(formulas)}.")
    return formulas[name]


def loss_sign(name: str) -> int:
    """Return the sign that turns a metric into a loss: 1 for cost, -1 for metrics where higher is better."""
    return 1 if name == COST_METRIC else -1
