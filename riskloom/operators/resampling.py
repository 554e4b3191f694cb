"""Class imbalance handling: class weights, random undersampling and SMOTE oversampling."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.functions.randomness import random_int_below, random_uniform
from riskloom.functions.sql_text import literal
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.ordering import with_row_number
from riskloom.operators.reshaping import aggregate
from riskloom.operators.splitting import assign_random_splits
from riskloom.sources.tables import collect_at_most, create_small_df
from riskloom.workspace import checkpoint_df

SAMPLING_SEED = 42
NEIGHBOURS = 5

# Target recall for the approximate nearest neighbour search. It leaves a wide margin over the promised 90%.
NEIGHBOUR_RECALL = 0.97

# "auto" for balanced classes, a target minority-to-majority ratio, or a target row count per class.
Strategy = str | float | Mapping[int, int]


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows of each observed class, minority first. On a tie, class 1 is treated as the minority."""
    counts = collect_at_most(
        aggregate(df.filter(f"{label} IS NOT NULL"), [label], "count(*)"), 2, "classes"
    )
    return dict(sorted(counts, key=lambda row: (row[1], -row[0])))


def balanced_class_weight_expr(counts: Mapping[int, int], label: str) -> str:
    """Build a row weight expression that gives every class the same total weight and sums to the row count."""
    weight_per_class = sum(counts.values()) / max(len(counts), 1)
    cases = [
        f"WHEN {literal(value)} THEN {literal(weight_per_class / count)}"
        for value, count in counts.items()
    ]
    return f"CASE {label} {' '.join(cases)} END" if cases else "double(NULL)"


def get_sampling_ratio(strategy: str | float) -> Fraction:
    """Return the target minority-to-majority ratio for a sampling strategy."""
    ratio = Fraction(1) if strategy == "auto" else Fraction(str(strategy))
    if not 0 < ratio <= 1:
        raise ValueError(f"A sampling ratio must lie in (0, 1], not {strategy}.")
    return ratio


def undersampling_condition(
    df: DataFrame,
    key: str,
    label: str,
    strategy: Strategy = "auto",
    seed: int = SAMPLING_SEED,
) -> str:
    """Build a filter that keeps the minority class and exactly as many random majority rows as ``strategy`` sets."""

    def get_split_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        if isinstance(strategy, Mapping):
            limits = strategy
        else:
            limits = dict.fromkeys(
                counts,
                int(min(counts.values(), default=0) / get_sampling_ratio(strategy)),
            )
        excess_counts = {
            value: counts.get(value, 0) - limit for value, limit in limits.items()
        }
        return {
            value: [limits[value], excess]
            for value, excess in excess_counts.items()
            if excess > 0
        }

    return f"({assign_random_splits(df, key, get_split_sizes, seed, 'undersample', label).part} = 1)"


def generate_smote_samples(
    points_df: DataFrame,
    label: str,
    num_features: int,
    strategy: Strategy = "auto",
    seed: int = SAMPLING_SEED,
) -> DataFrame:
    """Generate synthetic minority class rows with SMOTE (Chawla, Bowyer, Hall and Kegelmeyer, 2002).

    ``points_df`` needs a unique bigint ``id``, the label and a scaled ``vector``. Each new row has a ``synthetic_id``,
    and its ``vector`` is interpolated a fraction ``gap`` of the way from the minority row ``base_id`` to
    ``neighbour_id``, one of that row's nearest minority neighbours.
    """
    spark = points_df.sparkSession
    counts = class_counts(points_df, label)
    minority_class, minority_count = next(iter(counts.items()), (None, 0))
    if isinstance(strategy, Mapping):
        num_synthetic = strategy.get(minority_class, 0) - minority_count
    else:
        num_synthetic = (
            int(max(counts.values(), default=0) * get_sampling_ratio(strategy))
            - minority_count
        )
    if minority_count < 2 or num_synthetic <= 0:
        base_schema = f"synthetic_id bigint, {label} int, base_id bigint, neighbour_id bigint, gap double"
        return create_small_df(spark, [], f"{base_schema}, vector array<double>")

    minority_df = checkpoint_df(
        points_df.filter(f"{label} = {minority_class}").select("id", "vector")
    )
    neighbour_pairs_df = (
        nearest_neighbours(minority_df, num_features, NEIGHBOURS, NEIGHBOUR_RECALL)
        .join(with_row_number(minority_df, [], ["id"], "base_number"), "id")
        .join(
            minority_df.selectExpr("id AS neighbour_id", "vector AS neighbour"),
            "neighbour_id",
        )
    )
    random_draws_df = spark.range(1, num_synthetic + 1).selectExpr(
        "id AS synthetic_id",
        f"{random_int_below(minority_count, 'id', seed, 'base')} + 1 AS base_number",
        f"{random_int_below(min(NEIGHBOURS, minority_count - 1), 'id', seed, 'neighbour')} + 1 AS neighbour_rank",
        f"{random_uniform('id', seed, 'gap')} AS gap",
    )
    return random_draws_df.join(
        neighbour_pairs_df, ["base_number", "neighbour_rank"]
    ).selectExpr(
        "synthetic_id",
        f"int({minority_class}) AS {label}",
        "id AS base_id",
        "neighbour_id",
        "gap",
        "zip_with(vector, neighbour, (start, stop) -> start + gap * (stop - start)) AS vector",
    )
