"""Moments and exact quantiles for arbitrarily large groups.

Spark's ``percentile`` collects all distinct values of a group in one task. Here, a first pass builds a fine-grained
histogram to find the few buckets that contain a target rank, and a second pass sorts only the values in those buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import present
from riskloom.functions.sql_text import literal
from riskloom.operators.ordering import (
    over_clause,
    with_running_totals,
    sum_preceding_sql,
)
from riskloom.operators.reshaping import aggregate
from riskloom.workspace import checkpoint_df

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# Each bucket is 0.4% wide. The logarithm of a double lies within +/-750, so there are at most 768,000 buckets.
_LOG_BUCKET_SQL = (
    "IF(value = 0, 0, bigint(signum(value) * (least(ln(abs(value)), 750) + 750) * 256))"
)

_COUNT_COLUMNS = ("size", "gaps", "entries")
_MIN_MAX_AGGREGATES = ("min(lowest) AS lowest", "max(highest) AS highest")
_MEAN_SQL = f"IF(min(lowest) = max(highest), min(lowest), {present('sum(total) / nullif(sum(size), 0)')})"


def describe_groups(
    values_df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``size``, ``gaps``, ``mean``, ``spread``, ``lowest``, ``highest`` and the named quantiles per group.

    ``values_df`` needs a ``value`` column (null if missing) and a ``frequency`` weight, and is scanned twice. Each
    group represents a table column, so there are few enough groups to broadcast their statistics.

    ``size`` and ``gaps`` are the weighted non-null and null counts, ``entries`` is the unweighted non-null count, and
    ``spread`` is the sum of squared deviations. Quantile p interpolates linearly at zero-based position p(size - 1).
    """
    bucketed_df = values_df.selectExpr("*", f"{_LOG_BUCKET_SQL} AS bucket")
    summary_df = _summarise_buckets(_buckets(bucketed_df, by), by, quantiles)
    return _compute_final_stats(
        bucketed_df,
        "frequency * (value - mean) * (value - mean)",
        summary_df,
        by,
        quantiles,
    )


def describe_pools(
    values_df: DataFrame,
    by: Sequence[str],
    subset_column: str,
    pools_sql: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute :func:`describe_groups` per group and ``pool``, where a pool is a union of subsets such as folds.

    ``pools_sql`` is an array expression listing the pools that each value of ``subset_column`` belongs to. Both passes
    pre-aggregate each subset, so only partial aggregates are exploded into the pools, not the raw values.
    Pools with no values are omitted.
    """
    bucketed_df = values_df.selectExpr("*", f"{_LOG_BUCKET_SQL} AS bucket")
    pool_keys = [*by, "pool"]
    histogram_df = checkpoint_df(_buckets(bucketed_df, [*by, subset_column]))
    sum_exprs = [f"sum({name}) AS {name}" for name in (*_COUNT_COLUMNS, "total")]
    exploded_df = histogram_df.selectExpr(
        "*", f"explode({pools_sql}) AS pool"
    ).repartition(*pool_keys)
    summary_df = _summarise_buckets(
        aggregate(
            exploded_df, [*pool_keys, "bucket"], *sum_exprs, *_MIN_MAX_AGGREGATES
        ),
        pool_keys,
        quantiles,
    )

    subset_means_df = aggregate(
        histogram_df, [*by, subset_column], f"{_MEAN_SQL} AS centre"
    )
    target_buckets_df = aggregate(
        summary_df, by, "flatten(collect_list(map_keys(starts))) AS wanted"
    )
    joined_df = (
        bucketed_df.filter("value IS NOT NULL")
        .join(F.broadcast(subset_means_df), [*by, subset_column])
        .join(F.broadcast(target_buckets_df), [*by])
    )
    masked_exprs = [
        f"IF(array_contains(wanted, bucket), {name}, NULL) AS {name}"
        for name in ("bucket", "value")
    ]
    partial_stats_df = aggregate(
        joined_df.selectExpr(
            *by,
            subset_column,
            "centre",
            "frequency",
            "value - centre AS deviation",
            *masked_exprs,
        ),
        [*by, subset_column, "centre", "bucket", "value"],
        "sum(frequency) AS frequency",
        "sum(frequency * deviation) AS deviations",
        "sum(frequency * deviation * deviation) AS squares",
    )
    squared_deviation_sql = (
        "squares + (centre - mean) * (2 * deviations + frequency * (centre - mean))"
    )
    return _compute_final_stats(
        partial_stats_df.selectExpr("*", f"explode({pools_sql}) AS pool"),
        squared_deviation_sql,
        summary_df,
        pool_keys,
        quantiles,
    )


def _compute_final_stats(
    bucketed_df: DataFrame,
    squared_deviation_sql: str,
    summary_df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Run the second pass, which computes ``spread`` and the exact quantiles.

    ``squared_deviation_sql`` is a row's contribution to the sum of squared deviations from its group's ``mean``.
    """
    summary_df = F.broadcast(summary_df)
    joined_df = bucketed_df.join(summary_df, list(by)).selectExpr(
        "*", "try_element_at(starts, bucket) AS start"
    )
    # Values outside the target buckets collapse into one row per group and only contribute to the spread.
    candidates_df = aggregate(
        joined_df.selectExpr("*", "IF(start IS NULL, NULL, value) AS candidate"),
        [*by, "start", "candidate"],
        "sum(frequency) AS frequency",
        f"sum({squared_deviation_sql}) AS spread",
    )
    ranked_df = with_running_totals(
        candidates_df, [*by, "start"], ["candidate"], ["frequency"]
    ).join(summary_df, list(by))

    def quantile_sql(probability: float) -> str:
        position = f"({literal(probability)} * (size - 1))"
        lower = (
            f"max(IF(start + frequency_before <= floor({position}), candidate, NULL))"
        )
        upper = (
            f"max(IF(start + frequency_before <= ceil({position}), candidate, NULL))"
        )
        return present(
            f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({position} % 1))"
        )

    return aggregate(
        ranked_df,
        summary_df.drop("starts").columns,
        f"{present('sum(spread)')} AS spread",
        *[
            f"{quantile_sql(probability)} AS {name}"
            for name, probability in quantiles.items()
        ],
    )


def _buckets(bucketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return aggregate(
        bucketed_df,
        [*by, "bucket"],
        "sum(IF(value IS NULL, 0, frequency)) AS size",
        "sum(IF(value IS NULL, frequency, 0)) AS gaps",
        "count(value) AS entries",
        "sum(frequency * value) AS total",
        "min(value) AS lowest",
        "max(value) AS highest",
    )


def _summarise_buckets(
    histogram_df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's counts, mean, min and max, and ``starts``, a map from target bucket to its first rank."""
    positions = [f"{literal(probability)} * last" for probability in quantiles.values()]
    is_target_bucket = " OR ".join(
        f"(start <= ceil({position}) AND floor({position}) < start + size)"
        for position in positions
    )
    summary_df = aggregate(
        histogram_df.selectExpr(
            "*",
            f"{sum_preceding_sql('size', by, ['bucket'])} AS start",
            f"sum(size) {over_clause(by)} - 1 AS last",
        ),
        by,
        *[f"sum({name}) AS {name}" for name in _COUNT_COLUMNS],
        f"{_MEAN_SQL} AS mean",
        *_MIN_MAX_AGGREGATES,
        f"map_from_entries(collect_list(IF(size > 0 AND ({is_target_bucket}), struct(bucket, start), NULL))) AS starts",
    )
    return checkpoint_df(summary_df)
