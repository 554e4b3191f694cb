"""Missing value imputation and standardisation. Null, NaN and infinities are treated as missing.

MLlib's transformers are not used because its imputer has no exact midpoint median, and its scaler uses the sample
standard deviation and cannot skip missing values.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from riskloom.functions.numeric import INFINITY, finite
from riskloom.functions.sql_text import array_sql, literal, literal_at_sql, quoted
from riskloom.operators.ordering import first_per_key
from riskloom.operators.quantiles import describe_groups, describe_pools
from riskloom.operators.reshaping import (
    aggregate,
    unpivot_numeric_columns,
    with_expressions,
)

IMPUTATION_STRATEGIES = ("mean", "median", "most_frequent", "constant")

# Sentinel for when no fold is held out. Folds are numbered from 1.
NO_FOLD = 0

_STABLE_DIGITS = 11
_MEDIAN_QUANTILE = {"median": 0.5}

FillValues = Mapping[str, float | None]


@dataclass(frozen=True)
class FeatureScaling:
    """Fitted parameters for one feature: missing values are imputed with ``fill``, then z = (value - mean) / scale.

    All three are None for a feature with no training values, which is always transformed to 0.
    """

    name: str
    fill: float | None = None
    mean: float | None = None
    scale: float | None = None


Preprocessing = Sequence[FeatureScaling]


def fit_fill_values(
    df: DataFrame, features: Sequence[str], strategy: str, constant: float = 0.0
) -> FillValues:
    """Compute the imputation value for each feature, or None for a feature with no values.

    The median is exact and uses the midpoint for an even count. Ties for the mode resolve to the smallest value.
    """
    values_df = unpivot_numeric_columns(df, features, clean=finite)
    match strategy:
        case "constant":
            return dict.fromkeys(features, constant)
        case "median":
            return {
                feature.name: feature.fill
                for feature in fit_preprocessing(df, features)
            }
        case "mean":
            fill_values_df = aggregate(values_df, ["position"], "avg(value)")
        case "most_frequent":
            counts_df = aggregate(
                values_df, ["position", "value"], "count(value) AS frequency"
            )
            fill_values_df = first_per_key(
                counts_df, ["position"], ["frequency DESC", "value"]
            ).drop("frequency")
        case _:
            raise ValueError(
                f"Unknown strategy {strategy!r}; choose from {', '.join(IMPUTATION_STRATEGIES)}."
            )
    return dict.fromkeys(features) | {
        features[position]: fill for position, fill in fill_values_df.collect()
    }


def fill_gaps(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute the missing values of each feature with its fill value."""
    expressions = {
        name: f"coalesce({finite(quoted(name))}, {literal(fill)})"
        for name, fill in fill_values.items()
    }
    return with_expressions(df, expressions)


def standardise(
    df: DataFrame, features: Sequence[str], learn_from: DataFrame
) -> DataFrame:
    """Centre and scale each feature using the mean and population standard deviation of ``learn_from``.

    Constant features use a scale of 1. Missing values are returned as null.
    """
    has_variance = "min(value) < max(value)"
    stats_df = aggregate(
        unpivot_numeric_columns(learn_from, features, clean=finite),
        ["position"],
        f"IF({has_variance}, avg(value), min(value))",
        f"IF({has_variance}, stddev_pop(value), 1D)",
    )
    expressions = dict.fromkeys(features, "double(NULL)")
    for position, mean, scale in stats_df.collect():
        name = features[position]
        expressions[name] = (
            f"try_divide({finite(quoted(name))} - {literal(mean)}, {literal(scale)})"
        )
    return with_expressions(df, expressions)


def fit_preprocessing(df: DataFrame, features: Sequence[str]) -> Preprocessing:
    """Compute each feature's median, and its mean and population standard deviation after median imputation."""
    values_df = unpivot_numeric_columns(df, features, ["1L AS frequency"], clean=finite)
    return _build_feature_scalings(
        features, describe_groups(values_df, ["position"], _MEDIAN_QUANTILE).collect()
    )


def fit_fold_preprocessing(
    df: DataFrame, features: Sequence[str], held_out_folds: Sequence[int]
) -> dict[int, Preprocessing]:
    """Compute :func:`fit_preprocessing` on the rows outside each held-out ``fold``, in two passes in total."""
    values_df = unpivot_numeric_columns(
        df, features, ["fold", "1L AS frequency"], clean=finite
    )
    pools_sql = f"array_remove({array_sql(map(str, held_out_folds))}, fold)"
    stats_rows = describe_pools(
        values_df, ["position"], "fold", pools_sql, _MEDIAN_QUANTILE
    ).collect()
    return {
        fold: _build_feature_scalings(
            features, [row for row in stats_rows if row.pool == fold]
        )
        for fold in held_out_folds
    }


def _build_feature_scalings(
    features: Sequence[str], stats_rows: Sequence[Row]
) -> Preprocessing:
    stats_by_position = {row.position: row for row in stats_rows}
    return tuple(
        _build_feature_scaling(name, stats_by_position.get(position))
        for position, name in enumerate(features)
    )


def _build_feature_scaling(name: str, stats: Row | None) -> FeatureScaling:
    """Derive a feature's scaling by pooling the moments of its observed values and its median-imputed values."""
    if stats is None or not stats.size:
        return FeatureScaling(name)
    row_count = stats.size + stats.gaps
    delta = stats.median - stats.mean
    sum_of_squares = stats.spread + stats.size * stats.gaps / row_count * delta * delta
    mean = stats.mean + delta * stats.gaps / row_count
    scale = math.sqrt(sum_of_squares / row_count)
    if not scale:
        return FeatureScaling(name, stats.median, mean, 1.0)
    return FeatureScaling(
        name,
        stats.median,
        _round_to_stable_digits(mean, scale),
        _round_to_stable_digits(scale, scale),
    )


def _round_to_stable_digits(value: float, scale: float) -> float:
    """Round off the trailing digits, which depend on floating-point summation order.

    Otherwise a value exactly on a tree's split threshold could fall on either side, making runs non-deterministic.
    """
    magnitude = min(abs(value), scale)
    return (
        round(value, _STABLE_DIGITS - math.ceil(math.log10(magnitude)))
        if 0 < magnitude < math.inf
        else value
    )


def scaled_columns_sql(preprocessing: Preprocessing) -> str:
    """Build a SQL array expression of the imputed and standardised feature columns."""

    def scaled_feature_sql(feature: FeatureScaling) -> str:
        params = map(literal, (feature.fill, feature.mean, feature.scale))
        return (
            "0D"
            if feature.scale is None
            else _scaled_value_sql(f"double({quoted(feature.name)})", *params)
        )

    return array_sql(map(scaled_feature_sql, preprocessing))


def scaled_vector_sql(values_sql: str, preprocessing: Preprocessing) -> str:
    """Like :func:`scaled_columns_sql`, but for an array of raw values. Every feature must have had training values."""
    params = zip(
        *((feature.fill, feature.mean, feature.scale) for feature in preprocessing)
    )
    return f"transform({values_sql}, (value, at) -> {_scaled_value_sql('value', *(literal_at_sql(values, 'at') for values in params))})"


def _scaled_value_sql(value: str, fill: str, mean: str, scale: str) -> str:
    """Build the SQL to impute and scale one value. A single comparison detects null, NaN and both infinities."""
    return f"(IF(abs({value}) < {INFINITY}, {value}, {fill}) - {mean}) / {scale}"
