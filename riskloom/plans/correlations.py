"""Jobs that compute feature-target and pairwise feature correlations."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applications import (
    EXTERNAL_SCORE_COLUMNS,
    clean_applications,
    get_feature_names,
    read_applications,
)
from riskloom.features.matrix import feature_matrix
from riskloom.functions.sql_text import literal
from riskloom.modelling import selection
from riskloom.operators import correlation
from riskloom.operators.ordering import top_n_per_group
from riskloom.sources.schemas import LABEL
from riskloom.sources.tables import read_tables
from riskloom.workspace import materialize_parquet

# Correlations equal to this many decimals are sorted by name, so floating-point error does not affect the order.
_ORDER_DECIMALS = 9


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every numeric and encoded application column with the default label."""
    applications = clean_applications(read_applications(spark, data_dir))
    numeric_correlations = correlation.correlations_with(
        applications, [LABEL], get_feature_names(applications)
    ).drop("anchor")
    return numeric_correlations.unionByName(
        correlation.category_correlations(applications, LABEL)
    )


def top_correlations(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """List the application features with the highest and lowest correlations with the default label."""
    non_null_df = target_correlation(spark, data_dir).filter("correlation IS NOT NULL")
    exploded_df = non_null_df.selectExpr(
        "*", "explode(map('highest', -1, 'lowest', 1)) AS (side, direction)"
    )
    order_by = [f"direction * round(correlation, {_ORDER_DECIMALS})", "feature"]
    ranked_df = top_n_per_group(exploded_df, ["side"], order_by, count, "list_position")
    return ranked_df.select("side", "list_position", "feature", "correlation")


def external_score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all pairwise correlations among the default label, age and the three external scores."""
    columns = [LABEL, *EXTERNAL_SCORE_COLUMNS, "days_birth"]
    correlations_df = correlation.correlations_with(
        clean_applications(read_applications(spark, data_dir)), columns, columns
    )
    return correlations_df.withColumnsRenamed(
        {"anchor": "feature_1", "feature": "feature_2"}
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all pairs of feature matrix columns, including the label."""
    features_df = feature_matrix(read_tables(spark, data_dir))
    return correlation.correlation_matrix(
        features_df, [LABEL, *get_feature_names(features_df)]
    )


def strong_correlates(
    spark: SparkSession, data_dir: str, threshold: float = 0.2
) -> DataFrame:
    """List the feature matrix columns correlated with each external score, to suggest how the score is derived."""
    features_df = feature_matrix(read_tables(spark, data_dir))
    correlations_df = correlation.correlations_with(
        features_df, EXTERNAL_SCORE_COLUMNS, [LABEL, *get_feature_names(features_df)]
    )
    strong_correlations = correlations_df.selectExpr(
        "*", "abs(correlation) AS abs_correlation"
    ).filter(f"feature != anchor AND abs_correlation > {literal(threshold)}")
    order_by = [f"round(abs_correlation, {_ORDER_DECIMALS}) DESC", "feature"]
    ranked_df = top_n_per_group(
        strong_correlations,
        ["anchor"],
        order_by,
        len(features_df.columns),
        "list_position",
    )
    return ranked_df.select(
        "anchor", "feature", "list_position", "pair_count", "abs_correlation"
    )


def correlated_pairs(
    spark: SparkSession, data_dir: str, threshold: float = selection.MAX_CORRELATION
) -> DataFrame:
    """List the highly correlated pairs among the features that pass the sparsity filter."""
    features_df = materialize_parquet(feature_matrix(read_tables(spark, data_dir)))
    dense_features = [
        row.feature
        for row in selection.sparsity_report(features_df).collect()
        if row.kept
    ]
    return selection.correlated_pairs(features_df, dense_features, threshold)
