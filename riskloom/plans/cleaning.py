"""Data cleaning jobs: drop uninformative columns, encode categoricals and cast strings to numbers."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applications import get_feature_names, read_applications
from riskloom.features.matrix import feature_matrix
from riskloom.modelling.selection import sparsity_report
from riskloom.operators import cleaning
from riskloom.operators.distributions import compute_box_plot_stats
from riskloom.operators.encoding import CategoryEncoding, build_indicator_name_report
from riskloom.operators.profiling import profile_infinite_values, missing_profile
from riskloom.operators.reshaping import (
    category_counts,
    union_table_reports,
    select_columns,
)
from riskloom.parallel import map_concurrently
from riskloom.sources.files import is_same_folder
from riskloom.sources.schemas import (
    APPLICANT_ID,
    ID_COLUMNS,
    LABEL,
    LOAN_TABLE_SCHEMAS,
    TABLES_WITH_STRING_COLUMNS,
)
from riskloom.sources.tables import (
    read_table,
    read_tables,
    create_small_df,
    write_output,
    write_table,
)
from riskloom.workspace import checkpoint_df, resolve_output_folder


def drop_degenerate_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each loan table without its empty and constant columns, and report the outcome for each column."""
    output_folder = resolve_output_folder(spark, output_dir, "informative_columns")
    if is_same_folder(spark, output_folder, data_dir):
        raise ValueError(
            "The narrowed tables keep their names, so they need a folder other than the input's."
        )

    def prune_and_write(table_name: str) -> list[tuple[str, str, str]]:
        pruned_df, outcomes = cleaning.drop_degenerate_columns(
            read_table(spark, data_dir, table_name)
        )
        if pruned_df.columns:
            write_table(pruned_df, output_folder, table_name)
        return [(table_name, column, outcome) for column, outcome in outcomes.items()]

    report_rows = [
        row
        for table_report in map_concurrently(spark, prune_and_write, LOAN_TABLE_SCHEMAS)
        for row in table_report
    ]
    return create_small_df(
        spark, report_rows, "table_name string, column_name string, outcome string"
    )


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_missing_pct: float = cleaning.MAX_MISSING_PCT,
) -> DataFrame:
    """Write the feature matrix with only the features below ``max_missing_pct``, and report on every feature."""
    features_df = checkpoint_df(feature_matrix(read_tables(spark, data_dir)))
    report = sparsity_report(features_df, max_missing_pct)
    report_rows = report.collect()
    pruned_df = select_columns(
        features_df,
        [APPLICANT_ID, LABEL, *(row.feature for row in report_rows if row.kept)],
    )
    write_output(pruned_df, output_dir, "well_filled_features")
    return create_small_df(spark, report_rows, report.schema.toDDL())


def missing_rate_box(
    spark: SparkSession,
    data_dir: str,
    max_missing_pct: float = cleaning.MAX_MISSING_PCT,
) -> DataFrame:
    """Compute box plot statistics of the features' missing percentages, before and after dropping sparse features."""
    features_df = feature_matrix(read_tables(spark, data_dir))
    stages_expr = f"IF({cleaning.is_below_missing_limit(max_missing_pct)}, array('all', 'filtered'), array('all'))"
    missing_counts = missing_profile(
        features_df, get_feature_names(features_df)
    ).selectExpr("*", f"explode({stages_expr}) AS stage")
    # Compute on counts so that the outlier fences are exact, then convert to percentages.
    box_stats = compute_box_plot_stats(
        missing_counts, ["stage", "row_count"], "missing_count"
    ).withColumnRenamed("median_value", "median_pct")
    stat_cols = ("q1", "median_pct", "q3", "whisker_low", "whisker_high")
    pct_exprs = [f"try_divide(100 * {name}, row_count) AS {name}" for name in stat_cols]
    stage_stats = create_small_df(
        spark, [("all",), ("filtered",)], "stage string"
    ).join(box_stats, "stage", "left")
    stage_stats = stage_stats.fillna(0, ["value_count", "outlier_count"])
    return stage_stats.selectExpr(
        "stage", "value_count AS feature_count", *pct_exprs, "outlier_count"
    )


def infinity_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature matrix with division-by-zero infinities set to null, and report the resulting missing values."""
    features_df = checkpoint_df(feature_matrix(read_tables(spark, data_dir)))
    write_output(cleaning.infinity_to_null(features_df), output_dir, "finite_features")
    return profile_infinite_values(
        features_df, get_feature_names(features_df)
    ).withColumnRenamed("column_name", "feature")


def encode_categoricals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the applications with every string column encoded, and report how each value was encoded."""
    output_folder = resolve_output_folder(spark, output_dir, "encoded_applications")
    applications = read_applications(spark, data_dir)
    encoding = CategoryEncoding.fit(applications)
    write_table(encoding.apply(applications), output_folder, "encoded_applications")
    write_table(encoding.name_table(spark).coalesce(1), output_folder, "encoded_names")
    return encoding.describe_cells(applications, APPLICANT_ID)


def sanitize_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a sanitized column name for every category in the loan tables and flag name collisions."""
    categories = union_table_reports(
        read_tables(spark, data_dir, TABLES_WITH_STRING_COLUMNS), category_counts
    )
    return build_indicator_name_report(
        categories.filter("category IS NOT NULL"), ["table_name"]
    )


def coerce_numeric(
    spark: SparkSession, data_dir: str, table: str = "bureau_balance"
) -> DataFrame:
    """Cast all non-ID columns of a table to double. Non-numeric strings become null."""
    return cleaning.coerce_numeric(
        read_table(spark, data_dir, table), excluding=ID_COLUMNS
    )
