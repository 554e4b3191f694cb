"""Exploratory profiling jobs for the loan tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import ordering, profiling
from riskloom.operators.cleaning import nan_to_null
from riskloom.operators.reshaping import union_table_reports
from riskloom.sources.schemas import TABLES_WITH_STRING_COLUMNS
from riskloom.sources.tables import read_table, read_tables


def inspect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every column: type, missing values, distinct count, dispersion and quartiles."""
    return profiling.profile_columns(read_tables(spark, data_dir))


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric column with a rank error of at most 0.1%, without shuffling raw values."""
    return profiling.approx_quartiles(read_tables(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column, with a standard error below 1%."""
    return profiling.approx_distinct(read_tables(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values for each loan table column that has any."""
    return union_table_reports(
        read_tables(spark, data_dir), profiling.missing_profile
    ).filter("missing_count > 0")


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combinations of columns that are missing together, to show whether missing values share a cause."""
    return profiling.count_missing_patterns(read_tables(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each loan table."""
    return union_table_reports(read_tables(spark, data_dir), profiling.duplicate_counts)


def category_samples(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` distinct values of every string column."""
    return profiling.sample_categories(
        read_tables(spark, data_dir, TABLES_WITH_STRING_COLUMNS), count
    )


def head_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "installments_payments",
    count: int = 10_000,
) -> DataFrame:
    """Return a deterministic subset of a table's rows for debugging."""
    return ordering.head_rows(nan_to_null(read_table(spark, data_dir, table)), count)
