"""Feature engineering jobs over the loan tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import histories, matrix
from riskloom.features.applications import (
    build_encoded_application_features,
    build_numeric_application_features,
    read_applications,
)
from riskloom.operators import rollup
from riskloom.operators.encoding import learn_vocabulary
from riskloom.operators.reshaping import union_table_reports, select_columns
from riskloom.sources.schemas import APPLICANT_ID, PREVIOUS_LOAN_ID, BUREAU_CREDIT_ID
from riskloom.sources.tables import read_table, read_tables, write_output

_CATEGORICAL_HISTORY_TABLES = (
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
)


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature matrix: one row per application with its application and history features.

    Like the per-table jobs, this writes a column for every observed category but returns only the fixed-schema columns.
    """
    tables = read_tables(spark, data_dir)
    written_df = write_output(
        matrix.feature_matrix(tables, matrix.learn_categories(tables)),
        output_dir,
        "feature_matrix",
    )
    return select_columns(written_df, matrix.feature_matrix(tables).columns)


def application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean labelled and new applications, add five affordability ratios and write the encoded table."""
    applications = read_applications(spark, data_dir)
    write_output(
        build_encoded_application_features(applications),
        output_dir,
        "application_features",
    )
    return build_numeric_application_features(applications)


def credit_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bureau credit to the month range, record count and status shares of its monthly balance history."""
    bureau, bureau_balance = read_tables(
        spark, data_dir, ("bureau", "bureau_balance")
    ).values()
    balance_summary = histories.aggregate_bureau_balance(bureau_balance)
    return histories.join_bureau_balance_summary(
        bureau.select(BUREAU_CREDIT_ID, APPLICANT_ID), balance_summary
    )


def bureau_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all, active and closed bureau credits per applicant and write the features."""
    bureau, bureau_balance = read_tables(
        spark, data_dir, ("bureau", "bureau_balance")
    ).values()
    balance_summary = histories.aggregate_bureau_balance(
        bureau_balance, learn_vocabulary(bureau_balance)
    )
    features_df = histories.bureau_features(
        bureau, balance_summary, learn_vocabulary(bureau)
    )
    written_df = write_output(features_df, output_dir, "bureau_features")
    return select_columns(
        written_df, histories.bureau_features(bureau, balance_summary).columns
    )


def clean_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the missing-date sentinel in previous applications with null and add the requested-to-granted ratio."""
    cleaned_df = histories.clean_previous_applications(
        read_table(spark, data_dir, "previous_application")
    )
    return cleaned_df.select(
        PREVIOUS_LOAN_ID, APPLICANT_ID, *histories.LOAN_DATE_COLUMNS, "app_credit_perc"
    )


def previous_application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all, approved and refused previous applications per applicant and write the features."""
    previous_applications = read_table(spark, data_dir, "previous_application")
    return _write_rollup_with_categories(
        histories.previous_application_features, previous_applications, output_dir
    )


def pos_cash_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan balances per applicant and write the features."""
    pos_cash_balance = read_table(spark, data_dir, "pos_cash_balance")
    return _write_rollup_with_categories(
        histories.pos_cash_features, pos_cash_balance, output_dir
    )


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fraction paid, the shortfall and the days late or early to each payment."""
    return histories.with_payment_features(
        read_table(spark, data_dir, "installments_payments")
    )


def installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate instalment payments per applicant and write the features."""
    features_df = histories.installment_features(
        read_table(spark, data_dir, "installments_payments")
    )
    return write_output(features_df, output_dir, "installment_features")


def credit_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute five aggregates of every monthly credit card column per applicant and write the features."""
    credit_card_balance = read_table(spark, data_dir, "credit_card_balance")
    return _write_rollup_with_categories(
        histories.credit_card_features, credit_card_balance, output_dir
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each applicant's history rows in every category observed for that applicant."""
    tables = read_tables(spark, data_dir, _CATEGORICAL_HISTORY_TABLES)
    return union_table_reports(
        tables, lambda df: rollup.compute_category_shares(df, APPLICANT_ID)
    )


def _write_rollup_with_categories(
    build_features: Callable[..., DataFrame],
    history_df: DataFrame,
    output_dir: str | None,
) -> DataFrame:
    """Write a rollup with all observed categories and return its fixed-schema columns.

    The output table is named after the ``build_features`` function.
    """
    written_df = write_output(
        build_features(history_df, learn_vocabulary(history_df)),
        output_dir,
        build_features.__name__,
    )
    return select_columns(written_df, build_features(history_df).columns)
