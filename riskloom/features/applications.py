"""Features derived from the application tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numeric import present, ratio
from riskloom.functions.sql_text import quoted
from riskloom.operators.cleaning import classify_columns, sentinel_to_null
from riskloom.operators.encoding import CategoryEncoding
from riskloom.operators.reshaping import (
    get_numeric_columns,
    union_by_name,
    get_string_columns,
    with_expressions,
)
from riskloom.parallel import run_concurrently
from riskloom.sources.schemas import APPLICANT_ID, LABEL, MISSING_DATE_SENTINEL
from riskloom.sources.tables import read_table, read_tables

APPLICATION_TABLES = ("application_train", "application_test")
EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")

DAYS_PER_YEAR = 365
AGE_IN_YEARS = f"abs(days_birth) / {DAYS_PER_YEAR}"

# (numerator, denominator) of each affordability ratio. The ratios are not multiplied by 100.
AFFORDABILITY_RATIOS = {
    "credit_income_percent": ("amt_credit", "amt_income_total"),
    "annuity_income_percent": ("amt_annuity", "amt_income_total"),
    "days_employed_percent": ("days_employed", "days_birth"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}


def union_applications(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the train and test applications. Test rows have a null label."""
    return union_by_name(tables[name] for name in APPLICATION_TABLES if name in tables)


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the train and test application tables."""
    return union_applications(read_tables(spark, data_dir, APPLICATION_TABLES))


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the applicant id and the label."""
    return get_numeric_columns(df, excluding=(APPLICANT_ID, LABEL))


def model_inputs(applications_df: DataFrame) -> DataFrame:
    """Return id, label and numeric features as doubles, replacing NaN and the ``days_employed`` sentinel with null."""
    return sentinel_to_null(
        _cast_features_to_double(applications_df).drop(
            *get_string_columns(applications_df)
        ),
        ["days_employed"],
        MISSING_DATE_SENTINEL,
    )


def read_training_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Read the training applications and return their :func:`model_inputs` and feature names."""
    train_df = model_inputs(read_table(spark, data_dir, "application_train"))
    return train_df, get_feature_names(train_df)


def clean_applications(applications_df: DataFrame) -> DataFrame:
    """Make age positive and replace the ``days_employed`` sentinel with null, flagging it in ``days_employed_anom``.

    The sentinel gets its own flag because those applicants, mostly pensioners, default at a different rate.
    """
    positive_age_df = with_expressions(
        _cast_features_to_double(applications_df), {"days_birth": "abs(days_birth)"}
    )
    return sentinel_to_null(
        positive_age_df, ["days_employed"], MISSING_DATE_SENTINEL, flag=True
    )


def with_affordability_ratios(applications_df: DataFrame) -> DataFrame:
    """Clean the applications and add the five affordability ratios. String columns are unchanged."""
    ratio_exprs = {
        name: ratio(*operands) for name, operands in AFFORDABILITY_RATIOS.items()
    }
    return with_expressions(clean_applications(applications_df), ratio_exprs)


def build_numeric_application_features(applications_df: DataFrame) -> DataFrame:
    """Build the application features whose schema does not depend on the data. Triggers no Spark action."""
    return with_affordability_ratios(applications_df).drop(
        *get_string_columns(applications_df)
    )


def build_encoded_application_features(applications_df: DataFrame) -> DataFrame:
    """Build all application features, encoding string columns and dropping empty and constant columns."""
    column_statuses, encoding = run_concurrently(
        applications_df.sparkSession,
        lambda: classify_columns(applications_df.drop(APPLICANT_ID, LABEL)),
        lambda: CategoryEncoding.fit(applications_df),
    )
    columns_to_drop = [
        name for name, status in column_statuses.items() if status != "kept"
    ]
    return encoding.apply(with_affordability_ratios(applications_df)).drop(
        *columns_to_drop
    )


def _cast_features_to_double(applications_df: DataFrame) -> DataFrame:
    return with_expressions(
        applications_df,
        {name: present(quoted(name)) for name in get_feature_names(applications_df)},
    )
