"""Exploratory analysis jobs: default rates, distributions and comparisons of new and historical applicants."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applications import (
    AFFORDABILITY_RATIOS,
    AGE_IN_YEARS,
    APPLICATION_TABLES,
    DAYS_PER_YEAR,
    EXTERNAL_SCORE_COLUMNS,
    read_applications,
    with_affordability_ratios,
)
from riskloom.functions.sql_text import literal, inline_structs_sql, struct_sql
from riskloom.operators import distributions
from riskloom.operators.comparison import compute_column_drift, compare_to_peers
from riskloom.operators.distributions import Histogram
from riskloom.operators.profiling import profile_columns
from riskloom.operators.reshaping import get_numeric_columns, union_by_name
from riskloom.parallel import map_concurrently
from riskloom.plans.correlations import external_score_correlations, target_correlation
from riskloom.sources.schemas import APPLICANT_ID, LABEL, MISSING_DATE_SENTINEL
from riskloom.sources.tables import read_table, read_tables, write_table
from riskloom.workspace import resolve_output_folder

AGE_BAND_EDGES = range(20, 71, 5)

HISTOGRAMS = (
    Histogram("age_10", "abs(days_birth)", bins=10, unit=DAYS_PER_YEAR),
    Histogram("age_25", "abs(days_birth)", bins=25, unit=DAYS_PER_YEAR),
    Histogram("employed_raw", "days_employed"),
    Histogram("employed_clean", f"nullif(days_employed, {MISSING_DATE_SENTINEL})"),
)

PEER_GROUP_KEYS = {
    "income_type": "name_income_type",
    "age_band": f"ceil(abs(days_birth) / {5 * DAYS_PER_YEAR})",
}
PEER_FEATURES = (
    "ext_source_2",
    "ext_source_3",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repaid and defaulted applications to show the class imbalance."""
    return distributions.class_balance(
        read_table(spark, data_dir, "application_train"), LABEL
    )


def anomaly_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default rates of applications with and without the missing-date sentinel in ``days_employed``."""
    return distributions.summarise_groups(
        read_applications(spark, data_dir),
        "anomalous",
        f"days_employed <=> {MISSING_DATE_SENTINEL}",
        [False, True],
        labelled_count=f"count({LABEL})",
        default_pct=f"100 * avg({LABEL})",
    ).fillna(0, ["labelled_count"])


def application_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of age, and of employment length with and without the missing-date sentinel."""
    return distributions.histograms(read_applications(spark, data_dir), HISTOGRAMS)


def age_band_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and mean age for each five-year age band from 20 to 70."""
    return distributions.summarise_bins(
        read_applications(spark, data_dir),
        AGE_IN_YEARS,
        AGE_BAND_EDGES,
        mean_age=f"avg({AGE_IN_YEARS})",
        mean_days_birth="avg(abs(days_birth))",
        default_rate=f"avg({LABEL})",
    ).withColumnsRenamed({"band_from": "age_from", "band_to": "age_to"})


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KDE curves of age, the external scores and the affordability ratios for repaid and defaulted loans."""
    feature_exprs = {"age_years": AGE_IN_YEARS} | {
        name: name for name in (*EXTERNAL_SCORE_COLUMNS, *AFFORDABILITY_RATIOS)
    }
    applications = with_affordability_ratios(
        read_table(spark, data_dir, "application_train")
    )
    return distributions.compute_kde_curves(applications, feature_exprs, LABEL)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the training applications and the new applications."""
    train_df, test_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    report = compute_column_drift(
        train_df, test_df, [name for name in test_df.columns if name != APPLICANT_ID]
    )
    return report.toDF(
        "column_name", "kind", "train_missing_share", "test_missing_share", "distance"
    )


def peer_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each new applicant with historical applicants of the same income type and age band, for advisers' use."""
    train_df, test_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    return compare_to_peers(
        train_df, test_df, APPLICANT_ID, LABEL, PEER_GROUP_KEYS, PEER_FEATURES
    )


def application_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis of the applications and write each section as a table.

    The result, written as ``report``, has one row per statistic: ``section``, ``subject``, ``measure`` and ``value``.
    """
    output_folder = resolve_output_folder(spark, output_dir, "exploration_report")

    def write_section(
        name: str,
        job: Callable[[SparkSession, str], DataFrame],
        key_cols: Sequence[str],
    ) -> DataFrame:
        section_df = write_table(job(spark, data_dir), output_folder, name)
        return section_df.selectExpr(
            f"{literal(name)} AS section",
            f"concat_ws(' / ', {', '.join(f'string({column})' for column in key_cols)}) AS subject",
            inline_structs_sql(
                struct_sql(measure=literal(measure), value=f"double({measure})")
                for measure in get_numeric_columns(section_df, excluding=key_cols)
            ),
        )

    report = union_by_name(
        map_concurrently(
            spark, lambda section: write_section(*section), _REPORT_SECTIONS
        )
    )
    return write_table(report, output_folder, "report")


def _profile_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns({"applications": read_applications(spark, data_dir)})


# Each entry is (section name, job, key columns that identify a row).
_REPORT_SECTIONS = (
    ("profile", _profile_applications, ["column_name"]),
    ("class_balance", class_balance, [LABEL]),
    ("employment_anomaly", anomaly_target_rate, ["anomalous"]),
    ("histograms", application_histograms, ["histogram", "bin_index"]),
    ("age_bands", age_band_default_rate, ["age_from", "age_to"]),
    ("densities", density_by_class, ["feature", LABEL, "point_index"]),
    ("target_correlations", target_correlation, ["feature"]),
    (
        "outside_score_correlations",
        external_score_correlations,
        ["feature_1", "feature_2"],
    ),
)
