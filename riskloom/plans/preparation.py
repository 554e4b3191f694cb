"""Jobs that prepare the labelled applications for training: imputation, scaling, splitting and class rebalancing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applications import (
    get_feature_names,
    model_inputs,
    read_applications,
    read_training_inputs,
)
from riskloom.functions.sql_text import literal, quoted
from riskloom.modelling.cross_validation import IMPORTANCE_FOLDS
from riskloom.modelling.fitting import build_scaled_vectors
from riskloom.operators import resampling
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.preprocessing import (
    IMPUTATION_STRATEGIES,
    fill_gaps,
    fit_fill_values,
    fit_preprocessing,
    standardise,
)
from riskloom.operators.reshaping import select_columns, union_by_name
from riskloom.operators.splitting import (
    TEST_FRACTION,
    filter_training_rows,
    with_folds,
    with_holdout_split,
)
from riskloom.parallel import map_concurrently
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.sources.tables import read_table, write_output, write_table
from riskloom.workspace import resolve_output_folder


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the numeric features with each strategy: mean, median, mode and zero."""
    df, features = read_training_inputs(spark, data_dir)

    def impute(strategy: str) -> DataFrame:
        imputed_df = fill_gaps(df, fit_fill_values(df, features, strategy)).drop(LABEL)
        return imputed_df.selectExpr(f"{literal(strategy)} AS strategy", "*")

    return union_by_name(map_concurrently(spark, impute, IMPUTATION_STRATEGIES))


def impute_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: str = "mean",
    test_share: float = TEST_FRACTION,
    learn_from_training_only: bool = False,
) -> DataFrame:
    """Impute the labelled applications, split them randomly and write the training and test sets.

    By default the fill values are fitted on all rows. ``learn_from_training_only`` excludes the test rows from the fit.
    """
    folder = resolve_output_folder(spark, output_dir, "split")
    df, features = read_training_inputs(spark, data_dir)
    df = select_columns(
        with_holdout_split(df, APPLICANT_ID, test_share),
        [APPLICANT_ID, LABEL, "data_split", *features],
    )
    imputed_df = fill_gaps(
        df,
        fit_fill_values(
            filter_training_rows(df) if learn_from_training_only else df,
            features,
            strategy,
        ),
    )

    def write_split(split: str) -> DataFrame:
        return write_table(
            imputed_df.filter(f"data_split = '{split}'"), folder, f"{split}_set"
        )

    return union_by_name(map_concurrently(spark, write_split, ("train", "test")))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all applications using the means and standard deviations of the labelled ones."""
    df = model_inputs(read_applications(spark, data_dir)).selectExpr(
        "*", f"{LABEL} IS NOT NULL AS labelled"
    )
    features = get_feature_names(df)
    scaled_df = standardise(df, features, learn_from=df.filter("labelled"))
    return select_columns(scaled_df, [APPLICANT_ID, "labelled", *features])


def kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = IMPORTANCE_FOLDS
) -> DataFrame:
    """Randomly assign the labelled applications to folds of equal size."""
    return with_folds(_read_labels(spark, data_dir), APPLICANT_ID, folds)


def stratified_kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = IMPORTANCE_FOLDS
) -> DataFrame:
    """Randomly assign the labelled applications to folds, stratified by label."""
    return with_folds(
        _read_labels(spark, data_dir), APPLICANT_ID, folds, stratify_by=LABEL
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced class weights, so that repaid and defaulted loans have the same total weight."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.selectExpr(
        "*",
        f"{resampling.balanced_class_weight_expr(resampling.class_counts(labels_df, LABEL), LABEL)} AS weight",
    )


def undersample_majority(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategies: Sequence[str] = ("auto", "0.5"),
) -> DataFrame:
    """Write a training set per strategy with the majority class undersampled, and flag the rows that each retains."""
    folder = resolve_output_folder(spark, output_dir, "undersampled")
    df = read_table(spark, data_dir, "application_train")

    def resample(strategy: str) -> DataFrame:
        keep_condition = resampling.undersampling_condition(
            df, APPLICANT_ID, LABEL, strategy
        )
        write_table(df.filter(keep_condition), folder, f"undersampled_{strategy}")
        return df.selectExpr(
            f"{literal(strategy)} AS strategy",
            APPLICANT_ID,
            LABEL,
            f"{keep_condition} AS kept",
        )

    return union_by_name(map_concurrently(spark, resample, strategies))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each minority-class application within that class."""
    return _find_minority_neighbours(spark, data_dir, recall=None)


def approx_minority_neighbours(
    spark: SparkSession, data_dir: str, recall: float = resampling.NEIGHBOUR_RECALL
) -> DataFrame:
    """Find five approximate nearest neighbours of each minority-class application at the target ``recall``."""
    return _find_minority_neighbours(spark, data_dir, recall)


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Write a scaled training set balanced with SMOTE, and return the synthetic rows."""
    df, features = read_training_inputs(spark, data_dir)
    vectors_df = build_scaled_vectors(df, fit_preprocessing(df, features))
    synthetic_df = resampling.generate_smote_samples(
        vectors_df, LABEL, len(features), strategy
    )
    balanced_df = union_by_name([vectors_df, synthetic_df]).selectExpr(
        f"id AS {APPLICANT_ID}",
        *synthetic_df.drop("vector").columns,
        *[f"vector[{index}] AS {quoted(name)}" for index, name in enumerate(features)],
    )
    output_df = write_output(balanced_df, output_dir, "oversampled")
    return output_df.filter("synthetic_id IS NOT NULL").drop(APPLICANT_ID)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train").select(APPLICANT_ID, LABEL)


def _find_minority_neighbours(
    spark: SparkSession, data_dir: str, recall: float | None
) -> DataFrame:
    df, features = read_training_inputs(spark, data_dir)
    minority_label = next(iter(resampling.class_counts(df, LABEL)), 1)
    vectors_df = build_scaled_vectors(
        df.filter(f"{LABEL} = {minority_label}"), fit_preprocessing(df, features)
    )
    return nearest_neighbours(
        vectors_df, len(features), resampling.NEIGHBOURS, recall
    ).withColumnRenamed("id", APPLICANT_ID)
