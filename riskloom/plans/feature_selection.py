"""Feature importance and feature selection jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applications import get_feature_names, read_training_inputs
from riskloom.features.matrix import feature_matrix, learn_categories
from riskloom.features.table import FINAL_TABLE, FeatureTable
from riskloom.modelling.classifiers import Boosted
from riskloom.modelling.cross_validation import cross_validate
from riskloom.modelling.selection import (
    MAX_CORRELATION,
    SelectionRules,
    select_features,
    stronger_rivals,
)
from riskloom.operators.ordering import top_n_per_group
from riskloom.operators.reshaping import select_columns
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.sources.tables import (
    read_tables,
    create_small_df,
    write_output,
    write_table,
)
from riskloom.tracking.registry import compute_mean_split_counts, read_registry
from riskloom.workspace import checkpoint_df, resolve_output_folder


def kfold_importance(
    spark: SparkSession, data_dir: str, classifier: Boosted = Boosted()
) -> DataFrame:
    """Cross-validate boosted trees on the application features and report split counts and ROC AUC for each fold."""
    cv_result = cross_validate(*read_training_inputs(spark, data_dir), classifier)
    auc_by_fold = cv_result.auc()
    report_rows = [
        (fold, feature, split_count, auc_by_fold.get(fold), auc_by_fold.get(None))
        for fold, model in cv_result.models.items()
        for feature, split_count in model.split_counts().items()
    ]
    return create_small_df(
        spark,
        report_rows,
        "fold int, feature string, importance bigint, fold_auc double, overall_auc double",
    )


def top_importances(spark: SparkSession, data_dir: str, count: int = 40) -> DataFrame:
    """Return the top ``count`` features by mean split count across the registered boosted models."""
    importance_df = compute_mean_split_counts(read_registry(spark, data_dir))
    ranked_df = top_n_per_group(
        importance_df, [], ["mean_importance DESC", "feature"], count, "list_position"
    )
    return ranked_df.select("feature", "list_position", "mean_importance")


def prune_correlated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MAX_CORRELATION,
) -> DataFrame:
    """Drop the less important of each highly correlated pair of registered model features, and write the rest."""
    importance = {
        name.lower(): split_count
        for name, split_count in compute_mean_split_counts(
            read_registry(spark, data_dir)
        ).collect()
    }
    features_df = feature_matrix(read_tables(spark, data_dir))
    candidates_df = checkpoint_df(
        select_columns(features_df, [APPLICANT_ID, LABEL, *sorted(importance)])
    )
    correlates_by_feature = stronger_rivals(candidates_df, importance, threshold)
    pruned_df = candidates_df.drop(
        *(
            name
            for name, higher_ranked in correlates_by_feature.items()
            if higher_ranked
        )
    )
    write_output(pruned_df, output_dir, "pruned_features")
    report_rows = [
        (name, importance[name], len(higher_ranked), not higher_ranked)
        for name, higher_ranked in correlates_by_feature.items()
    ]
    return create_small_df(
        spark,
        report_rows,
        "feature string, mean_importance double, lost_pairs bigint, kept boolean",
    )


def select_model_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: SelectionRules = SelectionRules(),
) -> DataFrame:
    """Build the final feature table from the raw loan tables and report each feature's selection outcome.

    A second cross-validation on only the selected features measures the impact of selection on AUC. The written
    report also covers every encoded category; the returned report covers only the fixed-schema features.
    """
    output_folder = resolve_output_folder(spark, output_dir, FINAL_TABLE)
    tables = read_tables(spark, data_dir)
    categories = learn_categories(tables)
    selection = select_features(feature_matrix(tables, categories), rules)
    feature_table = FeatureTable(selection.table, categories).save(output_folder)
    refit_result = rules.rank(feature_table.rows, feature_table.features)
    refit_importance = refit_result.mean_importance()
    refit_auc = refit_result.auc().get(None)
    rows_by_feature = {
        name: (
            name,
            missing_pct,
            selection.importance.get(name),
            selection.outcome(name),
            next(iter(selection.lost_to.get(name, ())), None),
            refit_importance.get(name),
            refit_auc,
        )
        for name, missing_pct in selection.missing_pct.items()
    }
    schema = """feature string, missing_pct double, importance double, outcome string, lost_to string,
        refit_importance double, refit_auc double"""
    write_table(
        create_small_df(spark, rows_by_feature.values(), schema).coalesce(1),
        output_folder,
        "feature_selection",
    )
    return create_small_df(
        spark,
        [rows_by_feature[name] for name in get_feature_names(feature_matrix(tables))],
        schema,
    )
