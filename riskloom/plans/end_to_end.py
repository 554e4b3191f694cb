"""End-to-end pipelines from the raw loan tables to a production model and credit decisions."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.matrix import (
    APPLICATIONS_KEY,
    TableVocabularies,
    feature_matrix,
    learn_categories,
    learn_own_categories,
    read_feature_tables,
)
from riskloom.features.table import FeatureTable
from riskloom.functions.numeric import finite
from riskloom.functions.sql_text import array_sql, literal, vector_sql
from riskloom.modelling.experiments import MODEL_FAMILIES, ExperimentStore, RunSettings
from riskloom.modelling.risk_model import RiskModel
from riskloom.modelling.selection import SelectionRules, select_features
from riskloom.operators.encoding import unseen_category_count_sql
from riskloom.operators.thresholds import with_decisions
from riskloom.serving.models import CHAMPION_ALIAS
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.sources.tables import fingerprint, read_tables, write_output, write_table
from riskloom.tracking.registry import list_versions
from riskloom.workspace import resolve_output_folder

_log = logging.getLogger(__name__)

PRODUCTION = RunSettings(run_type="production")
DEFAULT_FAMILY = "Logistic Regression"


def raw_tables_to_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    rules: SelectionRules = SelectionRules(),
) -> DataFrame:
    """Build and select features, train a model, tune its threshold and return a decision for every new application.

    The feature table and the model are each saved to ``output_dir`` on completion. A rerun with the same directory
    resumes from them if the input files and the rules are unchanged, and rebuilds them otherwise.
    """
    store = ExperimentStore(
        spark, resolve_output_folder(spark, output_dir, "decisions")
    )
    feature_table, model = _load_or_train(
        store, data_dir, read_tables(spark, data_dir), learn_categories, family, rules
    )
    return write_table(
        _build_decision_report(feature_table.rows.filter(f"{LABEL} IS NULL"), model),
        store.folder,
        "decisions",
    )


def train_champion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    family: str = DEFAULT_FAMILY,
    rules: SelectionRules = SelectionRules(),
) -> DataFrame:
    """Fit categories, features, model and threshold on labelled applications only, and promote the model to champion.

    ``output_dir`` is the experiment store. Returns its registered model versions.
    """
    store = ExperimentStore(spark, output_dir)
    tables = read_feature_tables(spark, data_dir, "application_train")
    _load_or_train(store, data_dir, tables, learn_own_categories, family, rules)
    entry = store.registry.find(PRODUCTION.model_name(family))
    store.registry.move_alias(CHAMPION_ALIAS, entry.model_name, entry.model_version)
    return list_versions(store.registry.entries())


def decide_with_champion(
    spark: SparkSession, data_dir: str, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new applications with an experiment store's champion model, and return each decision with its inputs.

    Inference only: nothing is fitted and no labelled rows are read. ``unseen_categories`` counts the categorical
    values that were not seen during training.
    """
    model = ExperimentStore(spark, store_dir).load_champion()
    tables = read_feature_tables(spark, data_dir, "application_test")
    categories = model.provenance.categories
    feature_names = [feature.name for feature in model.preprocessing]
    decisions = _build_decision_report(
        feature_matrix(tables, categories),
        model,
        f"CAST({array_sql(map(literal, feature_names))} AS ARRAY<STRING>) AS features",
        f"transform({vector_sql(feature_names)}, value -> {finite('value')}) AS input_values",
    )
    unseen_count_expr = f"{unseen_category_count_sql(categories[APPLICATIONS_KEY] if categories else {})} AS unseen_categories"
    unseen_counts = tables["application_test"].selectExpr(
        APPLICANT_ID, unseen_count_expr
    )
    input_cols = [APPLICANT_ID, "features", "input_values", "unseen_categories"]
    decisions_with_inputs = decisions.join(unseen_counts, APPLICANT_ID).select(
        *input_cols, *decisions.drop(*input_cols).columns
    )
    return write_output(decisions_with_inputs, output_dir, "decisions")


def serve_selected_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    family: str = DEFAULT_FAMILY,
    rules: SelectionRules = SelectionRules(),
) -> DataFrame:
    """Train a champion model on selected features, then score new applications using only the saved artifacts."""
    output_folder = resolve_output_folder(spark, output_dir, "champion")
    train_champion(spark, data_dir, output_folder, family, rules)
    return decide_with_champion(spark, data_dir, output_folder, output_folder)


def _load_or_train(
    store: ExperimentStore,
    data_dir: str,
    tables: Mapping[str, DataFrame],
    fit_categories: Callable[[Mapping[str, DataFrame]], TableVocabularies],
    family: str,
    rules: SelectionRules,
) -> tuple[FeatureTable, RiskModel]:
    """Load the feature table and model from the store, first building each unless it matches the input fingerprint."""
    if family not in MODEL_FAMILIES:
        raise ValueError(
            f"Unknown model family {family!r}; choose from {', '.join(MODEL_FAMILIES)}."
        )
    input_fingerprint = f"{fingerprint(store.spark, data_dir, tables)} {rules}"
    if feature_table := FeatureTable.load_matching(
        store.spark, store.folder, input_fingerprint
    ):
        _log.info(
            "The input is unchanged; going on from the feature table in %s",
            store.folder,
        )
    else:
        categories = fit_categories(tables)
        selection = select_features(feature_matrix(tables, categories), rules)
        feature_table = FeatureTable(
            selection.table, categories, input_fingerprint
        ).save(store.folder)

    model_name = PRODUCTION.model_name(family)
    if (
        store.registry.has(model_name)
        and (model := store.load_model(model_name)).provenance.fingerprint
        == input_fingerprint
    ):
        _log.info("Going on with the registered model %s", model_name)
        return feature_table, model
    store.conduct(feature_table, PRODUCTION, {family: MODEL_FAMILIES[family]})
    return feature_table, store.load_model(model_name)


def _build_decision_report(
    features_df: DataFrame, model: RiskModel, *extra_exprs: str
) -> DataFrame:
    threshold, auc = (
        f"double({literal(value)})"
        for value in (model.threshold, model.provenance.holdout_auc)
    )
    scores = model.score(features_df).selectExpr(
        APPLICANT_ID, *extra_exprs, "probability", f"{threshold} AS threshold"
    )
    decisions = with_decisions(scores, "probability", "threshold").drop(
        "predicted_class"
    )
    return decisions.selectExpr("*", f"{auc} AS holdout_auc")
