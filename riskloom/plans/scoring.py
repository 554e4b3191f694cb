"""Batch inference jobs that apply registered models to scoring requests and new applications."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.matrix import feature_matrix, read_feature_tables
from riskloom.functions.numeric import finite, present
from riskloom.functions.sql_text import literal, literal_at_sql, quoted, struct_sql
from riskloom.operators.comparison import compute_column_drift
from riskloom.operators.ordering import top_n_per_group
from riskloom.operators.reshaping import (
    aggregate_by_position,
    unpivot_by_position,
    select_columns,
    union_by_name,
)
from riskloom.serving.models import (
    LINEAR,
    ServedModel,
    load_latest_models,
    load_model_by_alias,
)
from riskloom.serving.requests import (
    IS_VALID,
    with_validation_outcome,
    with_feature_values,
)
from riskloom.serving.responses import (
    DECISION_COLUMNS,
    EXPLANATION_COLUMNS,
    build_responses,
    write_responses,
)
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.tables import (
    read_table,
    read_tables,
    create_small_df,
    write_output,
)
from riskloom.tracking.registry import read_champion, read_registry
from riskloom.workspace import checkpoint_df, resolve_output_folder


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every request against the champion's features and report the reason for each rejection.

    Requests are written with their payload and outcome, partitioned into ``verdict=valid`` and ``verdict=rejected``.
    """
    validated_df = with_validation_outcome(
        _read_raw_requests(spark, data_dir).distinct(),
        read_champion(spark, data_dir).names,
    )
    verdict_df = validated_df.drop("members").selectExpr(
        "*", f"IF({IS_VALID}, 'valid', 'rejected') AS verdict"
    )
    output_df = write_output(
        verdict_df, output_dir, "validated_requests", partition_by="verdict"
    )
    return output_df.select("request_id", "outcome", "feature_count")


def parse_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid requests with one numeric column per model feature, and return their values in long format."""
    feature_names = read_champion(spark, data_dir).names
    output_df = write_output(
        _build_request_features(spark, data_dir, feature_names),
        output_dir,
        "parsed_requests",
    )
    return unpivot_by_position(
        output_df, list(map(quoted, feature_names)), ["request_id"]
    ).selectExpr(
        "request_id",
        f"{literal_at_sql(feature_names, 'position')} AS feature",
        "position + 1 AS feature_position",
        "value AS feature_value",
    )


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Validate, score, classify and explain every request with the champion, and write the JSON responses.

    The champion is loaded from ``registry_dir``, which defaults to ``data_dir``.
    """
    champion = read_champion(spark, registry_dir or data_dir)
    responses_df = checkpoint_df(
        build_responses(
            _read_raw_requests(spark, data_dir), champion, drop_repeats=True
        )
    )
    write_responses(responses_df, resolve_output_folder(spark, output_dir, "answers"))
    return responses_df.select(
        "request_id", "outcome", *DECISION_COLUMNS, *EXPLANATION_COLUMNS
    )


def score_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the latest version of every registered model, to compare them on live traffic."""
    registry_df = read_registry(spark, data_dir)
    feature_names = load_model_by_alias(registry_df).names
    requests_df = checkpoint_df(_read_valid_requests(spark, data_dir, feature_names))

    def score(model: ServedModel) -> DataFrame:
        return model.with_scores(model.with_inputs(requests_df, feature_names))

    schema = "class_1 double, predicted_class int, prediction string"
    return _union_model_results(
        spark, load_latest_models(registry_df, feature_names), score, schema
    )


def explain_linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature attributions for each valid request using the latest version of every linear model."""
    registry_df = read_registry(spark, data_dir)
    feature_names = load_model_by_alias(registry_df).names
    requests_df = checkpoint_df(_read_valid_requests(spark, data_dir, feature_names))

    def explain(model: ServedModel) -> DataFrame:
        explained_df = model.with_attributions(
            model.with_scores(model.with_inputs(requests_df, feature_names))
        )
        return model.by_feature(explained_df, ["request_id", "base_value", "margin"])

    linear_models = {
        key: model
        for key, model in load_latest_models(registry_df, feature_names).items()
        if model.kind == LINEAR
    }
    schema = "feature string, scaled_value double, attribution double, base_value double, margin double"
    return _union_model_results(spark, linear_models, explain, schema).drop(
        "model_version"
    )


def explain_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact SHAP value of every feature for each valid request using the champion."""
    model = read_champion(spark, data_dir)
    explained_df = model.with_attributions(
        model.with_inputs(
            _read_valid_requests(spark, data_dir, model.names), model.names
        )
    )
    attributions_df = model.by_feature(explained_df, ["request_id", "base_value"])
    return attributions_df.select(
        "request_id", "feature", "scaled_value", "attribution", "base_value"
    )


def score_new_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Build the champion's features for every new application from the raw tables, and write the decisions."""
    model = read_champion(spark, registry_dir or data_dir)
    decisions_df = _predict_new_applications(spark, data_dir, model).selectExpr(
        APPLICANT_ID,
        f"size(filter(feature_values, value -> {finite('value')} IS NULL)) AS filled_features",
        "class_0",
        "class_1",
        "predicted_class",
        "prediction",
    )
    return write_output(decisions_df, output_dir, "decisions")


def decision_reasons(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Return the features that contributed most to each new application's decision, as reason codes for advisers.

    These features raise the risk of a rejected application or lower that of an accepted one. Ties are broken by name.
    """
    model = read_champion(spark, data_dir)
    explained_df = model.with_attributions(
        _predict_new_applications(spark, data_dir, model)
    )
    reason_expr = struct_sql(
        resistance="IF(predicted_class = 1, -attribution, attribution)",
        feature=literal_at_sql(model.names, "at"),
        feature_value=finite("feature_values[at]"),
        attribution="attribution",
    )
    supporting_reasons_expr = f"filter(transform(shap_values, (attribution, at) -> {reason_expr}), reason -> reason.resistance < 0)"
    top_reasons_expr = f"posexplode(slice(sort_array({supporting_reasons_expr}), 1, {count})) AS (position, reason)"
    return explained_df.selectExpr(
        APPLICANT_ID, "prediction", top_reasons_expr
    ).selectExpr(
        APPLICANT_ID,
        "prediction",
        "position + 1 AS reason_rank",
        "reason.feature",
        "reason.feature_value",
        "reason.attribution",
    )


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature between the labelled applications and the valid requests."""
    model = read_champion(spark, data_dir)
    labelled_df = feature_matrix(
        read_feature_tables(spark, data_dir, "application_train"), model.categories
    )
    reference_df = select_columns(labelled_df, model.columns).toDF(*model.names)
    current_df = _build_request_features(spark, data_dir, model.names)
    drift_df = compute_column_drift(
        reference_df, current_df, model.names, clean=finite
    ).drop("kind")
    return drift_df.toDF(
        "feature", "train_missing_share", "request_missing_share", "distance"
    )


def global_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the champion's features by mean absolute SHAP value over all applications."""
    model = read_champion(spark, data_dir)
    features_df = feature_matrix(read_tables(spark, data_dir), model.categories)
    explained_df = model.with_attributions(model.with_table_inputs(features_df))
    mean_attributions_df = aggregate_by_position(
        explained_df.selectExpr("posexplode_outer(shap_values) AS (position, value)"),
        model.names,
        "avg(abs(value)) AS mean_abs_attribution",
        "avg(value) AS mean_attribution",
    ).withColumnRenamed("column_name", "feature")
    ranked_df = top_n_per_group(
        mean_attributions_df,
        [],
        ["mean_abs_attribution DESC", "feature"],
        len(model.names),
        "list_position",
    )
    return ranked_df.select(
        "feature", "list_position", "mean_abs_attribution", "mean_attribution"
    )


def _read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests without deduplicating. Redelivered requests are exact duplicates."""
    return read_table(spark, data_dir, "scoring_requests")


def _read_valid_requests(
    spark: SparkSession, data_dir: str, feature_names: Sequence[str]
) -> DataFrame:
    valid_df = with_validation_outcome(
        _read_raw_requests(spark, data_dir), feature_names
    ).filter(IS_VALID)
    return (
        with_feature_values(valid_df, feature_names)
        .select("request_id", "feature_values")
        .dropDuplicates(["request_id"])
    )


def _build_request_features(
    spark: SparkSession, data_dir: str, feature_names: Sequence[str]
) -> DataFrame:
    feature_exprs = [
        f"{present(f'feature_values[{index}]')} AS {quoted(name)}"
        for index, name in enumerate(feature_names)
    ]
    return _read_valid_requests(spark, data_dir, feature_names).selectExpr(
        "request_id", *feature_exprs
    )


def _predict_new_applications(
    spark: SparkSession, data_dir: str, model: ServedModel
) -> DataFrame:
    features_df = feature_matrix(
        read_feature_tables(spark, data_dir, "application_test"), model.categories
    )
    return model.with_scores(model.with_table_inputs(features_df))


def _union_model_results(
    spark: SparkSession,
    models: Mapping[tuple[str, int], ServedModel],
    apply_model: Callable[[ServedModel], DataFrame],
    schema: str,
) -> DataFrame:
    """Union the results of all models, tagged with model name and version.

    If there are no models, return an empty DataFrame with the same schema.
    """
    result_dfs = [
        create_small_df(
            spark,
            [],
            f"request_id bigint, model_name string, model_version int, {schema}",
        )
    ]
    for (name, version), model in models.items():
        tagged_df = apply_model(model).selectExpr(
            "*", f"{literal(name)} AS model_name", f"{version} AS model_version"
        )
        result_dfs.append(tagged_df.select(result_dfs[0].columns))
    return union_by_name(result_dfs)
