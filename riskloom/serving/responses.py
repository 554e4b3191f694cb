"""Build, write and read scoring responses. Shared by the batch and streaming jobs so that their output matches."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.reshaping import union_by_name
from riskloom.parallel import run_concurrently
from riskloom.serving.models import ServedModel
from riskloom.serving.requests import (
    IS_VALID,
    VALID,
    with_validation_outcome,
    with_feature_values,
)
from riskloom.sources.schemas import REQUEST_SCHEMA
from riskloom.sources.tables import get_table_path

RESPONSE_SCHEMA = """
    request_id bigint, received_at timestamp, prediction string, predicted_class int,
    probabilities struct<class_0: double, class_1: double>,
    shap_values struct<base_value: double, shap_values: array<double>, input_data: array<double>>"""

DECISION_COLUMNS = ("prediction", "predicted_class", "class_0", "class_1")
EXPLANATION_COLUMNS = ("base_value", "shap_values", "input_data")

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def build_responses(
    requests_df: DataFrame, model: ServedModel, drop_repeats: bool = False
) -> DataFrame:
    """Return each request's validation outcome, with its decision and explanation if valid or its payload if not.

    ``drop_repeats`` deduplicates by request ID and causes the only shuffle. Valid requests are shuffled as parsed
    values rather than raw payloads.
    """
    parsed_df = with_feature_values(
        with_validation_outcome(requests_df, model.names), model.names
    )
    projected_df = parsed_df.selectExpr(
        "request_id",
        "received_at",
        f"IF({IS_VALID}, NULL, payload) AS payload",
        "outcome",
        "feature_values",
    )
    if drop_repeats:
        projected_df = projected_df.dropDuplicates(["request_id"])
    responses_df = model.with_attributions(
        model.with_scores(model.with_inputs(projected_df, model.names))
    )
    return responses_df.select(
        "request_id",
        "received_at",
        "payload",
        "outcome",
        *DECISION_COLUMNS,
        *EXPLANATION_COLUMNS,
    )


def write_responses(
    responses_df: DataFrame, folder: str, batch_id: int | None = None
) -> None:
    """Write nested JSON to ``responses`` and invalid requests, with their rejection reason, to ``rejected_requests``.

    ``responses_df`` is evaluated twice. Each micro-batch writes to its own ``batch`` partition, which is overwritten
    on replay.
    """
    partition_suffix = "" if batch_id is None else f"/batch={batch_id}"
    valid_df = responses_df.filter(IS_VALID).selectExpr(
        "request_id",
        "received_at",
        "prediction",
        "predicted_class",
        "struct(class_0, class_1) AS probabilities",
        f"struct({', '.join(EXPLANATION_COLUMNS)}) AS shap_values",
    )
    rejected_df = responses_df.filter(f"NOT {IS_VALID}").select(
        "request_id", "received_at", "payload", "outcome"
    )
    run_concurrently(
        responses_df.sparkSession,
        lambda: valid_df.write.json(
            f"{folder}/responses{partition_suffix}",
            mode="overwrite",
            timestampFormat=_TIMESTAMP_FORMAT,
        ),
        lambda: rejected_df.write.parquet(
            get_table_path(folder, "rejected_requests") + partition_suffix,
            mode="overwrite",
        ),
    )


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all output of :func:`write_responses` from a folder, in the schema of :func:`build_responses`."""
    valid_df = spark.read.json(
        f"{folder}/responses", schema=RESPONSE_SCHEMA, timestampFormat=_TIMESTAMP_FORMAT
    )
    rejected_df = spark.read.schema(f"{REQUEST_SCHEMA}, outcome string").parquet(
        get_table_path(folder, "rejected_requests")
    )
    flattened_df = valid_df.selectExpr(
        "request_id",
        "received_at",
        f"'{VALID}' AS outcome",
        "prediction",
        "predicted_class",
        "probabilities.*",
        "shap_values.*",
    )
    return union_by_name([rejected_df.drop("batch"), flattened_df])
