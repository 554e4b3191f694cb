"""Structured Streaming jobs that consume the Parquet files arriving in ``data_dir``.

By default each job processes the available files and returns its full output so far; with a trigger interval in
``pace`` it runs continuously. When restarted with the same ``output_dir``, it resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.serving.responses import DECISION_COLUMNS, read_responses
from riskloom.streaming import outcomes, payments, scoring
from riskloom.streaming.arrivals import StreamConfig
from riskloom.tracking.registry import read_champion


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    registry_dir: str,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Validate, score and explain incoming requests with the champion, writing each response exactly once."""
    scoring.start_scoring(
        spark, data_dir, read_champion(spark, registry_dir), output_dir, pace
    ).awaitTermination()
    return read_responses(spark, output_dir).select(
        "request_id", "received_at", "outcome", *DECISION_COLUMNS
    )


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    registry_dir: str,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain hourly counts of valid and rejected scoring requests."""
    feature_names = read_champion(spark, registry_dir).names
    outcomes.start_outcome_counts(
        spark, data_dir, feature_names, output_dir, pace
    ).awaitTermination()
    return outcomes.get_outcome_table(spark, output_dir).read()


def stream_installment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update each applicant's instalment features as new and late payments arrive."""
    payments.start_installment_features(
        spark, data_dir, output_dir, pace
    ).awaitTermination()
    return payments.get_feature_table(spark, output_dir).read()
