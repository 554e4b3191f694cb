"""Maintain hourly counts of valid and rejected scoring requests."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.reshaping import aggregate
from riskloom.serving.requests import with_validation_outcome
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import REQUEST_SCHEMA
from riskloom.streaming.arrivals import (
    StreamConfig,
    read_parquet_stream,
    start,
    with_new_key_markers,
)

_KEY_COLUMNS = ("hour_start", "outcome")

# Truncate using epoch seconds, because date_trunc depends on the session time zone.
_UTC_HOUR = "timestamp_seconds(unix_seconds(received_at) - pmod(unix_seconds(received_at), 3600))"


def get_outcome_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of distinct (``request_count``) and total (``delivery_count``) requests per UTC hour and outcome."""
    return KeyedTable(spark, f"{output_dir}/request_outcomes", _KEY_COLUMNS)


def start_outcome_counts(
    spark: SparkSession,
    input_dir: str,
    feature_names: Sequence[str],
    output_dir: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Upsert each micro-batch's updated counts into :func:`get_outcome_table`. Late rows are counted by event time."""
    validated_df = with_validation_outcome(
        read_parquet_stream(spark, input_dir, REQUEST_SCHEMA, config), feature_names
    )
    deliveries_df = validated_df.selectExpr(
        "request_id AS request", f"{_UTC_HOUR} AS hour_start", "outcome"
    )
    # Both counts reuse this shuffle, so each payload is parsed only once.
    repartitioned_df = deliveries_df.repartition(spark.sparkContext.defaultParallelism)
    counts_df = aggregate(
        with_new_key_markers(repartitioned_df, repartitioned_df.columns),
        _KEY_COLUMNS,
        "count(IF(is_sighting, request, NULL)) AS request_count",
        "count(IF(is_sighting, NULL, request)) AS delivery_count",
    )
    return start(
        counts_df, get_outcome_table(spark, output_dir).upsert, output_dir, config
    )
