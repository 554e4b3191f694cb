"""Incrementally update each applicant's installment features as payments arrive."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.histories import INSTALLMENT_ROLLUP, with_payment_features
from riskloom.operators.reshaping import aggregate
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import APPLICANT_ID, PAYMENT_SCHEMA
from riskloom.streaming.arrivals import (
    StreamConfig,
    read_parquet_stream,
    start,
    with_new_key_markers,
)

_INSTALLMENT_VERSION_COLUMN = "num_instalment_version"


def get_feature_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of installment features over all payments processed so far, with one row per applicant."""
    return KeyedTable(spark, f"{output_dir}/installment_features", [APPLICANT_ID])


def start_installment_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Upsert each micro-batch's updated applicant features into :func:`get_feature_table`.

    Uses the same aggregations as the batch job. The state store holds each applicant's running aggregates and distinct
    plan versions, so the cost of a micro-batch depends only on its own rows and earlier payments are never reread.
    """
    payments_df = read_parquet_stream(spark, input_dir, PAYMENT_SCHEMA, config).filter(
        f"{APPLICANT_ID} IS NOT NULL"
    )
    marked_df = with_new_key_markers(
        with_payment_features(payments_df), [APPLICANT_ID, _INSTALLMENT_VERSION_COLUMN]
    )
    agg_exprs = replace(INSTALLMENT_ROLLUP, segment="NOT is_sighting").aggregates()
    agg_exprs[f"{INSTALLMENT_ROLLUP.prefix}{_INSTALLMENT_VERSION_COLUMN}_nunique"] = (
        f"count(IF(is_sighting, {_INSTALLMENT_VERSION_COLUMN}, NULL))"
    )
    features_df = aggregate(
        marked_df,
        [APPLICANT_ID],
        *[f"{sql} AS {name}" for name, sql in agg_exprs.items()],
    )
    return start(
        features_df, get_feature_table(spark, output_dir).upsert, output_dir, config
    )
