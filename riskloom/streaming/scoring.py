"""Score requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.serving.models import ServedModel
from riskloom.serving.responses import build_responses, write_responses
from riskloom.sources.schemas import REQUEST_SCHEMA
from riskloom.streaming.arrivals import (
    StreamConfig,
    deduplicate_stream,
    read_parquet_stream,
    start,
)
from riskloom.workspace import cached


def start_scoring(
    spark: SparkSession,
    input_dir: str,
    model: ServedModel,
    output_dir: str,
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Validate, score and explain each request exactly once, even with late or duplicate deliveries.

    The state store holds the request IDs seen so far. Use ``read_responses`` to read the output.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses_df = build_responses(batch_df, model)
        with cached([responses_df]):
            # Materialize the cache first, or both writes would recompute the micro-batch and update its state.
            responses_df.count()
            write_responses(responses_df, output_dir, batch_id)

    requests_df = read_parquet_stream(spark, input_dir, REQUEST_SCHEMA, config)
    return start(
        deduplicate_stream(requests_df, ["request_id"]), write_batch, output_dir, config
    )
