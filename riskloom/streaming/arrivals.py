"""Shared streaming utilities: the file source, exact deduplication and query startup."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.reshaping import union_by_name
from riskloom.session import session_settings

# Defaults; values already set on the session take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Streaming query options. Triggers every ``interval`` (e.g. ``"1 minute"``), or runs until caught up if unset.

    ``state_partitions`` applies only on the first run and is fixed afterwards; 0 uses the session's shuffle partitions.
    """

    interval: str | None = None
    files_per_batch: int = 1_000
    state_partitions: int = 0


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, config: StreamConfig
) -> DataFrame:
    """Read the Parquet files in a directory and its subdirectories as a stream."""
    options = {
        "maxFilesPerTrigger": config.files_per_batch,
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key.

    Streaming deduplication has no partial aggregation, so every duplicate of a key would be shuffled to one task. To
    limit skew, each task deduplicates its own Arrow batches before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def with_new_key_markers(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a marker row for the first occurrence of each key, with only the keys populated and ``is_sighting`` true.

    Streaming aggregations do not support distinct counts; counting the marker rows gives the exact result.
    """
    markers_df = deduplicate_stream(stream_df.select(*keys), keys)
    return union_by_name(
        [
            stream_df.selectExpr("*", "FALSE AS is_sighting"),
            markers_df.selectExpr("*", "TRUE AS is_sighting"),
        ]
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Start an update-mode query that calls ``write_batch`` per micro-batch, resuming from the checkpoint in ``folder``."""
    spark = stream_df.sparkSession
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_STORE_CONF.items()
    }
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # The query copies the session config at startup, so the overrides can be reverted afterwards.
    with session_settings(spark, settings):
        return writer.start(checkpointLocation=f"{folder}/progress")
