"""Helpers for code that runs in Spark's Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def cache_per_worker[S, T](
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter that lazily builds ``factory(source)`` once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_instance() -> T:
        if "instance" not in broadcast_state.value:
            broadcast_state.value["instance"] = factory(broadcast_state.value["source"])
        return broadcast_state.value["instance"]

    return get_instance


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each flattened element within its own list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by an integer key so that no group spans batches, yielding each batch and its group slices.

    This avoids the overhead of one Python call per group. Use it only for groups of bounded size.
    """
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = batch[key].to_numpy()
        group_starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        if len(group_starts) > 1:
            yield batch[: group_starts[-1]], [
                slice(*bounds) for bounds in pairwise(group_starts)
            ]
        remainder = batch[group_starts[-1] :]
    if remainder is not None:
        yield remainder, [slice(0, len(remainder))]
