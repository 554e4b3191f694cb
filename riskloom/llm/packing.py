"""Pack tokenised documents into fixed-length training sequences, splitting only documents that are too long.

Chunks are hash-partitioned into shards of bounded size, and each shard is packed independently by online best-fit bin
packing with a fixed number of open bins. A shard's chunks and their order are deterministic, so a retried task produces
the same packing.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted
from riskloom.llm.documents import select_id_and_text
from riskloom.llm.tasks import lengths_to_offsets, positions_in_lists
from riskloom.llm.tokenizer_files import broadcast_encoder
from riskloom.operators.reshaping import aggregate
from riskloom.workspace import materialize_parquet

MAX_OPEN_BINS = 4_096
CHUNKS_PER_SHARD = 16_384

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class BestFitPacker:
    """Bounded-space online best-fit bin packer. Bit ``n`` of the bitset is set if an open bin has free space ``n``."""

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._unused_slots = open_bins
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._bitset = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, or in a new bin if none fits, and return the bin id and offset.

        If a new bin is needed and the open bin limit has been reached, the fullest open bin is closed permanently.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not suit sequences of {self._capacity}."
            )
        if self._bitset >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if not self._unused_slots:
                self._take_tightest(0)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            self._bins_by_space[free_space - length].append(bin_id)
            self._bitset |= 1 << (free_space - length)
            self._unused_slots -= 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, min_space: int) -> tuple[int, int]:
        candidate_bits = self._bitset >> min_space
        free_space = min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._bitset ^= 1 << free_space
        self._unused_slots += 1
        return bin_id, free_space


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is tokenised and terminated with ``end_id``, so a null or empty text produces one chunk of length 1.
    Only documents longer than ``capacity`` are split, into full chunks and a remainder.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, lengths in encoder().encode_batches(batches):
            yield _build_chunk_batch(
                batch["doc_id"],
                np.insert(token_ids, np.cumsum(lengths), end_id),
                lengths + 1,
                capacity,
            )

    return select_id_and_text(documents).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    open_bins: int = MAX_OPEN_BINS,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have ``doc_id``, ``piece`` and ``length``.

    Offsets are contiguous from 0. Each shard is packed longest chunk first, so that short chunks fill the gaps; ties
    are broken by the other columns. Duplicate rows are all packed. A length outside 1 to ``capacity`` is an error.
    """
    if min(capacity, open_bins, chunks_per_shard) < 1:
        raise ValueError(
            "The capacity, the open bins and the pieces per shard must be positive."
        )
    chunks = materialize_parquet(chunks.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(chunks.count() / chunks_per_shard))

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = packer = None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            for row, (shard, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                placements[:, row] = bin_id * num_shards + shard, offset
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": placements[0],
                    "offset": placements[1],
                }
            )

    # Salt the hash with the Parquet row index, so that exact duplicate rows are also spread across shards.
    shard_hash = F.xxhash64(
        "doc_id", "piece", "length", chunks.metadataColumn("_metadata")["row_index"]
    )
    row_struct = F.struct(*map(quoted, chunks.columns))
    sharded = chunks.select(
        F.pmod(shard_hash, F.lit(num_shards)).alias("shard"),
        "length",
        row_struct.alias("row"),
    )
    return (
        sharded.repartition("shard")
        .sortWithinPartitions("shard", F.desc("length"), "row")
        .mapInArrow(
            pack_shards,
            sharded.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema,
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``length``, ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks_expr = (
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return aggregate(
        packed_chunks, ["sequence_id"], "sum(length) AS length", sorted_chunks_expr
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunks_per_doc = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunks_per_doc)
    chunk_index = positions_in_lists(chunks_per_doc)
    chunk_lengths = np.minimum(
        doc_lengths[doc_index] - chunk_index * capacity, capacity
    )
    byte_offsets = lengths_to_offsets(chunk_lengths) * _TOKEN_ID_DTYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.astype(_TOKEN_ID_DTYPE)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunk_index * capacity,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(chunk_lengths), buffers
            ).cast(pa.binary()),
        }
    )
