"""Stupid-backoff scores (Brants et al., 2007) as a join of exploded n-grams with a hash-partitioned count table.

1. Texts are read in blocks of a few megabytes and exploded into n-grams, which are pre-aggregated within the block.
   Each block emits an n-gram only once, regardless of its frequency.
2. The partial counts are partitioned into shards by n-gram hash and summed to form the count table.
3. The n-grams of the documents are joined to that table, one shard at a time.
4. The matched counts are shuffled back to their block, which backs off where a count is 0 and sums the scores per
   document.

One row per n-gram would be several times the size of the text, so the n-grams of each block and shard are shuffled as
compressed arrays in a single row. The matched counts come back in the same order and need no join keys. No counts are
pruned.

Splitting a block into millions of shards would degenerate to one row per n-gram, so the fan-out is bounded and large
inputs are first split into coarse shards. Within a coarse shard, the partial counts of several blocks are merged into
a *pool*, which is about the size of a block and is split again in the same way. The matched counts are propagated back
through the pools.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskloom.llm.documents import select_id_and_text
from riskloom.llm.hashing import (
    normalise_texts,
    hash_ngrams,
    argsort_hashes,
    hash_words,
)
from riskloom.operators.reshaping import aggregate

# The empty n-gram occurs once per word, so its count is the size of the corpus.
_EMPTY_NGRAM_HASH = np.zeros(1, np.uint64)
_EMPTY_UINT64_ARRAY = np.empty(0, np.uint64)
_BYTES_PER_ROW = 64

# For shard sizing, one count table row costs about as much as this many bytes of text.
_BYTES_PER_COUNT = 3

# Above this many shards, each task processes several shards sequentially.
_MAX_TASKS = 65_536
_BLOCK_COUNTS_SCHEMA = "shard int, block binary, ngrams binary, counts binary"
_MATCHED_COUNTS_SCHEMA = "block binary, shard int, counts binary"


@dataclass(frozen=True)
class StupidBackoff:
    """Stupid-backoff n-gram language model.

    A word's score is its relative frequency given the longest context observed with it, multiplied by ``discount``
    for each backoff step.

    ``block_bytes`` is the amount of text a task explodes at once, and ``shard_bytes`` the amount of text per shard of
    the count table. Together they bound task memory. ``fan_out`` is the maximum number of shards a block or pool is
    split into; with the defaults, one level of pools covers 32 GB to 128 TB of text. None of the three affects scores.
    """

    order: int = 3
    discount: float = 0.4
    block_bytes: int = 6 << 20
    shard_bytes: int = 8 << 20
    fan_out: int = 4_096

    def __post_init__(self):
        if (
            min(self.order, self.block_bytes, self.shard_bytes) < 1
            or not 0 < self.discount <= 1
        ):
            raise ValueError(
                "The order and the sizes must be positive, and the discount above 0 and at most 1."
            )
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")

    def shards_by_level(self, text_bytes: int) -> list[int]:
        """Return the shard count at each partitioning level, using as few levels of equal fan-out as possible."""
        num_shards = text_bytes // self.shard_bytes + 1
        num_levels = next(n for n in count(1) if self.fan_out**n >= num_shards)
        level_fan_out = next(n for n in count(1) if n**num_levels >= num_shards)
        return [level_fan_out ** (level + 1) for level in range(num_levels)]

    def explode(self, lines: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Explode newline-separated normalised texts into n-grams.

        Return the n-gram hashes, ordered by text and then by length, and each text's n-gram count and word count.
        """
        word_hashes = [hash_words(text) for text in lines.split(b"\n")]
        ngrams = [hash_ngrams(hashes, self.order) for hashes in word_hashes]
        ngrams_per_text = np.array([sum(map(len, by_length)) for by_length in ngrams])
        return (
            np.concatenate(list(chain.from_iterable(ngrams))),
            ngrams_per_text,
            np.array(list(map(len, word_hashes))),
        )

    def log10_score(
        self, counts: np.ndarray, num_words: int, corpus_words: int
    ) -> float:
        """Return the sum of the log10 scores of a text's words, given the counts of its exploded n-grams."""
        log_counts = np.log10(np.maximum(counts, 1))
        scores = log_counts[:num_words] - math.log10(max(corpus_words, 1))
        context_slice = slice(0, num_words)
        for length in range(2, min(self.order, num_words) + 1):
            ngram_slice = slice(
                context_slice.stop, context_slice.stop + num_words - length + 1
            )
            backoff_scores = scores[length - 1 :] + math.log10(self.discount)
            scores[length - 1 :] = np.where(
                counts[ngram_slice] > 0,
                log_counts[ngram_slice] - log_counts[context_slice][:-1],
                backoff_scores,
            )
            context_slice = ngram_slice
        return scores.sum()


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    model: StupidBackoff = StupidBackoff(),
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_words``, ``n_unseen`` words, ``log10_score`` and ``perplexity``.

    N-grams are counted over every ``text`` in ``corpus``. Without a corpus, scoring is leave-one-out over
    ``documents``: a document's own n-grams are excluded, but those of its duplicates are not. Words are lowercased
    runs of letters, marks and digits, and n-grams are identified by 64-bit hashes. An unseen word is given a count
    of 1. The first words of a text use the available context without a discount. A null text, or one without words,
    scores 0 and has a null perplexity.
    """
    texts = _prepare_texts(documents)
    leave_one_out = corpus is None
    corpus_texts = None if leave_one_out else _prepare_corpus_texts(corpus)
    shards_by_level = model.shards_by_level(
        _total_bytes(texts) + (0 if leave_one_out else _total_bytes(corpus_texts))
    )
    corpus_counts = (
        None
        if leave_one_out
        else _explode_ngrams(
            _pack_text_blocks(corpus_texts, model), model, shards_by_level[0]
        )
    )
    return _score_texts(texts, corpus_counts, shards_by_level, model)


def count_ngrams(
    corpus: DataFrame, model: StupidBackoff = StupidBackoff()
) -> DataFrame:
    """Build a count table over every ``text``, suitable for persisting: each ``ngram`` hash and its ``count``.

    Hash 0 represents the empty n-gram, whose count is the number of words. A corpus without words produces no rows.
    """

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, lines in _iter_text_blocks(batches, model.block_bytes):
            ngrams, counts = _count_block_ngrams(lines, model)
            yield pa.record_batch({"ngram": ngrams.view(np.int64), "count": counts})

    block_counts = _prepare_corpus_texts(corpus).mapInArrow(
        count_blocks, "ngram bigint, count bigint"
    )
    return aggregate(block_counts.filter("count > 0"), ["ngram"], "sum(count) AS count")


def score_with_counts(
    documents: DataFrame, counts: DataFrame, model: StupidBackoff = StupidBackoff()
) -> DataFrame:
    """Run :func:`score_documents` against a stored result of :func:`count_ngrams`, so a corpus is counted only once.

    Counts of duplicate n-grams are summed, so the union of two count tables is the count table of both corpora. Rows
    with a null n-gram or without a positive count are ignored.
    """
    texts = _prepare_texts(documents)
    valid_counts = counts.select("ngram", "count").filter(
        "ngram IS NOT NULL AND count > 0"
    )
    shards_by_level = model.shards_by_level(
        _total_bytes(texts) + valid_counts.count() * _BYTES_PER_COUNT
    )

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ngrams = batch["ngram"].to_numpy().view(np.uint64)
            order = argsort_hashes(ngrams)
            yield _split_by_shard(
                xxh3_128_digest(ngrams),
                ngrams[order],
                batch["count"].to_numpy()[order],
                shards_by_level[0],
            )

    # Sorting keeps each batch within a few shards and makes the batches deterministic across task retries.
    return _score_texts(
        texts,
        valid_counts.sortWithinPartitions("ngram", "count").mapInArrow(
            shard_batches, _BLOCK_COUNTS_SCHEMA
        ),
        shards_by_level,
        model,
    )


def _score_texts(
    texts: DataFrame,
    counted: DataFrame | None,
    shards_by_level: list[int],
    model: StupidBackoff,
) -> DataFrame:
    """Score texts against the partial counts in ``counted``, or leave-one-out if it is ``None``."""
    # Counting and scoring read the blocks from the same shuffle, so the texts are normalised only once.
    blocks = _pack_text_blocks(texts, model).repartition("block")
    leave_one_out = counted is None
    matched_counts = _join_ngram_totals(
        _explode_ngrams(blocks, model, shards_by_level[0]), counted, shards_by_level
    )

    def score_block(block: pa.Table, matched: pa.Table) -> pa.Table:
        return _score_block(block, matched, model, leave_one_out)

    cogrouped = _group_by_with_aliases(blocks, "block").cogroup(
        _group_by_with_aliases(matched_counts, "block")
    )
    return cogrouped.applyInArrow(
        score_block,
        "doc_id bigint, n_words bigint, n_unseen bigint, log10_score double",
    ).selectExpr("*", "pow(10, try_divide(-log10_score, n_words)) AS perplexity")


def _prepare_texts(documents: DataFrame) -> DataFrame:
    """Select ids and texts, sorted within partitions so that every read and task retry produces the same blocks."""
    return select_id_and_text(documents).sortWithinPartitions("doc_id", "text")


def _prepare_corpus_texts(corpus: DataFrame) -> DataFrame:
    return _prepare_texts(corpus.withColumn("doc_id", F.lit(None)))


def _total_bytes(texts: DataFrame) -> int:
    return texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def _group_by_with_aliases(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` with fresh column aliases, so Spark can disambiguate two sides with the same lineage."""
    return df.toDF(*df.columns).groupBy(key)


def _iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[bytes, list, bytes]]:
    """Yield each block's id, document ids and newline-separated normalised texts.

    The block id is a chained hash of the partition id and all text read from the partition so far.
    """
    previous_id, doc_ids, texts, size = (
        TaskContext.get().partitionId().to_bytes(8),
        [],
        [],
        0,
    )

    def build_block() -> tuple[bytes, list, bytes]:
        lines = b"\n".join(texts)
        return xxh3_128_digest(previous_id + lines), doc_ids, lines

    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), normalise_texts(batch["text"])
        ):
            doc_ids.append(doc_id)
            texts.append(text)
            size += len(text) + _BYTES_PER_ROW
            if size >= block_bytes:
                yield (block := build_block())
                previous_id, doc_ids, texts, size = block[0], [], [], 0
    if texts:
        yield build_block()


def _explode_ngrams(
    blocks: DataFrame, model: StupidBackoff, num_shards: int
) -> DataFrame:
    """Return one row per block and shard, with the block's distinct n-grams in that hash range and their counts."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, lines in zip(batch["block"].to_pylist(), batch["lines"]):
                yield _split_by_shard(
                    block_id,
                    *_count_block_ngrams(zstandard.decompress(lines.as_py()), model),
                    num_shards,
                )

    return blocks.mapInArrow(explode_blocks, _BLOCK_COUNTS_SCHEMA)


def _count_block_ngrams(
    lines: bytes, model: StupidBackoff
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-grams in ascending order, starting with the empty n-gram, and their counts."""
    ngrams, _, words_per_text = model.explode(lines)
    ngrams = np.append(_EMPTY_NGRAM_HASH, ngrams)
    ngrams.sort()
    is_run_start = _changes(ngrams)
    ngrams = ngrams[is_run_start]
    counts = _run_lengths(is_run_start)
    counts[0] = words_per_text.sum()
    return ngrams, counts


def _split_by_shard(
    block_id: bytes, ngrams: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    shard_ids = ((ngrams >> 32) * num_shards >> 32).astype(np.int32)
    bounds = [*np.flatnonzero(_changes(shard_ids)).tolist(), len(ngrams)]
    rows = [
        {
            "shard": shard_ids[start],
            "block": block_id,
            "ngrams": _compress_uint64(
                np.diff(ngrams[start:stop], prepend=np.uint64(0))
            ),
            "counts": _compress_uint64(counts[start:stop]),
        }
        for start, stop in pairwise(bounds)
    ]
    return pa.RecordBatch.from_pylist(rows)


def _join_ngram_totals(
    exploded: DataFrame, counted: DataFrame | None, shards_by_level: list[int]
) -> DataFrame:
    """Look up the n-gram totals for each row of ``exploded`` in ``counted``, or in ``exploded`` if that is ``None``."""
    num_shards = shards_by_level[-1]
    remaining_levels = shards_by_level[1:]
    pools_per_shard = num_shards // shards_by_level[0]

    def partition_by_pool(
        df: DataFrame,
        pool_expr: str = f"shard * {pools_per_shard} + pmod(hash(block), {pools_per_shard})",
    ) -> DataFrame:
        return df.selectExpr("*", f"{pool_expr} AS pool").repartitionById(
            min(num_shards, _MAX_TASKS), "pool"
        )

    def merge_and_reshard(pool: pa.Table) -> pa.Table:
        return pa.table(
            _split_by_shard(
                pool["pool"][0].as_py().to_bytes(4),
                *_merge_ngram_counts(pool),
                remaining_levels[0],
            )
        )

    def aggregate_pools(pools: DataFrame) -> DataFrame:
        return _group_by_with_aliases(pools, "pool").applyInArrow(
            merge_and_reshard, _BLOCK_COUNTS_SCHEMA
        )

    # Spark reuses the exchange, so this table is shuffled once however often it is read.
    probe_df = partition_by_pool(exploded)
    if remaining_levels:
        totals = _join_ngram_totals(
            aggregate_pools(probe_df),
            None if counted is None else aggregate_pools(partition_by_pool(counted)),
            remaining_levels,
        )
        lookup_df = partition_by_pool(totals, "int(conv(hex(block), 16, 10))")
        join_fn = _join_pool_counts
    else:
        lookup_df = probe_df if counted is None else partition_by_pool(counted)
        join_fn = _join_shard_counts
    return (
        _group_by_with_aliases(probe_df, "pool")
        .cogroup(_group_by_with_aliases(lookup_df, "pool"))
        .applyInArrow(join_fn, _MATCHED_COUNTS_SCHEMA)
    )


def _pack_text_blocks(texts: DataFrame, model: StupidBackoff) -> DataFrame:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, doc_ids, lines in _iter_text_blocks(batches, model.block_bytes):
            doc_id_array = pa.array([doc_ids], pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "doc_ids": doc_id_array,
                    "lines": [zstandard.compress(lines)],
                }
            )

    return texts.mapInArrow(
        pack_blocks, "block binary, doc_ids array<bigint>, lines binary"
    )


def _join_shard_counts(exploded: pa.Table, counted: pa.Table) -> pa.Table:
    """Aggregate one shard of the count table and join each block's n-grams to it."""
    return _left_join_totals(exploded, *_merge_ngram_counts(counted))


def _join_pool_counts(exploded: pa.Table, matched: pa.Table) -> pa.Table:
    """Join the totals matched for a pool back to its source blocks."""
    return _left_join_totals(
        exploded, _merge_ngram_counts(exploded)[0], _concat_shard_totals(matched)
    )


def _left_join_totals(
    exploded: pa.Table, ngrams: np.ndarray, totals: np.ndarray
) -> pa.Table:
    # Prepend the lowest possible hash as a sentinel, so every binary search returns a valid index.
    ngrams = np.insert(ngrams, 0, 0)
    totals = np.insert(totals, 0, 0)
    matched_counts = []
    for deltas in exploded["ngrams"]:
        lookup_keys = _decompress_uint64(deltas).cumsum()
        indices = np.searchsorted(ngrams, lookup_keys, side="right") - 1
        matched_counts.append(
            _compress_uint64(totals[indices] * (ngrams[indices] == lookup_keys))
        )
    return exploded.select(["block", "shard"]).append_column(
        "counts", pa.array(matched_counts, pa.binary())
    )


def _merge_ngram_counts(counted: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts and return the distinct n-grams in ascending order with their totals."""
    ngrams = np.concatenate(
        [
            _EMPTY_UINT64_ARRAY,
            *(_decompress_uint64(deltas).cumsum() for deltas in counted["ngrams"]),
        ]
    )
    order = argsort_hashes(ngrams)
    ngrams = ngrams[order]
    counts = np.concatenate(
        [_EMPTY_UINT64_ARRAY, *map(_decompress_uint64, counted["counts"])]
    )[order]
    run_starts = np.flatnonzero(_changes(ngrams))
    return ngrams[run_starts], np.add.reduceat(counts, run_starts)


def _concat_shard_totals(matched: pa.Table) -> np.ndarray:
    return np.concatenate(
        list(map(_decompress_uint64, matched.sort_by("shard")["counts"]))
    )


def _score_block(
    block: pa.Table, matched: pa.Table, model: StupidBackoff, leave_one_out: bool
) -> pa.Table:
    if len(block) != 1 or not len(matched):
        raise ValueError("The documents changed between two reads. Store them first.")
    ngrams, ngrams_per_text, words_per_text = model.explode(
        zstandard.decompress(block["lines"][0].as_py())
    )
    order = argsort_hashes(ngrams)
    is_run_start = _changes(ngrams[order])
    del ngrams

    # The totals start with the empty n-gram, followed by the distinct n-grams in ascending order.
    totals = _concat_shard_totals(matched).view(np.int64)
    sorted_counts = totals[is_run_start.cumsum()]
    if leave_one_out:
        is_run_start |= _changes(
            np.repeat(np.arange(len(ngrams_per_text), dtype=np.int32), ngrams_per_text)[
                order
            ]
        )
        in_document_counts = _run_lengths(is_run_start)
        sorted_counts -= np.repeat(in_document_counts, in_document_counts)
    counts = np.empty_like(sorted_counts)
    counts[order] = sorted_counts

    score_inputs = list(
        zip(
            np.split(counts, np.cumsum(ngrams_per_text)[:-1]),
            words_per_text,
            totals[0] - words_per_text * leave_one_out,
        )
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": words_per_text,
            "n_unseen": [
                int(np.count_nonzero(text_counts[:num_words] == 0))
                for text_counts, num_words, _ in score_inputs
            ],
            "log10_score": [model.log10_score(*args) for args in score_inputs],
        }
    )


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    return np.append(np.ones(len(values[:1]), bool), values[1:] != values[:-1])


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(np.append(is_run_start, True)))


def _compress_uint64(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so that their leading zeros take almost no space."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_uint64(packed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<u8").ravel()
