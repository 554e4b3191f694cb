"""Byte-level BPE encoding and decoding from a merge ranks file.

The symbols of a pre-token form a linked list. Candidate merges are stored in a bucket queue keyed by rank, and a
two-level bitmap finds the lowest rank in a fixed number of steps. A 1 MB pre-token therefore takes about as long as
1 MB of short ones, whereas rescanning for the best pair would take quadratic time.
"""

import base64
import re
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from riskloom.llm.documents import select_id_and_text, text_or_empty
from riskloom.llm.spans import SpanEncoder, no_boundaries, safe_boundaries
from riskloom.llm.tasks import lengths_to_offsets, cache_per_worker
from riskloom.llm.tokenizer_files import BYTE_LEVEL_PATTERN, read_tokenizer_file

_WORD_SHIFT = 8
_WORD_MASK = (1 << _WORD_SHIFT) - 1
_DECODE_BATCH_ROWS = 512

# Fast path: most spans have this form, which is a single match of the byte-level pattern.
_ASCII_WORD_PATTERN = re.compile(" ?[A-Za-z]+")


class RankQueue:
    """Bucket queue of positions by merge rank. Bitmap words mark non-empty buckets; a summary marks non-zero words."""

    def __init__(self, max_rank: int):
        self._buckets: dict[int, list[int]] = {}
        self._words = [0] * ((max_rank >> _WORD_SHIFT) + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue a candidate merge."""
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._buckets[rank] = [position]
            self._words[rank >> _WORD_SHIFT] |= 1 << (rank & _WORD_MASK)
            self._summary |= 1 << (rank >> _WORD_SHIFT)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop entries in ascending (rank, position) order, including those pushed during iteration."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            word_index = (summary & -summary).bit_length() - 1
            word = words[word_index]
            lowest_bit = word & -word
            rank = (word_index << _WORD_SHIFT) + lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[word_index] = word ^ lowest_bit
                if word == lowest_bit:
                    self._summary = summary & (summary - 1)
            yield rank, position


class BytePairEncoder:
    """Encodes each match of the split pattern independently. A token's id is its rank; there are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = BYTE_LEVEL_PATTERN):
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()))
        # This engine uses the same Unicode tables as tiktoken; the regex package matches thousands of newer letters.
        self._split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self._is_byte_level = pattern == BYTE_LEVEL_PATTERN

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids."""
        ids = []
        for match in self._matches(text):
            token_id = self._ranks.get(pre_token := match.encode())
            ids += self._merge(pre_token) if token_id is None else [token_id]
        return ids

    def _matches(self, text: str) -> list[str]:
        if self._is_byte_level and _ASCII_WORD_PATTERN.fullmatch(text):
            return [text]
        return [match for match, _ in self._split(text)]

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE merges. Symbols are indexed by start offset; ``pair_ranks`` ranks each one merged with the next."""
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(data)
        prev_starts = list(range(-1, size - 1))
        next_starts = list(range(1, size + 1))
        pair_ranks = [None] * size
        for left in range(size - 1):
            if (rank := get_rank(data[left : left + 2])) is not None:
                pair_ranks[left] = rank
                push(rank, left)

        for rank, left in self._queue.drain():
            if pair_ranks[left] != rank:
                continue
            right = next_starts[left]
            end = next_starts[left] = next_starts[right]
            pair_ranks[left] = pair_ranks[right] = None
            if end < size:
                prev_starts[end] = left
                rank = pair_ranks[left] = get_rank(data[left : next_starts[end]])
                if rank is not None:
                    push(rank, left)
            if left:
                prev = prev_starts[left]
                rank = pair_ranks[prev] = get_rank(data[prev:end])
                if rank is not None:
                    push(rank, prev)

        ids, left = [], 0
        while left < size:
            ids.append(get_rank(data[left : next_starts[left]]))
            left = next_starts[left]
        return ids


def byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the safe boundaries plus those where an ASCII letter is followed by an ASCII non-letter.

    No match of the byte-level pattern continues from a letter to a non-letter. Splitting there means a word is
    encoded only once, regardless of the punctuation that follows it.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) <= ord("z") - ord("a")
    is_boundary = safe_boundaries(data)
    is_boundary[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_boundary


def read_merge_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one Base64-encoded token and its rank per line. All 256 single bytes must be tokens."""
    lines = filter(None, map(bytes.split, read_tokenizer_file(path).splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} has no token for some bytes.")
    return ranks


def with_token_ids(
    documents_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = BYTE_LEVEL_PATTERN,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text. Null or empty text gives an empty array."""
    get_encoder = cache_per_worker(
        documents_df.sparkSession, partial(_build_span_encoder, pattern=pattern), ranks
    )

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, lengths = get_encoder().ids(texts)
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)

    # Mark the UDF nondeterministic so Catalyst does not inline it into every expression that uses the ids.
    return documents_df.withColumn("ids", encode.asNondeterministic()(text_or_empty()))


def with_decoded_bytes(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``ids``. It is null if ``ids`` is null or has a null or unknown id."""
    get_decode_table = cache_per_worker(df.sparkSession, _build_decode_table, ranks)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        batch_starts = range(0, max(len(ids), 1), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [
                _decode_token_ids(
                    ids.slice(start, _DECODE_BATCH_ROWS), get_decode_table()
                )
                for start in batch_starts
            ]
        )

    return df.withColumn("decoded", decode("ids"))


def encode_and_decode(
    documents_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = BYTE_LEVEL_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, the token ``ids`` and the bytes ``decoded`` from those ids for every document.

    Equivalent to :func:`with_token_ids` followed by :func:`with_decoded_bytes`, but each task needs only one Python
    worker and holds the ids of only a few megabytes of text in memory.
    """
    get_encoder = cache_per_worker(
        documents_df.sparkSession, partial(_build_span_encoder, pattern=pattern), ranks
    )
    get_decode_table = cache_per_worker(
        documents_df.sparkSession, _build_decode_table, ranks
    )

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, lengths in get_encoder().encode_batches(batches):
            id_lists = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": id_lists,
                    "decoded": _decode_token_ids(id_lists, get_decode_table()),
                }
            )

    return select_id_and_text(documents_df).mapInArrow(
        round_trip_batches, "doc_id bigint, ids array<int>, decoded binary"
    )


def _build_span_encoder(ranks: Mapping[bytes, int], pattern: str) -> SpanEncoder:
    encode = BytePairEncoder(ranks, pattern).encode
    find_boundaries = (
        byte_level_boundaries if pattern == BYTE_LEVEL_PATTERN else no_boundaries
    )
    return SpanEncoder(lambda texts: list(map(encode, texts)), find_boundaries)


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an array of token bytes indexed by id, with a trailing null for out-of-range ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _decode_token_ids(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = np.minimum(
        id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64),
        len(decode_table) - 1,
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, decode_table.take(ids), mask=id_lists.is_null()
        ),
        b"",
    )
