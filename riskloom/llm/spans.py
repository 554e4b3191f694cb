"""Tokenize texts in size-bounded batches, splitting them into spans at safe boundaries and caching each span's tokens.

A *safe boundary* is the position before ASCII whitespace that follows a non-whitespace character. Tokenizers with the
usual pre-tokenization patterns never merge across it, so encoding the spans gives the same tokens as the full text.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.tasks import lengths_to_offsets, slice_by_bytes

BATCH_BYTES = 4 << 20
MAX_CACHE_BYTES = 80 << 20

# Keep each tokenizer call small: its internal objects use about 100x the memory of the input text.
_BYTES_PER_CALL = 16 << 10

EncodeFn = Callable[[list[str]], list[list[int]]]

# Maps UTF-8 bytes to a boolean mask that is True where the text can be split before that byte.
BoundaryFn = Callable[[np.ndarray], np.ndarray]


def safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are preceded by a safe boundary."""
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    is_safe = np.zeros(len(data), bool)
    is_safe[1:] = is_whitespace[1:] & ~is_whitespace[:-1]
    # All non-ASCII whitespace starts with byte C2, E1, E2 or E3, so never split after a character that does.
    is_safe[2:] &= data[:-2] != 0xC2
    is_safe[3:] &= data[:-3] - np.uint8(0xE1) > 0xE3 - 0xE1
    return is_safe


def no_boundaries(data: np.ndarray) -> np.ndarray:
    """Return an all-False mask, so texts are never split."""
    return np.zeros(len(data), bool)


def iter_span_batches(
    texts: pa.Array, batch_bytes: int, boundary_fn: BoundaryFn
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield ``(spans, offsets)`` per batch. The offsets are each text's first span index, then the total span count.

    A long text can cover several batches. A batch exceeds ``batch_bytes`` only if a single span does.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    start = offsets[0]
    end = offsets[-1]
    window_bytes = batch_bytes
    while start < end:
        data = np.frombuffer(data_buffer, np.uint8)[
            start : min(start + window_bytes, end)
        ]
        text_offsets = offsets - start
        is_boundary = np.append(boundary_fn(data), False)
        is_boundary[text_offsets[text_offsets <= len(data)].clip(0)] = True
        span_offsets = np.flatnonzero(is_boundary)
        if len(span_offsets) == 1:
            window_bytes *= 2
            continue
        spans = pa.LargeStringArray.from_buffers(
            len(span_offsets) - 1, pa.py_buffer(span_offsets), pa.py_buffer(data)
        )
        yield spans, np.searchsorted(
            span_offsets, text_offsets.clip(0, span_offsets[-1])
        )
        start = start + span_offsets[-1]
        window_bytes = batch_bytes


class SpanEncoder:
    """Applies an encoding function to Arrow arrays of non-null texts, caching the token ids of recent spans."""

    def __init__(
        self,
        encode_fn: EncodeFn,
        boundary_fn: BoundaryFn,
        batch_bytes: int = BATCH_BYTES,
        memo_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode = encode_fn
        self._cut = boundary_fn
        self._batch_bytes = batch_bytes
        self._memo_bytes = memo_bytes
        self._forget()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its full sequence of token ids."""
        token_counts = np.zeros(len(texts), np.int64)
        for _, batch_counts in self._batches(texts):
            token_counts += batch_counts
        return token_counts

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        id_chunks = [np.empty(0, np.int32)]
        token_counts = np.zeros(len(texts), np.int64)
        for cache_indices, batch_counts in self._batches(texts):
            id_chunks.append(self._ids.take(cache_indices).flatten().to_numpy())
            token_counts += batch_counts
        return np.concatenate(id_chunks), token_counts

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield row slices with about ``batch_bytes`` of ``text`` each, along with the result of :meth:`ids`."""
        for batch in batches:
            # Leave headroom: the last text in a slice overshoots the limit but should still fit in the same batch.
            for row_slice in slice_by_bytes(
                batch["text"], self._batch_bytes * 15 // 16
            ):
                yield batch[row_slice], *self.ids(batch["text"][row_slice])

    def _batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each batch, yield the cache index of every span and the number of tokens the batch adds to each text."""
        for spans, first_span_indices in iter_span_batches(
            texts, self._batch_bytes, self._cut
        ):
            dict_encoded = spans.dictionary_encode()
            cache_indices = self._slots(dict_encoded.dictionary)[
                dict_encoded.indices.to_numpy()
            ]
            token_offsets = lengths_to_offsets(
                self._ids.value_lengths().to_numpy()[cache_indices]
            )
            yield cache_indices, np.diff(token_offsets[first_span_indices])

    def _slots(self, unique_spans: pa.Array) -> np.ndarray:
        if self._spans.nbytes + self._ids.nbytes > self._memo_bytes:
            self._forget()
        cache_indices = np.full(len(unique_spans), -1, np.int32)
        hits = pc.index_in(self._spans, value_set=unique_spans)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._spans) + np.arange(len(misses))
        self._remember(unique_spans.take(misses))
        return cache_indices

    def _remember(self, spans: pa.Array) -> None:
        id_chunks = [self._ids]
        for span_slice in slice_by_bytes(spans, _BYTES_PER_CALL):
            encoded = self._encode(
                spans[span_slice].to_numpy(zero_copy_only=False).tolist()
            )
            offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
            id_chunks.append(
                pa.ListArray.from_arrays(
                    offsets, np.fromiter(chain.from_iterable(encoded), np.int32)
                )
            )
        self._spans, self._ids = pa.concat_arrays(
            [self._spans, spans]
        ), pa.concat_arrays(id_chunks)
        # Arrow's memory pool would otherwise retain the old cache buffers, which are too small to reuse.
        pa.default_memory_pool().release_unused()

    def _forget(self) -> None:
        self._spans, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )
