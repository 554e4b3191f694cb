"""Test token counting and byte-level BPE against the reference tokenizer libraries."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.bpe import (
    BytePairEncoder,
    RankQueue,
    byte_level_boundaries,
    read_merge_ranks,
    encode_and_decode,
    with_decoded_bytes,
    with_token_ids,
)
from riskloom.llm.jobs import bpe_round_trip, document_token_counts
from riskloom.llm.spans import SpanEncoder, safe_boundaries, iter_span_batches
from riskloom.llm.token_counts import with_token_counts
from riskloom.llm.tokenizer_files import (
    BYTE_LEVEL_PATTERN,
    is_word_bounded_bpe,
    supports_span_encoding,
    broadcast_encoder,
    resolve_tokenizer_path,
)
from riskloom.session import session_settings
from riskloom.sources.tables import create_small_df, write_table
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_documents,
    collect_sorted_tuples,
)
from tests.support import get_executed_plan

FRAGMENTS = [
    *" \t\n\r\v\x1c\x85\xa0\u2003\u3000\u0301aZé9.'\"日😀“",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def ranks():
    return read_merge_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_batching_and_cache_eviction_preserve_token_ids(name):
    encode = load_reference_encoder(name)
    encoder = SpanEncoder(
        lambda texts: list(map(encode, texts)),
        safe_boundaries,
        batch_bytes=16,
        memo_bytes=2_000,
    )

    @HYPOTHESIS_SETTINGS
    @given(TEXTS)
    def check(texts):
        ids, lengths = encoder.ids(pa.array(["skipped", *texts])[1:])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths))[:-1]
        ] == list(map(encode, texts))

    check()


def test_long_text_is_split_into_evenly_sized_batches():
    texts = ["short", generate_text(1, 5_000), "", "z" * 3_000]
    batches = [
        "".join(spans.to_pylist())
        for spans, _ in iter_span_batches(pa.array(texts), 1_000, safe_boundaries)
    ]
    assert "".join(batches) == "".join(texts)
    assert (
        all(990 <= len(batch) <= 1_000 for batch in batches[:-2])
        and batches[-1] == texts[-1]
    )


def test_splitting_text_preserves_sentencepiece_ids(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    encoder = broadcast_encoder(spark, path)()
    assert is_word_bounded_bpe(model)
    fragments = [*FRAGMENTS, "\u2581", "<s>", "a b"]
    for text in (
        "".join(random.Random(seed).choices(fragments, k=seed * 100))
        for seed in range(100)
    ):
        assert encoder.ids(pa.array([text]))[0].tolist() == model.encode(text)


def test_span_encoding_is_unsupported_with_prefix_space_or_no_pre_tokenizer():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    assert supports_span_encoding(tokenizer_config)
    assert supports_span_encoding(
        json.loads(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text())
    )
    assert not supports_span_encoding(
        tokenizer_config
        | {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": True}}
    )
    assert not supports_span_encoding(tokenizer_config | {"pre_tokenizer": None})


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference(spark, many_tasks, name):
    encode = load_reference_encoder(name)
    counts_df = with_token_counts(
        documents(spark, make_edge_case_rows()),
        resolve_tokenizer_path(name),
        batch_bytes=4_096,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == sort_rows(expected)


def test_token_count_job_avoids_shuffle_when_every_core_has_an_input_split(
    spark, tiny_dir, tmp_path
):
    encode = load_reference_encoder("byte_bpe_50k.json")
    counts_df = document_token_counts(spark, tiny_dir)
    expected_counts = [
        (doc_id, len(encode(text))) for doc_id, text in read_stored_documents(tiny_dir)
    ]
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_tokens", "over_limit"
    ) == sort_rows((*row, row[1] > 512) for row in expected_counts)
    write_table(
        documents(spark, list(enumerate(["text"] * 1_000)), 4 * os.cpu_count()),
        str(tmp_path),
        "documents",
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert "Exchange" not in get_executed_plan(
            document_token_counts(spark, str(tmp_path))
        )


def test_rank_queue_orders_by_rank_then_position():
    queue, popped = RankQueue(70_000), []
    for entry in [(70_000, 1), (256, 9), (256, 2), (255, 5)]:
        queue.push(*entry)
    for entry in queue.drain():
        popped.append(entry)
        if entry == (256, 2):
            queue.push(0, 7)
    assert popped == [(255, 5), (256, 2), (0, 7), (256, 9), (70_000, 1)]


def test_very_long_pre_token_merges_match_tiktoken(ranks, library_ids):
    encoder = BytePairEncoder(ranks)
    for text in (
        "a" * 50_001,
        "=" * 9_999,
        "".join(random.Random(1).choices("etaoinsé", k=100_000)),
    ):
        assert encoder.encode(text) == library_ids(text)


def test_splitting_at_word_boundaries_preserves_token_ids(ranks, library_ids):
    encode = BytePairEncoder(ranks).encode
    encoder = SpanEncoder(
        lambda texts: list(map(encode, texts)), byte_level_boundaries, batch_bytes=4_096
    )
    fragments = [
        *FRAGMENTS * 5,
        *map(chr, range(128)),
        *["'re", "'r", "'l", "e", "l"] * 5,
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(5_000)
    ]
    ids, lengths = encoder.ids(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths))[:-1]
    ] == list(map(library_ids, texts))


def test_word_is_single_span_regardless_of_trailing_punctuation():
    ((spans, _),) = iter_span_batches(
        pa.array([" word, word. word's wordé"]), 100, byte_level_boundaries
    )
    assert spans.to_pylist() == [" word", ",", " word", ".", " word", "'s", " wordé"]


def test_custom_split_pattern_is_applied_to_whole_texts(spark, ranks):
    pattern = r"[\s\S]{1,3}"
    rows = [(1, "together"), (2, "a, b. c d")]
    encode = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
    result_df = with_token_ids(documents(spark, rows), ranks, pattern)
    assert collect_sorted_tuples(result_df, "doc_id", "ids") == [
        (doc_id, encode(text)) for doc_id, text in rows
    ]


def test_unicode_pre_tokenization_matches_tiktoken(ranks, library_ids):
    characters = [
        chr(code)
        for code in [*range(0x3100), *range(0x3100, 0x34000, 7)]
        if not 0xD800 <= code < 0xE000
    ]
    encoder = BytePairEncoder(ranks)
    assert [
        c
        for c in characters
        if encoder.encode(text := f"{c}'s  {c}") != library_ids(text)
    ] == []


def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, many_tasks, ranks, library_ids
):
    result_df = with_decoded_bytes(
        with_token_ids(documents(spark, make_edge_case_rows()), ranks), ranks
    )
    expected = [
        (doc_id, library_ids(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "ids", "decoded") == sort_rows(
        expected
    )
    assert collect_sorted_tuples(
        encode_and_decode(documents(spark, make_edge_case_rows()), ranks)
    ) == sort_rows(expected)


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [[64], [], None, [64, None], [-1], [len(ranks)], [2**31 - 1]]
    decoded_df = with_decoded_bytes(
        create_small_df(spark, enumerate(id_lists), "n int, ids array<int>"), ranks
    )
    assert [row[1] for row in collect_sorted_tuples(decoded_df, "n", "decoded")] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_round_trip_job_encodes_once(spark, tiny_dir, library_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := library_ids(text)),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in read_stored_documents(tiny_dir)
    ]
    result_df = bpe_round_trip(spark, tiny_dir)
    assert (
        collect_sorted_tuples(result_df) == sort_rows(expected)
        and get_executed_plan(result_df).count("Arrow") == 1
    )


def test_empty_input_returns_empty_output(spark, ranks):
    empty_df = documents(spark, [])
    assert (
        with_token_counts(
            empty_df, resolve_tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )
    assert (
        with_decoded_bytes(with_token_ids(empty_df, ranks), ranks).collect()
        == encode_and_decode(empty_df, ranks).collect()
        == []
    )
