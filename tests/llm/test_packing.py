import math
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm.jobs import packed_documents
from riskloom.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from riskloom.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_documents,
    collect_sorted_tuples,
)
from tests.support import as_pandas

TOKENIZER_FILE = "word_bpe_49k.json"


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(
                chunk := ids[start : start + capacity]
            ), chunk.tobytes()


def assert_contiguous(packed_pdf, capacity):
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets - packed_pdf["length"] == packed_pdf["offset"]
    ).all() and end_offsets.max() <= capacity


def test_packer_selects_best_fit_bin_and_closes_fullest_first():
    packer = BestFitPacker(capacity=10, open_bins=2)
    # The third item closes bin 0, whose remaining capacity of 2 would otherwise fit the fourth item.
    assert [packer.place(length) for length in (8, 6, 7, 2, 4, 1)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
        (2, 9),
    ]
    for length in (0, 11):
        with pytest.raises(ValueError):
            packer.place(length)


def test_bitset_lookup_matches_linear_scan_of_open_bins():
    packer, free_capacities = BestFitPacker(100, 5), []
    for length in random.Random(1).choices(range(1, 101), k=3_000):
        best_fit = min(
            (free for free in free_capacities if free >= length), default=100
        )
        if best_fit < 100 or len(free_capacities) == 5:
            free_capacities.remove(best_fit if best_fit < 100 else min(free_capacities))
        free_capacities += [best_fit - length] if best_fit > length else []
        assert packer.place(length)[1] == 100 - best_fit


def test_edge_case_rows_round_trip_through_packed_sequences(spark, many_tasks):
    rows = (
        make_edge_case_rows()
        + [(60, "a " * 63), (61, "a " * 64)]
        + [(70, generate_text(1, 9))] * 80
    )
    chunks_df = chunk_documents(
        documents(spark, rows),
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=1,
        capacity=64,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'x' AS shard", "'x' AS row", "'x' AS offset"),
        64,
        4,
        500,
    )
    assert collect_sorted_tuples(packed_df, *chunks_df.columns) == sort_rows(
        expected_chunks(rows, 64)
    )
    assert_contiguous(as_pandas(packed_df), 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_empty_input_returns_no_sequences(spark):
    chunks_df = chunk_documents(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE), 1, 64
    )
    assert assemble_sequences(pack_chunks(chunks_df, 64)).collect() == []


def test_job_sequence_count_is_within_one_percent_of_lower_bound(spark, small_dir):
    packed_df = packed_documents(spark, small_dir)
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(read_stored_documents(small_dir), 4_096)
    ]
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert_contiguous(packed_pdf := as_pandas(packed_df), 4_096)
    assert packed_pdf["sequence_id"].nunique() <= 1.01 * math.ceil(
        packed_pdf["length"].sum() / 4_096
    )
