"""Parallel reader for CSV files with newlines in quoted fields. Spark's multiline reader uses one task per file.

A newline terminates a record if and only if an even number of quotes precedes it. A first pass counts the quotes in
each input split to determine whether the split starts inside a quoted field. Each task then parses its complete
records. The few records that span split boundaries are reassembled separately.
"""

import io
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.ordering import over_clause, sum_preceding_sql
from riskloom.operators.reshaping import aggregate
from riskloom.sources.tables import collect_at_most

# Only splits that start inside a quoted field are collected, so this limit is enough for petabytes of input.
_MAX_MISALIGNED_SPLITS = 1_000_000

# (file path hash, start offset of the split)
Split = tuple[int, int]


def read_text_fields(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read UTF-8 CSV files that share ``header`` as string columns. Quoting must follow RFC 4180."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "binary(value) AS line",
    )
    misaligned_splits = _find_misaligned_splits(lines_df, path)
    schema = ", ".join(f"field_{index} string" for index in range(len(header)))

    def parse_complete_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (_, start), chunk_index, is_complete, text in _iter_chunks(
            batches, misaligned_splits
        ):
            if is_complete:
                yield from _parse_csv_records(
                    text, header, starts_file=(start, chunk_index) == (0, 0)
                )

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, start), chunk_index, is_complete, text in _iter_chunks(
            batches, misaligned_splits
        ):
            if not is_complete:
                yield pa.record_batch(
                    {
                        "file": [file],
                        "start": [start],
                        "place": [chunk_index],
                        "text": [text],
                    }
                )

    def parse_fragments(fragments: pa.Table) -> pa.Table:
        rows = sorted(
            zip(*fragments.select(["start", "place", "text"]).to_pydict().values())
        )
        text = b"\n".join(text for *_, text in rows)
        return pa.Table.from_batches(
            _parse_csv_records(text, header, starts_file=rows[0][:2] == (0, 0)),
            _build_text_schema(header),
        )

    records_df = lines_df.mapInArrow(parse_complete_records, schema)
    if misaligned_splits:
        fragments_df = lines_df.mapInArrow(
            extract_fragments, "file bigint, start bigint, place bigint, text binary"
        )
        records_df = records_df.union(
            fragments_df.groupBy("file").applyInArrow(parse_fragments, schema)
        )
    return records_df.toDF(*header)


def _find_misaligned_splits(lines_df: DataFrame, path: str) -> frozenset[Split]:
    quote_count_expr = """sum(octet_length(line) - octet_length(replace(string(line), '"'))) AS quotes"""
    parity_df = aggregate(lines_df, ["file", "start"], quote_count_expr).selectExpr(
        "file",
        "start",
        f"{sum_preceding_sql('quotes', ['file'], ['start'])} % 2 = 1 AS inside",
        f"sum(quotes) {over_clause(['file'])} % 2 = 1 AS unclosed",
    )
    rows = collect_at_most(
        parity_df.filter("inside OR unclosed"),
        _MAX_MISALIGNED_SPLITS,
        "splits that start inside a field",
    )
    if any(row.unclosed for row in rows):
        raise ValueError(
            f"{path} has an unpaired quote. If no field holds a line break, read it line by line."
        )
    return frozenset((row.file, row.start) for row in rows)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], misaligned_splits: Collection[Split]
) -> Iterator[tuple[Split, int, bool, bytes]]:
    """Yield ``(split, chunk_index, is_complete, text)`` per chunk of lines. Complete chunks have no partial records."""
    for split, group in groupby(_group_lines_by_split(batches), lambda item: item[0]):
        for chunk_index, chunk in enumerate(
            _chunk_at_record_boundaries(
                (lines for _, lines in group), split in misaligned_splits
            )
        ):
            yield split, chunk_index, *chunk


def _group_lines_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, pa.Array]]:
    for batch in filter(len, batches):
        files = batch["file"].to_numpy()
        offsets = batch["start"].to_numpy()
        boundaries = (
            np.flatnonzero((files[1:] != files[:-1]) | (offsets[1:] != offsets[:-1]))
            + 1
        )
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (int(files[start]), int(offsets[start])), batch["line"][start:stop]


def _chunk_at_record_boundaries(
    line_arrays: Iterable[pa.Array], starts_in_quotes: bool
) -> Iterator[tuple[bool, bytes]]:
    """Yield ``(is_complete, text)`` for one split: any leading fragment, complete records, any trailing fragment."""
    pending, quote_count = [], int(starts_in_quotes)
    for lines in line_arrays:
        cumulative_quotes = quote_count + np.cumsum(
            pc.count_substring(lines, '"').to_numpy()
        )
        quote_count = cumulative_quotes[-1]
        record_ends = (np.flatnonzero(cumulative_quotes % 2 == 0) + 1).tolist()
        offset = 0
        for end in sorted({*record_ends[: int(starts_in_quotes)], *record_ends[-1:]}):
            yield not starts_in_quotes, _join_lines([*pending, lines[offset:end]])
            pending, starts_in_quotes, offset = [], False, end
        pending += [lines[offset:]] if offset < len(lines) else []
    if pending:
        yield False, _join_lines(pending)


def _join_lines(line_arrays: Sequence[pa.Array]) -> bytes:
    lines = pa.concat_arrays(line_arrays).cast(pa.binary())
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), b"\n")[
        0
    ].as_py()


def _build_text_schema(header: Sequence[str]) -> pa.Schema:
    return pa.schema([(f"field_{index}", pa.string()) for index in range(len(header))])


def _parse_csv_records(
    text: bytes, header: Sequence[str], starts_file: bool
) -> list[pa.RecordBatch]:
    schema = _build_text_schema(header)
    # Prepend a blank line so the parser does not treat a record's leading U+FEFF as a byte order mark.
    table = csv.read_csv(
        io.BytesIO(b"\n" + text + b"\n"),
        csv.ReadOptions(
            column_names=schema.names, use_threads=False, block_size=len(text) + 2
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(column_types=schema),
    )
    if starts_file:
        actual_header = [column[0].as_py().lower() for column in table.columns]
        if any(
            name not in ("", expected.lower())
            for name, expected in zip(actual_header, header)
        ):
            raise ValueError(
                f"A file has the header {actual_header}, and another {list(header)}."
            )
    return table[int(starts_file) :].to_batches()
