"""Small synthetic inputs for testing the training-data operators."""

import random

import pyarrow.parquet as pq

from riskloom.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "kept digest salt content claim members text_hash repeats node component load registers n_shingles score toxic "
    "ids decoded n_tokens piece length offset shard block row stretch side own place moment period leaf count"
).split()

# Synthetic edge cases for tokenization and whitespace splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "It's  they'LL   we've\n\n\nend  ",
    "a  <|endoftext|> b<|endoftext|>\n<|startoftext|> c",
    "no\u00a0 break\u2003 em\u3000 wide\u0085 next\u1680 ogham\x1f unit\u2028 line",
    "e\u0301 \u0301e ΟΔΟΣ İi ǅ ß 😀 👩\u200d👩\u200d👧 日本語の 文 ２０ 3.14 \x00 \ufeff",
    "x" * 5_000,
    " " * 3_000 + "y",
]


def generate_text(seed, num_words, vocabulary=400):
    """Generate deterministic text from randomly chosen synthetic words."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    )


def make_edge_case_rows():
    """Return document rows with edge-case and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 40_000)]))
    return [
        *rows,
        (50, generate_text(2, 30)),
        (50, generate_text(2, 30)),
        (50, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (None, None),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a repartitioned DataFrame of IDs and texts, with extra columns that collide with internal names."""
    return with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)
    )


def read_stored_documents(data_dir):
    """Read ``(doc_id, text)`` pairs from the documents table in ``data_dir`` without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)
