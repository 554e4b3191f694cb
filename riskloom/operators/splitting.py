"""Random splits, folds and samples of exact size.

Each row gets a pseudorandom sort key (the ``ticket`` column) derived from its unique key. A split is a range of sort
keys, and two passes over the key column find the range boundaries. The result is a plain SQL expression, so the table
is never sorted or shuffled, and a row's split does not depend on partitioning or row order.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.randomness import random_int64
from riskloom.functions.sql_text import literal
from riskloom.operators.ordering import over_clause
from riskloom.operators.reshaping import aggregate
from riskloom.sources.tables import collect_at_most

SPLIT_SEED = 42
FOLD_SEED = 1001
TEST_FRACTION = 0.2

IS_TRAINING = "data_split = 'train'"
IS_HOLDOUT = "data_split = 'test'"

MAX_STRATA = 64

# Sort keys are uniformly distributed, so their leading bits divide any table into evenly sized buckets.
_BUCKET_BITS = 12

SplitSizesFn = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


class SplitAssignment(NamedTuple):
    """The SQL expression for each row's split number (``part``) and the number of rows counted (``rows``)."""

    part: str
    rows: int


def assign_random_splits(
    df: DataFrame,
    key: str,
    sizes_fn: SplitSizesFn,
    seed: int,
    salt: str,
    stratum: str = "0",
) -> SplitAssignment:
    """Randomly assign the rows of each stratum to splits numbered from 1.

    ``sizes_fn`` takes the row count per stratum and returns each stratum's split sizes. If it omits a stratum, all
    rows of that stratum are assigned to split 1.
    """
    sort_key = random_int64(key, seed, salt)
    sort_keys_df = df.selectExpr(
        f"{stratum} AS stratum", f"{sort_key} AS ticket"
    ).filter("stratum IS NOT NULL")
    sort_keys_df = sort_keys_df.selectExpr(
        "*", f"shiftright(ticket, {64 - _BUCKET_BITS}) AS bucket"
    )
    bucket_sizes = defaultdict(dict)
    bucket_counts_df = aggregate(
        sort_keys_df, ["stratum", "bucket"], "count(*) AS size"
    )
    for value, bucket, size in sorted(
        collect_at_most(
            bucket_counts_df, MAX_STRATA << _BUCKET_BITS, "strata and buckets"
        )
    ):
        bucket_sizes[value][bucket] = size

    counts = {value: sum(buckets.values()) for value, buckets in bucket_sizes.items()}
    boundary_ranks = {
        value: list(accumulate(split_sizes[:-1]))
        for value, split_sizes in sizes_fn(counts).items()
    }
    boundary_keys = _get_sort_keys_at_ranks(sort_keys_df, bucket_sizes, boundary_ranks)
    cases = []
    for value, ranks in boundary_ranks.items():
        boundary_checks = [
            f"int({sort_key} > {literal(boundary_keys[value, rank])})" if rank else "1"
            for rank in ranks
        ]
        cases.append(
            f"WHEN {literal(value)} THEN {' + '.join(['1', *boundary_checks])}"
        )
    return SplitAssignment(
        f"CASE {stratum} {' '.join(cases)} ELSE 1 END" if cases else "1",
        sum(counts.values()),
    )


def _get_sort_keys_at_ranks(
    sort_keys_df: DataFrame,
    bucket_sizes: Mapping[int, Mapping[int, int]],
    ranks: Mapping[int, Sequence[int]],
) -> dict[tuple[int, int], int]:
    """Return each stratum's sort key at each requested rank above 0. Only buckets containing such a rank are sorted."""
    targets = {}
    for stratum, stratum_ranks in ranks.items():
        buckets = list(bucket_sizes[stratum])
        offsets = [0, *accumulate(bucket_sizes[stratum].values())]
        for rank in filter(None, stratum_ranks):
            index = bisect_left(offsets, rank) - 1
            targets[stratum, buckets[index], rank - offsets[index]] = (stratum, rank)
    if not targets:
        return {}
    matched_df = (
        sort_keys_df.filter(
            f"bucket IN ({', '.join(literal(bucket) for _, bucket, _ in targets)})"
        )
        .selectExpr(
            "*",
            f"row_number() {over_clause(['stratum', 'bucket'], ['ticket'])} AS place",
        )
        .filter(
            " OR ".join(
                "(stratum = {} AND bucket = {} AND place = {})".format(
                    *map(literal, target)
                )
                for target in targets
            )
        )
    )
    return {
        targets[row.stratum, row.bucket, row.place]: row.ticket
        for row in matched_df.collect()
    }


def with_holdout_split(
    df: DataFrame,
    key: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``data_split``: ``test`` for ceil(test_fraction * row count) random rows and ``train`` for the rest."""

    def get_split_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        test_sizes = {
            stratum: math.ceil(count * Fraction(str(test_fraction)))
            for stratum, count in counts.items()
        }
        return {
            stratum: [size, counts[stratum] - size]
            for stratum, size in test_sizes.items()
        }

    split_expr = assign_random_splits(df, key, get_split_sizes, seed, "holdout").part
    return df.selectExpr("*", f"IF({split_expr} = 1, 'test', 'train') AS data_split")


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(IS_TRAINING)


def filter_holdout_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the holdout (test) split."""
    return df.filter(IS_HOLDOUT)


def assign_folds(
    df: DataFrame,
    key: str,
    num_folds: int,
    stratify_by: str | None = None,
    seed: int = FOLD_SEED,
) -> SplitAssignment:
    """Assign rows to folds numbered from 1. Sizes differ by at most one, overall and per ``stratify_by`` class."""

    def get_fold_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        # Distribute each class's remainder round-robin, starting from the fold where the previous class stopped.
        return {
            stratum: [
                count // num_folds + ((fold - offset) % num_folds < count % num_folds)
                for fold in range(num_folds)
            ]
            for (stratum, count), offset in zip(
                counts.items(), accumulate(counts.values(), initial=0)
            )
        }

    return assign_random_splits(
        df, key, get_fold_sizes, seed, "folds", stratify_by or "0"
    )


def with_folds(
    df: DataFrame,
    key: str,
    num_folds: int,
    stratify_by: str | None = None,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Add a ``fold`` column using :func:`assign_folds`."""
    return df.selectExpr(
        "*", f"{assign_folds(df, key, num_folds, stratify_by, seed).part} AS fold"
    )
