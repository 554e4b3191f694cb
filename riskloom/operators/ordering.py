"""Running totals, ranks and top-N rows per group, without sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import quoted
from riskloom.operators.joins import join_lookup
from riskloom.operators.reshaping import aggregate, unpivot_by_position
from riskloom.workspace import checkpoint_df

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over_clause(
    by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the SQL ``OVER`` clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def sum_preceding_sql(
    value_expr: str, by: Sequence[str], order_by: Sequence[str]
) -> str:
    """Return a window expression that sums a group's preceding rows. Use only for groups of bounded size."""
    return f"coalesce(sum({value_expr}) {over_clause(by, order_by, _PRECEDING_ROWS_FRAME)}, 0)"


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<name>_before``, the sum over the group's preceding rows, and ``<name>_total`` for each of ``sum_cols``.

    The table is range-partitioned, so a large group spans many partitions of similar size. Each partition is summed
    independently and then offset by the preceding partitions. Only the first and last group in a partition can cross
    its boundaries, which limits the broadcast offsets to two rows per partition.

    ``order_by`` lists column names, sorted ascending. Tied rows stay in one partition, so aggregate equal values first
    or end the ordering with a unique column.
    """
    # Range boundaries are sampled, so checkpoint to fix the partitioning before it is read twice.
    partitioned_df = checkpoint_df(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_slice"]
    offsets_df = (
        aggregate(
            partitioned_df,
            partition_keys,
            *[f"sum({name}) AS {name}" for name in sum_cols],
        )
        .selectExpr(
            *partition_keys,
            f"count(*) {over_clause(by)} AS _slices",
            *[
                f"{sum_preceding_sql(name, by, ['_slice'])} AS _{name}_earlier"
                for name in sum_cols
            ],
            *[
                f"sum({name}) {over_clause(by)} AS _{name}_everywhere"
                for name in sum_cols
            ],
        )
        .filter("_slices > 1")
    )
    return join_lookup(
        partitioned_df, F.broadcast(offsets_df), partition_keys
    ).selectExpr(
        *map(quoted, df.columns),
        *[
            f"{sum_preceding_sql(name, partition_keys, order_by)} + coalesce(_{name}_earlier, 0) AS {name}_before"
            for name in sum_cols
        ],
        *[
            f"coalesce(_{name}_everywhere, sum({name}) {over_clause(partition_keys)}) AS {name}_total"
            for name in sum_cols
        ],
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, ascending by ``order_by``. Scales to groups of any size."""
    cumulative_df = with_running_totals(
        df.selectExpr("*", "1L AS _row"), by, order_by, ["_row"]
    )
    return cumulative_df.selectExpr(
        *map(quoted, df.columns), f"_row_before + 1 AS {output_col}"
    )


def with_average_ranks(
    df: DataFrame, by: Sequence[str], key: str, rank_exprs: Mapping[str, str]
) -> DataFrame:
    """Add a 1-based, ascending rank column within each group for every entry in ``rank_exprs``.

    Tied rows get their average rank, and nulls get a null rank. ``key`` identifies a row within its group.
    ``df`` is scanned more than once.
    """
    values_df = unpivot_by_position(
        df, [f"double({expr})" for expr in rank_exprs.values()], [*by, key]
    ).filter("value IS NOT NULL")
    group_cols = [*by, "position"]
    value_counts_df = aggregate(values_df, [*group_cols, "value"], "count(*) AS tied")
    ranks_df = with_running_totals(
        value_counts_df, group_cols, ["value"], ["tied"]
    ).selectExpr(*group_cols, "value", "tied_before + (tied + 1) / 2 AS rank")
    pivoted_df = aggregate(
        join_lookup(values_df, ranks_df, [*group_cols, "value"]),
        [*by, key],
        *[
            f"max(IF(position = {position}, rank, NULL)) AS {name}"
            for position, name in enumerate(rank_exprs)
        ],
    )
    return join_lookup(df, pivoted_df, [*by, key])


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the window group limit in every task before the shuffle, so skewed groups are truncated early.
    """
    return df.selectExpr(
        "*", f"row_number() {over_clause(by, order_by)} AS {rank_col}"
    ).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def head_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, nulls last, numbered in ``row_position``.

    Sorting by every column makes the result deterministic regardless of how the table is stored.
    """
    columns = [quoted(name) for name in df.columns]
    head_df = df.orderBy(*map(F.asc_nulls_last, columns)).limit(n)
    row_number_expr = (
        f"row_number() {over_clause([], [f'{name} NULLS LAST' for name in columns])}"
    )
    return head_df.selectExpr(f"bigint({row_number_expr}) AS row_position", "*")
