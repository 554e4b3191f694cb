"""Skew-resistant lag and lead that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.operators.ordering import over_clause
from riskloom.operators.reshaping import aggregate


def with_adjacent_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    bucket_expr: str,
) -> DataFrame:
    """Add ``previous`` and ``next``: structs of the adjacent rows' ``order_by`` columns, null at group boundaries.

    ``bucket_expr`` must be non-decreasing in the sort order. It splits each group into buckets that are sorted
    separately, with the null bucket last. Each bucket receives a copy of the last row of the previous bucket and the
    first row of the next one.
    """
    bucket_keys = [*partition_by, "stretch"]
    bucketed_df = df.selectExpr(
        "*",
        f"{bucket_expr} AS stretch",
        f"struct({', '.join(order_by)}) AS own",
        "0 AS side",
    )
    group_window = over_clause(partition_by, ["stretch NULLS LAST"])
    boundary_df = (
        aggregate(bucketed_df, bucket_keys, "min(own) AS first", "max(own) AS last")
        .selectExpr(
            *bucket_keys,
            f"lag(last) {group_window} AS before",
            f"lead(first) {group_window} AS after",
        )
        .selectExpr(*bucket_keys, "stack(2, -1, before, 1, after) AS (side, own)")
        .filter("own IS NOT NULL")
    )
    bucket_window = over_clause(bucket_keys, ["side", "own"])
    return (
        bucketed_df.unionByName(boundary_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"lag(own) {bucket_window} AS previous",
            f"lead(own) {bucket_window} AS next",
        )
        .filter("side = 0")
        .drop("stretch", "own", "side")
    )
