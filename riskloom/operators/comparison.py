"""Compare new data with reference data: column-level drift and row-level peer comparison."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import present
from riskloom.functions.sql_text import literal, literal_at_sql, quoted
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.reshaping import (
    aggregate,
    aggregate_by_position,
    unpivot_by_position,
    unpivot_numeric_columns,
    union_by_name,
    get_string_columns,
    with_expressions,
)


def compute_column_drift(
    reference_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    clean: Callable[[str], str] = present,
) -> DataFrame:
    """Return each column's ``kind``, its missing rate in both tables and the ``distance`` between its distributions.

    The distance is Kolmogorov-Smirnov for numeric columns and total variation for string columns. Both are exact and
    lie between 0 and 1. ``clean`` determines which numeric values are treated as missing.
    """
    string_cols = [name for name in columns if name in get_string_columns(new_df)]
    numeric_cols = [name for name in columns if name not in string_cols]
    reports = []
    if numeric_cols:
        counts_df = _compare_value_counts(
            *(
                unpivot_numeric_columns(df, numeric_cols, clean=clean)
                for df in (reference_df, new_df)
            )
        )
        cumulative_df = with_running_totals(
            counts_df, ["position"], ["value"], ["past", "new"]
        )
        diff_expr = "try_divide(past_before + past, past_total) - try_divide(new_before + new, new_total)"
        reports.append(
            _build_drift_report(
                cumulative_df, numeric_cols, "numeric", f"max(abs({diff_expr}))"
            )
        )
    if string_cols:
        counts_df = _compare_value_counts(
            *(
                unpivot_by_position(df, list(map(quoted, string_cols)))
                for df in (reference_df, new_df)
            )
        )
        totals_df = aggregate(
            counts_df, ["position"], "sum(past) AS past_total", "sum(new) AS new_total"
        )
        diff_expr = "try_divide(past, past_total) - try_divide(new, new_total)"
        distance_expr = f"IF(sum(abs({diff_expr})) > 2, 1, sum(abs({diff_expr})) / 2)"
        reports.append(
            _build_drift_report(
                counts_df.join(F.broadcast(totals_df), "position"),
                string_cols,
                "text",
                distance_expr,
            )
        )
    return union_by_name(reports)


def _compare_value_counts(reference_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each table's rows per column and value. The ``past`` and ``new`` counts exclude nulls."""
    combined_df = union_by_name(
        [
            reference_df.selectExpr("*", "0 AS is_new"),
            new_df.selectExpr("*", "1 AS is_new"),
        ]
    )
    counts_df = aggregate(
        combined_df,
        ["position", "value"],
        "sum(1 - is_new) AS past_rows",
        "sum(is_new) AS new_rows",
    )
    return counts_df.selectExpr(
        "*",
        "IF(value IS NULL, 0, past_rows) AS past",
        "IF(value IS NULL, 0, new_rows) AS new",
    )


def _build_drift_report(
    counts_df: DataFrame, columns: Sequence[str], kind: str, distance_expr: str
) -> DataFrame:
    stats_df = aggregate_by_position(
        counts_df,
        columns,
        "try_divide(sum(past_rows - past), sum(past_rows)) AS past_missing_share",
        "try_divide(sum(new_rows - new), sum(new_rows)) AS new_missing_share",
        f"{distance_expr} AS distance",
    )
    return stats_df.selectExpr(
        "column_name", f"{literal(kind)} AS kind", *stats_df.columns[1:]
    )


def compare_to_peers(
    reference_df: DataFrame,
    new_df: DataFrame,
    key: str,
    label: str,
    segment_exprs: Mapping[str, str],
    features: Sequence[str],
) -> DataFrame:
    """For each new row and feature, compare its ``own_value`` with the reference rows in the same segment (its peers).

    To avoid joining new rows to their peers, they are unioned with the peers' value counts and sorted ahead of equal
    values. A running total then gives the number of peers strictly below each one.
    """
    value_exprs = [present(quoted(name)) for name in features]
    group_cols = [*segment_exprs, "position"]
    peer_values_df = unpivot_by_position(
        with_expressions(reference_df, segment_exprs),
        value_exprs,
        [*segment_exprs, label],
    ).filter("value IS NOT NULL")
    peer_counts_df = aggregate(
        peer_values_df,
        [*group_cols, "value"],
        "TRUE AS is_peer",
        "count(*) AS peers",
        "sum(value) AS amount",
        f"sum({label}) AS defaults",
    )
    new_values_df = unpivot_by_position(
        with_expressions(new_df, segment_exprs), value_exprs, [*segment_exprs, key]
    ).selectExpr("*", "FALSE AS is_peer")
    order_by = ["value", "is_peer", key]
    cumulative_df = with_running_totals(
        union_by_name([new_values_df, peer_counts_df]),
        group_cols,
        order_by,
        ["peers", "amount", "defaults"],
    )
    return cumulative_df.filter("NOT is_peer").selectExpr(
        key,
        f"{literal_at_sql(features, 'position')} AS feature",
        "value AS own_value",
        "coalesce(peers_total, 0) AS peer_count",
        "amount_total / peers_total AS peer_mean",
        "defaults_total / peers_total AS peer_default_rate",
        "IF(value IS NULL, NULL, peers_before / peers_total) AS share_below",
    )
