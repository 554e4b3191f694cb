"""Replace sentinel values, NaN, infinities and non-numeric text with nulls, and drop empty or constant columns."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.names import deduplicate_names, safe_name
from riskloom.functions.numeric import finite, parse_number, present
from riskloom.functions.sql_text import literal, quoted
from riskloom.operators.reshaping import (
    get_float_columns,
    select_columns,
    aggregate_per_column,
    with_expressions,
)

MAX_MISSING_PCT = 50


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as a value greater than any number rather than as missing."""
    return with_expressions(
        df, {name: present(quoted(name)) for name in get_float_columns(df)}
    )


def infinity_to_null(df: DataFrame) -> DataFrame:
    """Replace positive infinity, negative infinity and NaN with null."""
    return with_expressions(
        df, {name: finite(quoted(name)) for name in get_float_columns(df)}
    )


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str], sentinel: float, flag: bool = False
) -> DataFrame:
    """Replace a sentinel value with null. If ``flag`` is set, add a 0/1 ``<name>_anom`` column marking those rows."""
    expressions = {
        name: f"nullif({quoted(name)}, {literal(sentinel)})" for name in columns
    }
    if flag:
        expressions |= {
            f"{name}_anom": f"int({quoted(name)} <=> {literal(sentinel)})"
            for name in columns
        }
    return with_expressions(df, expressions)


def coerce_numeric(df: DataFrame, excluding: Collection[str] = ()) -> DataFrame:
    """Cast all columns to double; unparseable strings become null. Exclude ids, which need 64-bit integer precision."""
    cast_exprs = {
        name: (
            parse_number(quoted(name))
            if data_type == "string"
            else f"double({quoted(name)})"
        )
        for name, data_type in df.dtypes
        if name not in excluding
    }
    return with_expressions(df, cast_exprs)


def sanitise_column_names(df: DataFrame) -> DataFrame:
    """Rename columns so that names contain only word characters and are unique ignoring case."""
    return df.toDF(*deduplicate_names(map(safe_name, df.columns)))


def classify_columns(df: DataFrame) -> dict[str, str]:
    """Classify each column as ``empty``, ``constant`` or ``kept``.

    A column with one distinct value and some nulls is kept, because missingness is informative.
    """

    def status_sql(column: str) -> str:
        return f"""CASE WHEN count({column}) = 0 THEN 'empty'
                        WHEN count({column}) = count(*) AND min({column}) = max({column}) THEN 'constant'
                        ELSE 'kept' END"""

    return dict(
        aggregate_per_column(nan_to_null(df), df.columns, outcome=status_sql).collect()
    )


def drop_degenerate_columns(
    df: DataFrame, protect: Collection[str] = ()
) -> tuple[DataFrame, dict[str, str]]:
    """Drop empty and constant columns not in ``protect``. Return the result and the status of every input column."""
    statuses = classify_columns(df)
    return (
        select_columns(
            df,
            [
                name
                for name in df.columns
                if statuses[name] == "kept" or name in protect
            ],
        ),
        statuses,
    )


def is_below_missing_limit(max_missing_pct: float = MAX_MISSING_PCT) -> str:
    """Return a SQL predicate for the rows of a missing-value profile that are strictly below the limit."""
    return f"100 * missing_count < {literal(max_missing_pct)} * row_count"
