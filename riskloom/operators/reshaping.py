"""Helpers to select, transform, union and unpivot wide tables."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskloom.functions.numeric import present
from riskloom.functions.sql_text import (
    array_sql,
    literal,
    literal_at_sql,
    quoted,
    inline_structs_sql,
    struct_sql,
    vector_sql,
)


def get_numeric_columns(rows: DataFrame, excluding: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        name
        for name in _get_columns_by_type(rows, NumericType)
        if name not in excluding
    ]


def get_float_columns(rows: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN and infinities."""
    return _get_columns_by_type(rows, (DoubleType, FloatType))


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _get_columns_by_type(rows, StringType)


def select_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by name, quoting the names so that special characters are safe."""
    return rows.selectExpr(*map(quoted, names))


def with_expressions(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns, given as SQL expressions, in a single projection."""
    columns = {name: quoted(name) for name in rows.columns}
    columns |= {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    return rows.selectExpr(*columns.values())


def expand_struct_once(rows: DataFrame, struct_expr: Column | str) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it only once.

    A generator is used to block predicate pushdown. With a plain projection, Catalyst would push a later filter down
    and duplicate the whole expression for each reference to a field.
    """
    return rows.select(
        "*",
        F.inline_outer(
            F.array(
                F.expr(struct_expr) if isinstance(struct_expr, str) else struct_expr
            )
        ),
    )


def aggregate(rows: DataFrame, by: Sequence[str], *aggregates: str) -> DataFrame:
    """Apply ``groupBy(by).agg(...)`` with aggregates given as SQL expressions."""
    return rows.groupBy(*by).agg(*map(F.expr, aggregates))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_table_reports(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to every table and union the results, with a leading ``table_name`` column."""
    return union_by_name(
        report_fn(df).selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )


def unpivot_by_position(
    rows: DataFrame, expressions: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and expression, with ``id_columns``, a zero-based ``position`` and ``value``.

    Grouping the result by position keeps the query plan the same size regardless of the number of columns.
    """
    return _posexplode_array(
        rows if expressions else rows.limit(0), array_sql(expressions), id_columns
    )


def unpivot_numeric_columns(
    rows: DataFrame,
    names: Sequence[str],
    id_columns: Sequence[str] = (),
    clean: Callable[[str], str] = present,
) -> DataFrame:
    """Unpivot numeric columns as doubles, like :func:`unpivot_by_position`.

    ``clean`` is applied once to the unpivoted ``value`` rather than to every input column.
    """
    values_df = _posexplode_array(
        rows if names else rows.limit(0), vector_sql(names), id_columns
    )
    return with_expressions(values_df, {"value": clean("value")})


def _posexplode_array(
    rows: DataFrame, array_expr: str, id_columns: Sequence[str]
) -> DataFrame:
    """Explode an array expression into ``position`` and ``value`` columns.

    The array is projected first because Spark skips codegen for a generator whose input has over 100 columns.
    With a plain ``posexplode``, Catalyst would infer a filter on the array and so evaluate it twice.
    """
    packed_df = rows.selectExpr(*id_columns, f"{array_expr} AS _cells")
    return packed_df.selectExpr(
        "*", "posexplode_outer(_cells) AS (position, value)"
    ).drop("_cells")


def aggregate_by_position(
    values_df: DataFrame, names: Sequence[str], *aggregates: str
) -> DataFrame:
    """Aggregate unpivoted values by position, labelled with ``column_name``. Empty input gives null aggregates."""
    positions_df = values_df.sparkSession.range(0, len(names), 1, 1).selectExpr(
        "int(id) AS position"
    )
    names_df = positions_df.selectExpr(
        "position", f"string({literal_at_sql(names, 'position')}) AS column_name"
    )
    return names_df.join(
        F.broadcast(aggregate(values_df, ["position"], *aggregates)), "position", "left"
    ).drop("position")


def category_counts(
    rows: DataFrame, by: Sequence[str] = (), lowest: str | None = None
) -> DataFrame:
    """Count rows per group, string column and value (including null): ``column_name``, ``category``, ``row_count``.

    If ``lowest`` names a column, its minimum is also returned.
    """
    names = get_string_columns(rows)
    min_columns = [quoted(lowest)] if lowest else []
    values_df = unpivot_by_position(rows, list(map(quoted, names)), [*by, *min_columns])
    counts_df = aggregate(
        values_df,
        [*by, "position", "value"],
        "count(*) AS row_count",
        *[f"min({name}) AS {name}" for name in min_columns],
    )
    return counts_df.selectExpr(
        *by,
        f"string({literal_at_sql(names, 'position')}) AS column_name",
        "string(value) AS category",
        "row_count",
        *min_columns,
    )


def aggregate_per_column(
    rows: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    **statistics: Callable[[str], str],
) -> DataFrame:
    """Compute the given aggregates in a single pass, returning one row per group and ``column_name``.

    This suits tens of columns of any type. For hundreds of numeric columns, grouping the output of
    :func:`unpivot_by_position` is faster.
    """
    structs = [
        struct_sql(
            column_name=literal(name),
            **{alias: agg_fn(quoted(name)) for alias, agg_fn in statistics.items()},
        )
        for name in names
    ]
    if not structs:
        placeholder = struct_sql(
            column_name="''",
            **{alias: agg_fn("double(NULL)") for alias, agg_fn in statistics.items()},
        )
        return aggregate(rows, by, inline_structs_sql([placeholder])).limit(0)
    return aggregate(rows, by, inline_structs_sql(structs))


def _get_columns_by_type(rows: DataFrame, types: type | tuple[type, ...]) -> list[str]:
    return [field.name for field in rows.schema if isinstance(field.dataType, types)]
