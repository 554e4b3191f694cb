"""Data profiling: missing values, cardinality, distributions and duplicates. Null and NaN both count as missing."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from riskloom.functions.numeric import finite, is_infinite, present
from riskloom.functions.sql_text import array_sql, literal, quoted
from riskloom.operators.cleaning import nan_to_null
from riskloom.operators.ordering import top_n_per_group
from riskloom.operators.quantiles import QUARTILES, describe_groups
from riskloom.operators.reshaping import (
    aggregate,
    aggregate_by_position,
    category_counts,
    unpivot_by_position,
    get_float_columns,
    union_table_reports,
    select_columns,
    unpivot_numeric_columns,
    get_numeric_columns,
    aggregate_per_column,
    union_by_name,
)
from riskloom.sources.tables import create_small_df
from riskloom.workspace import checkpoint_df

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence, and practically never reaches 0.1%.
QUANTILE_SKETCH_SIZE = 8_192

# 2^14 registers give a standard error of 0.8% on a distinct count.
DISTINCT_SKETCH_BITS = 14

_SKETCHES_PER_MERGE = 512
_COLUMN_SIZE_SCHEMA = "table_name string, column_name string, size bigint"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's columns: kind, counts, mean, sample standard deviation, min, max and exact quartiles.

    All statistics are derived from value frequencies, so each column is scanned once and only its distinct values
    are shuffled.
    """
    columns = [(table, field) for table, df in tables.items() for field in df.schema]
    columns.sort(key=lambda column: (column[0], _widest_type(column[1])))
    stats_df = describe_groups(
        checkpoint_df(_count_value_frequencies(tables, columns)),
        ["column_id"],
        QUARTILES,
    )
    metadata_df = create_small_df(
        stats_df.sparkSession,
        [
            (
                column_id,
                table,
                field.name,
                "text" if _widest_type(field) == "string" else "numeric",
            )
            for column_id, (table, field) in enumerate(columns)
        ],
        "column_id int, table_name string, column_name string, kind string",
    )
    stat_exprs = {
        "mean_value": "mean",
        "std_dev": "sqrt(try_divide(spread, size - 1))",
        "min_value": "lowest",
        **{name: name for name in QUARTILES},
        "max_value": "highest",
    }
    return metadata_df.join(F.broadcast(stats_df), "column_id", "left").selectExpr(
        "table_name",
        "column_name",
        "kind",
        "coalesce(size + gaps, 0) AS row_count",
        "coalesce(gaps, 0) AS missing_count",
        "coalesce(entries, 0) AS distinct_count",
        *[
            f"IF(kind = 'numeric', {expr}, NULL) AS {name}"
            for name, expr in stat_exprs.items()
        ],
    )


def _widest_type(field: StructField) -> str:
    """Return the type to cast a field to. Integers use bigint because doubles lose precision on large ids."""
    if isinstance(field.dataType, IntegralType):
        return "bigint"
    return "double" if isinstance(field.dataType, NumericType) else "string"


def _count_value_frequencies(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, StructField]]
) -> DataFrame:
    """Return the ``frequency`` of each distinct ``value`` per ``column_id``, including null.

    Values are returned as doubles, with 0 as a placeholder for strings. ``columns`` must be sorted by table and type,
    and a column's id is its index in that list.
    """
    column_groups = defaultdict(dict)
    for column_id, (table, field) in enumerate(columns):
        column_groups[table, _widest_type(field)][column_id] = field.name
    dfs_by_type = defaultdict(list)
    for (table, data_type), names_by_id in column_groups.items():
        values_df = unpivot_by_position(
            tables[table],
            [f"{data_type}({quoted(name)})" for name in names_by_id.values()],
        )
        dfs_by_type[data_type].append(
            values_df.selectExpr(f"position + {min(names_by_id)} AS column_id", "value")
        )

    def count_frequencies(data_type: str) -> DataFrame:
        value_expr = (
            "IF(value IS NULL, NULL, 0D)" if data_type == "string" else present("value")
        )
        counts_df = aggregate(
            union_by_name(dfs_by_type[data_type]),
            ["column_id", "value"],
            "count(*) AS frequency",
        )
        return counts_df.selectExpr("column_id", f"{value_expr} AS value", "frequency")

    return union_by_name(map(count_frequencies, dfs_by_type))


def approx_quartiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of each table's numeric columns."""
    sketches_df = _sketch_columns(
        {
            name: select_columns(df, get_numeric_columns(df))
            for name, df in tables.items()
        },
        prepare=present,
        lowest="min({})".format,
        highest="max({})".format,
        sketch=lambda column: f"kll_sketch_agg_double({column}, {QUANTILE_SKETCH_SIZE})",
    )
    merged_sketch = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    return aggregate(
        sketches_df,
        ["table_name", "column_name"],
        "sum(size) AS value_count",
        "min(lowest) AS min_value",
        *[
            f"IF(sum(size) > 0, kll_sketch_get_quantile_double({merged_sketch}, {literal(probability)}), NULL) AS {name}"
            for name, probability in QUARTILES.items()
        ],
        "max(highest) AS max_value",
    )


def approx_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact non-missing count and the approximate distinct count of each table's columns."""
    sketches_df = _sketch_columns(
        {name: nan_to_null(df) for name, df in tables.items()},
        prepare="IF({0} IS NULL, NULL, xxhash64({0}))".format,
        sketch=lambda column: f"hll_sketch_agg({column}, {DISTINCT_SKETCH_BITS})",
    )
    return aggregate(
        sketches_df,
        ["table_name", "column_name"],
        "sum(size) AS value_count",
        "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(size)) AS distinct_estimate",
    )


def _sketch_columns(
    tables: Mapping[str, DataFrame],
    prepare: Callable[[str], str],
    **statistics: Callable[[str], str],
) -> DataFrame:
    """Compute each column's ``size`` and statistics per batch of partitions, so no single task merges every sketch.

    Sketch aggregates are interpreted, so ``prepare`` is applied in a preceding projection that supports codegen. An
    extra row of size 0 per column keeps the columns of an empty table in the result.
    """

    def sketch_table(rows: DataFrame) -> DataFrame:
        prepared_exprs = [
            f"{prepare(name)} AS {name}" for name in map(quoted, rows.columns)
        ]
        batched_df = rows.selectExpr(
            *prepared_exprs, f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS _lot"
        )
        return aggregate_per_column(
            batched_df, rows.columns, ["_lot"], size="count({})".format, **statistics
        )

    sketches_df = union_table_reports(tables, sketch_table)
    placeholder_rows = [
        (table, name, 0) for table, df in tables.items() for name in df.columns
    ]
    return union_by_name(
        [
            sketches_df,
            create_small_df(
                sketches_df.sparkSession, placeholder_rows, _COLUMN_SIZE_SCHEMA
            ),
        ]
    )


def missing_profile(rows: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and ``missing_pct`` per column. Infinities do not count as missing."""
    names = rows.columns if names is None else names
    float_columns = set(get_float_columns(rows))
    value_exprs = [
        (
            quoted(name)
            if name in float_columns
            else f"IF({quoted(name)} IS NULL, NULL, 0D)"
        )
        for name in names
    ]
    missing_expr = f"count_if({present('value')} IS NULL) AS missing_count"
    counts_df = aggregate_by_position(
        unpivot_by_position(rows, value_exprs),
        names,
        "count(*) AS row_count",
        missing_expr,
    ).fillna(0)
    return counts_df.selectExpr(
        "*", "try_divide(100 * missing_count, row_count) AS missing_pct"
    )


def profile_infinite_values(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each numeric column's ``infinite_count``, then its missing count, min and max with infinities as null."""
    finite_value = finite("value")
    return aggregate_by_position(
        unpivot_numeric_columns(rows, names),
        names,
        f"count_if({is_infinite('value')}) AS infinite_count",
        f"count(*) - count({finite_value}) AS missing_count",
        f"(count(*) - count({finite_value})) / count(*) AS missing_share",
        f"min({finite_value}) AS min_value",
        f"max({finite_value}) AS max_value",
    ).fillna(0, ["infinite_count", "missing_count"])


def duplicate_counts(rows: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts, comparing all columns."""
    occurrences_df = aggregate(
        nan_to_null(rows), list(map(quoted, rows.columns)), "count(*) AS _copies"
    )
    counts_df = occurrences_df.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count", "count(*) AS distinct_count"
    )
    return counts_df.selectExpr("*", "row_count - distinct_count AS duplicate_count")


def sample_categories(tables: Mapping[str, DataFrame], limit: int = 5) -> DataFrame:
    """Return the first distinct values of each string column, including null, ordered by the table's first column."""

    def get_first_occurrences(rows: DataFrame) -> DataFrame:
        return category_counts(rows, lowest=rows.columns[0]).withColumnRenamed(
            rows.columns[0], "first_id"
        )

    group_keys = ["table_name", "column_name"]
    first_seen_df = union_table_reports(tables, get_first_occurrences)
    samples_df = top_n_per_group(
        first_seen_df,
        group_keys,
        ["first_id NULLS LAST", "category NULLS LAST"],
        limit,
        "sample_position",
    )
    return samples_df.select(*group_keys, "sample_position", "category", "first_id")


def count_missing_patterns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows by combination of missing columns. ``pattern`` lists the names of those columns."""

    def count_patterns(rows: DataFrame) -> DataFrame:
        flags = {name: f"gap_{position}" for position, name in enumerate(rows.columns)}
        flags_df = nan_to_null(rows).selectExpr(
            *[f"{quoted(name)} IS NULL AS {flag}" for name, flag in flags.items()]
        )
        names_sql = array_sql(
            f"IF({flag}, {literal(name)}, NULL)" for name, flag in flags.items()
        )
        return aggregate(
            flags_df, flags_df.columns, "count(*) AS row_count"
        ).selectExpr(
            f"array_join({names_sql}, ',') AS pattern",
            f"size(array_compact({names_sql})) AS missing_columns",
            "row_count",
        )

    patterns_df = union_table_reports(tables, count_patterns)
    totals_df = aggregate(patterns_df, ["table_name"], "sum(row_count) AS table_rows")
    joined_df = patterns_df.join(F.broadcast(totals_df), "table_name")
    return joined_df.selectExpr(*patterns_df.columns, "row_count / table_rows AS share")
