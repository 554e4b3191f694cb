"""Readers for CSV files with a header row: the loan files and the data dictionary."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import parse_number, present
from riskloom.functions.sql_text import let_sql, literal, quoted
from riskloom.sources.csv_records import read_text_fields

# Values read as null, in addition to the empty string.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

DICTIONARY_ENCODING = "ISO-8859-1"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a UTF-8 CSV file or directory with headers into a typed DataFrame with lowercase column names.

    ``types`` is matched by header name. Unlisted columns require an extra pass to infer the narrowest type that fits
    all their values. Missing-value tokens become null, all other text is preserved, and a value that cannot be cast
    to its column type fails the job.

    Each file is read in parallel by multiple tasks. If quoted fields may contain newlines, finding record boundaries
    takes an extra pass. If none do, ``multiline=False`` skips that pass and also tolerates unbalanced quotes.
    """
    types = dict(types or {})
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
        mode="FAILFAST",
    )
    if multiline and raw_df.columns:
        raw_df = read_text_fields(spark, path, raw_df.columns)
    df = raw_df.toDF(*map(str.lower, raw_df.columns))
    if missing_columns := [name for name in types if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}.")
    types |= _infer_types(df, [name for name in df.columns if name not in types])
    return df.selectExpr(
        *[
            f"{_cast_column_expr(name, types[name])} AS {quoted(name)}"
            for name in df.columns
        ]
    )


def read_column_descriptions(
    spark: SparkSession, path: str, source_file: str
) -> DataFrame:
    """Read ``column_name`` and ``description`` for one source file from the Latin-1 data dictionary.

    The dictionary's columns are an unnamed row index, ``Table``, ``Row`` and ``Description``.
    """
    dictionary_df = spark.read.csv(
        path, header=True, escape='"', multiLine=True, encoding=DICTIONARY_ENCODING
    )
    return dictionary_df.filter(F.col("Table") == source_file).selectExpr(
        "Row AS column_name", "nullif(Description, '') AS description"
    )


def _nullify_missing_tokens(field: str) -> str:
    tokens = ", ".join(map(literal, ("", *MISSING_TOKENS)))
    return f"IF({field} IN ({tokens}), NULL, {field})"


def _cast_column_expr(name: str, data_type: str) -> str:
    field = quoted(name)
    if data_type == "string":
        return _nullify_missing_tokens(field)
    error_expr = f"raise_error(concat({literal(f'Column {name} holds a value that is no {data_type}: ')}, odd))"
    # Exports often format integers as floats (12.0) when the column contains nulls.
    retry_cast = f"try_cast(regexp_replace(odd, '[.]0*$', '') AS {data_type})"
    fallback_expr = let_sql(
        "odd",
        field,
        f"IF({_nullify_missing_tokens('odd')} IS NULL, NULL, coalesce({retry_cast}, {error_expr}))",
    )
    cast_expr = f"IF({field} IS NULL, NULL, coalesce(try_cast({field} AS {data_type}), {fallback_expr}))"
    return present(cast_expr) if data_type == "double" else cast_expr


def _infer_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    if not columns:
        return {}
    type_exprs = [
        f"""CASE WHEN count({field}) > count({parse_number(field)}) THEN 'string'
                 WHEN count({field}) > 0 AND count({field}) = count(try_cast({field} AS BIGINT)) THEN 'bigint'
                 ELSE 'double' END"""
        for field in map(_nullify_missing_tokens, map(quoted, columns))
    ]
    return dict(zip(columns, df.selectExpr(*type_exprs).first()))
