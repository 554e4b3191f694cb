"""CSV ingestion jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql_text import quoted
from riskloom.operators.reshaping import (
    union_table_reports,
    aggregate_per_column,
    get_string_columns,
)
from riskloom.parallel import map_concurrently
from riskloom.sources.csv_files import read_column_descriptions, read_csv
from riskloom.sources.files import names_in
from riskloom.sources.schemas import LOAN_TABLE_SCHEMAS
from riskloom.sources.tables import write_table
from riskloom.workspace import resolve_output_folder

DICTIONARY_FILE = "columns_description.csv"

# The data dictionary lists both application files under this one name.
APPLICATION_FILES = "application_{train|test}.csv"


def ingest_loan_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_line_tables: Collection[str] = (),
) -> DataFrame:
    """Write the eight CSV loan files as typed tables and return per-column control totals.

    ``data_dir`` contains ``<table>.csv`` (case-insensitive) as a file or a directory of part files. Each file is split
    across tasks. Tables listed in ``single_line_tables`` must have no line breaks within fields, which saves a pass.

    The totals are computed from the written tables. ``value_total``, the sum of absolute values or string lengths, is
    a checksum for reconciliation with the source system.
    """
    output_folder = resolve_output_folder(spark, output_dir, "loan_tables")
    source_files = {name.lower(): name for name in names_in(spark, data_dir)}
    if missing_tables := [
        table for table in LOAN_TABLE_SCHEMAS if f"{table}.csv" not in source_files
    ]:
        raise FileNotFoundError(
            f"{data_dir} has no CSV file for {', '.join(missing_tables)}."
        )

    def ingest_table(table: str) -> DataFrame:
        column_types = LOAN_TABLE_SCHEMAS[table]
        multiline = (
            "string" in column_types.values() and table not in single_line_tables
        )
        return write_table(
            read_csv(
                spark,
                f"{data_dir}/{source_files[f'{table}.csv']}",
                column_types,
                multiline,
            ),
            output_folder,
            table,
        )

    return union_table_reports(
        dict(
            zip(
                LOAN_TABLE_SCHEMAS,
                map_concurrently(spark, ingest_table, LOAN_TABLE_SCHEMAS),
            )
        ),
        _compute_control_totals,
    )


def data_dictionary(
    spark: SparkSession, data_dir: str, source_file: str = APPLICATION_FILES
) -> DataFrame:
    """Return the column descriptions for one source file from the data dictionary."""
    return read_column_descriptions(spark, f"{data_dir}/{DICTIONARY_FILE}", source_file)


def _compute_control_totals(rows: DataFrame) -> DataFrame:
    string_cols = set(map(quoted, get_string_columns(rows)))

    def value_total_expr(column: str) -> str:
        value_expr = f"char_length({column})" if column in string_cols else column
        return f"coalesce(sum(abs(double({value_expr}))), 0D)"

    return aggregate_per_column(
        rows,
        rows.columns,
        row_count=lambda _: "count(*)",
        null_count="count(*) - count({})".format,
        value_total=value_total_expr,
    )
