"""Helpers for building inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from riskloom.plans.sql import load_query
from riskloom.sources.schemas import LOAN_TABLE_SCHEMAS
from riskloom.sources.tables import create_small_df, write_table

TABLES = (
    *LOAN_TABLE_SCHEMAS,
    "scoring_requests",
    "experiment_runs",
    "model_scores",
    "model_registry",
)

NON_NULL_COLUMNS = {
    "application_train": {"sk_id_curr", "target"},
    "application_test": {"sk_id_curr"},
    "bureau": {"sk_id_bureau"},
    "bureau_balance": {"sk_id_bureau"},
    "previous_application": {"sk_id_prev", "sk_id_curr"},
    "pos_cash_balance": {"sk_id_prev"},
    "installments_payments": {"sk_id_prev"},
    "credit_card_balance": {"sk_id_prev"},
    "scoring_requests": {"request_id", "received_at"},
    "experiment_runs": {"run_id", "experiment", "start_time", "run_status"},
    "model_scores": {"run_id", "sk_id_curr", "data_split"},
}
TABLES_WITHOUT_DUPLICATES = {
    "application_train",
    "application_test",
    "previous_application",
    "experiment_runs",
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables with injected data quality issues, shuffling the rows across several part files."""
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in NON_NULL_COLUMNS:
            table = _inject_dirty_data(
                table,
                NON_NULL_COLUMNS[name],
                name not in TABLES_WITHOUT_DUPLICATES,
                rng,
            )
        (target_dir / f"{name}.parquet").mkdir()
        for part, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                target_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(target_dir)


def _inject_dirty_data(
    table: pa.Table,
    non_null_columns: set[str],
    add_duplicates: bool,
    rng: np.random.Generator,
) -> pa.Table:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if name.startswith("sk_id_"):
            column = pc.add(column, pc.multiply(pc.bit_wise_and(column, 1), 2**60))
        if pa.types.is_floating(column.type):
            column = pc.if_else(rng.random(len(table)) < 0.01, math.nan, column)
        if name not in non_null_columns:
            column = column.take(
                pa.array(np.arange(len(table)), mask=rng.random(len(table)) < 0.03)
            )
        columns[name] = column
    row_indices = np.arange(len(table))
    if add_duplicates:
        row_indices = np.concatenate(
            [
                row_indices,
                rng.choice(row_indices, len(row_indices) // 20),
                np.full(len(row_indices) // 2, rng.choice(row_indices)),
            ]
        )
    return pa.table(columns).take(row_indices)


def write_rows(data_dir: Path, table_name: str, schema: str, rows: list[tuple]) -> None:
    """Write test rows as a table. Requires an active SparkSession."""
    write_table(
        create_small_df(SparkSession.active(), rows, schema).coalesce(1),
        str(data_dir),
        table_name,
    )


def write_loan_table(
    data_dir: Path, table_name: str, columns: list[str], rows: list[tuple]
) -> None:
    """Write a loan table with the given columns populated and all others null."""
    schema = ", ".join(map(" ".join, LOAN_TABLE_SCHEMAS[table_name].items()))
    write_rows(
        data_dir,
        table_name,
        schema,
        [
            tuple(map(dict(zip(columns, row)).get, LOAN_TABLE_SCHEMAS[table_name]))
            for row in rows
        ],
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_output_table(output_dir, table_name: str) -> pd.DataFrame:
    """Read a job's output table into pandas without using Spark."""
    return pd.read_parquet(f"{output_dir}/{table_name}.parquet")


def read_labelled_inputs(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return the numeric features and labels of the labelled applications, indexed by ``sk_id_curr``."""
    labelled_pdf = run_sql(
        f"FROM ({load_query('model_inputs')}) WHERE target IS NOT NULL", data_dir
    ).to_pandas()
    labelled_pdf = labelled_pdf.set_index("sk_id_curr").sort_index()
    return labelled_pdf.drop(columns="target"), labelled_pdf["target"]


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table, atol: float = 1e-9) -> None:
    """Assert that columns, types and rows match in any order, comparing floating-point values within a tolerance."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert len(actual) == len(expected)
    column_names = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    actual, expected = (
        table.sort_by([(name, "ascending") for name in column_names])
        for table in (actual, expected)
    )
    for name in column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        if pa.types.is_floating(expected[name].type):
            actual_values, expected_values = (
                table[name].fill_null(0).to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-8,
                atol=atol,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def pairwise_auc(targets, probabilities) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    targets = np.asarray(targets)
    probabilities = np.asarray(probabilities)
    return float(
        (
            np.sign(
                probabilities[targets == 1, None] - probabilities[targets == 0]
            ).mean()
            + 1
        )
        / 2
    )


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
