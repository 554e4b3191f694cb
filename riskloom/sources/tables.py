"""I/O for Parquet tables at ``<folder>/<name>.parquet``, and helpers to create and collect small DataFrames."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.parallel import map_concurrently
from riskloom.sources.schemas import LOAN_TABLE_SCHEMAS
from riskloom.workspace import resolve_output_folder

_log = logging.getLogger(__name__)


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path. Reads and writes share this layout, so one job's output can be the next job's input."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using the schema stored in its Parquet files."""
    return spark.read.parquet(get_table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = tuple(LOAN_TABLE_SCHEMAS)
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by name. Defaults to the eight loan tables."""
    names = list(names)
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, folder, name), names
            ),
        )
    )


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a table and return a DataFrame backed by the written files to avoid recomputation."""
    path = get_table_path(folder, name)
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    _log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_output(
    df: DataFrame, output_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a job's single output with :func:`write_table`, using a default directory if ``output_dir`` is None."""
    return write_table(
        df, resolve_output_folder(df.sparkSession, output_dir, name), name, partition_by
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that the query plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raises ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}.")
    return rows


def fingerprint(
    spark: SparkSession, folder: str, names: Iterable[str] = tuple(LOAN_TABLE_SCHEMAS)
) -> str:
    """Return a hash that changes when any table file is added, removed or rewritten. Reads file metadata only."""
    files_df = spark.read.load(
        [get_table_path(folder, name) for name in names],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
