"""Storage for intermediate job results that must survive executor failure."""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import is_same_folder, create_temp_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        current_dir = context.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and not is_same_folder(
                spark, posixpath.dirname(current_dir), configured_dir
            )
        ):
            context.setCheckpointDir(
                configured_dir or _create_local_folder(context.master)
            )
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, job_name: str
) -> str:
    """Return ``output_folder`` if given, otherwise a unique path for the job under the shared folder."""
    return (
        output_folder
        or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet and read it back.

    Prefer this to :func:`checkpoint_df` when downstream steps benefit from column pruning or predicate pushdown.
    """
    return _materialize_as(df, "parquet")


def materialize_orc(df: DataFrame) -> DataFrame:
    """Like :func:`materialize_parquet`, but use ORC. Intended for hundreds of numeric columns with sanitized names.

    ORC encodes batches one column at a time. Parquet accesses every column's dictionary for each row, and that many
    dictionaries do not fit in the CPU cache.
    """
    return _materialize_as(df, "orc")


@contextmanager
def cached(tables: Iterable[DataFrame]) -> Iterator[None]:
    """Persist DataFrames within the context. Lineage is preserved, so lost partitions can be recomputed."""
    tables = [df.persist() for df in tables]
    try:
        yield
    finally:
        for df in tables:
            df.unpersist()


def _materialize_as(df: DataFrame, file_format: str) -> DataFrame:
    spark = df.sparkSession
    folder = (
        f"{_create_scratch_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"
    )
    df.write.save(folder, file_format, compression="zstd")
    return spark.read.load(folder, file_format, df.schema)


@cache
def _create_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder for this process's intermediate tables. It is deleted on process exit."""
    return create_temp_folder(spark, parent)


def _create_local_folder(master: str) -> str:
    """Create a local temporary folder that is deleted on process exit. Only allowed in local mode."""
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
