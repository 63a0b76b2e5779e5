"""Working storage shared by all executors, so intermediate data survives executor loss.

All data is written under the directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwake.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared working directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage for data that must outlive the call that writes it."""
    return f"{get_shared_folder(spark)}/cartwake/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory in shared storage."""
    parent = get_shared_folder(spark)
    return Storage(spark, parent).temporary_folder(parent)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote inside the block.

    DataFrames are lazy and may read those tables, so write or collect them inside the block.
    """
    with scratch_folder(spark) as folder:
        token = _steps_folder.set(folder)
        try:
            yield
        finally:
            _steps_folder.reset(token)


def stored(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to the Parquet table ``name`` in overwrite mode and read it back.

    The table is written under ``folder``, or to a new path by default. Other contents of
    ``folder`` are unaffected.
    """
    path = f"{folder}/{name}" if folder else new_folder_path(rows.sparkSession, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a large intermediate result to Parquet so later passes do not recompute it.

    Parquet allows column pruning and gives the query planner accurate size statistics.
    """
    folder = _steps_folder.get() or f"{get_shared_folder(rows.sparkSession)}/cartwake"
    return stored(rows, f"step-{uuid.uuid4().hex}", folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint, as iterative jobs require."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no Python workers and has a known size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
