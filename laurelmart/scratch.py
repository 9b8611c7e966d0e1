"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laurelmart import filesystem
from laurelmart.session import configured, is_local

# When enabled, Spark deletes a query's shuffle files as soon as the query completes.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_temp_folders: ContextVar[list[filesystem.TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may leave the checkpoint directory unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="laurelmart-"))
        folder = sc.getCheckpointDir()
    return f"{folder.rstrip('/')}/laurelmart"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty shared temp folder, deleted when its ``scratch_scope`` (or, if none, the application) exits."""
    folder = filesystem.TemporaryFolder(spark, f"{get_shared_folder(spark)}/temporary")
    if (scoped_folders := _scoped_temp_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged within the block on exit, so multi-batch jobs do not accumulate files."""
    scoped_folders: list[filesystem.TemporaryFolder] = []
    token = _scoped_temp_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each query in the block instead of waiting for garbage collection.

    Intended for steps that stage their results, since their shuffle output is never reused.
    """
    return configured(spark, SHUFFLE_CLEANUP_KEY, "true")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a folder from ``create_temp_folder``.

    The returned DataFrame has no lineage, survives executor loss, supports column pruning, and has
    size statistics that Spark can use to choose a join strategy.
    """
    spark = rows.sparkSession
    folder = create_temp_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_sequentially(dfs: Iterable[DataFrame], schema: StructType) -> DataFrame:
    """Stage one or more DataFrames sequentially into a single table with the columns of ``schema``."""
    folder = None
    for df in dfs:
        spark = df.sparkSession
        folder = folder or create_temp_folder(spark)
        df.selectExpr(*schema.names).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def stage_partitions(
    rows: DataFrame, partition_col: str, num_partitions: int
) -> Iterator[DataFrame]:
    """Stage ``rows`` in one pass as one DataFrame per ``partition_col`` value. Values must be contiguous from 0."""
    spark = rows.sparkSession
    schema = rows.drop(partition_col).schema
    folder = create_temp_folder(spark)
    rows.write.mode("append").partitionBy(partition_col).parquet(folder)
    return (
        spark.read.schema(schema).parquet(f"{folder}/{partition_col}={value}")
        for value in range(num_partitions)
    )
