"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gridledger.session import default_setting, is_local_mode
from gridledger.sinks.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridledger-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing it on reuse.

    This also truncates its lineage and gives Spark accurate size statistics for join planning.
    """
    return _materialize_in_scope(df, _scoped_folders.get([]))


def _materialize_in_scope(df: DataFrame, scope: list[TemporaryFolder]) -> DataFrame:
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    scope.append(folder)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and clean up its intermediate files.

    Shuffle files are deleted after each step, and intermediate results after the final write.
    """
    outer_scope = _scoped_folders.get([])
    with scratch_scope(), default_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        return _materialize_in_scope(compute(), outer_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, to bound disk use in long-running streams."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
