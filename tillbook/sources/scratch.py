"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.sources.files import HadoopFileSystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    parent_dir = _scope_folder.get() or f"{_get_shared_folder(spark)}/tillbook"
    return f"{parent_dir}/{label}-{uuid4().hex}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once by writing it to Parquet and reading it back.

    This truncates the lineage and gives the optimiser size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch data in a temporary directory that is deleted on exit.

    DataFrames created in the block must not be used after it exits. Scratch data written outside
    any scope is not cleaned up.
    """
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        HadoopFileSystem(spark, scope_dir).remove_own_folder(scope_dir)


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local mode falls back to a temp dir deleted at exit."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise TillbookError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
