"""Materialize intermediate tables in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dimflow.files import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the library's path under the session's checkpoint directory.

    The checkpoint directory is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dimflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/dimflow"


def new_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path for a job with no explicit output location."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Compute `df` once by writing it to Parquet with the given `options` and reading it back.

    This truncates the lineage and gives the planner accurate size statistics, so later joins
    broadcast the table if and only if it is small. The files are kept until the enclosing
    `scratch_scope` exits or, outside a scope, until the application ends.
    """
    return _write(df, _scope.get(), **options)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized in this scope on exit, so they do not accumulate in long-running jobs.

    Yield a function that materializes a result which outlives the scope.
    """
    parent_scope, folders = _scope.get(), []
    token = _scope.set(folders)
    try:
        yield lambda df: _write(df, parent_scope)
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _write(df: DataFrame, scope: list[TempFolder] | None, **options: str) -> DataFrame:
    spark = df.sparkSession
    folder = TempFolder(spark, f"{shared_folder(spark)}/scratch")
    if scope is not None:
        scope.append(folder)
    df.write.options(**options).parquet(f"{folder.path}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
