"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shoptide.session import temporary_settings
from shoptide.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed after materialization, but would otherwise remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("work_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(
        files.TemporaryFolder(spark, tempfile.gettempdir(), "shoptide").path
    )
    return context.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary directory, deleted when its ``work_scope`` or the application exits."""
    return _create_temp_folder(spark, label, _scope.get()).path


@contextmanager
def work_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the work directories created inside the ``with`` block when it exits.

    Yields a ``materialize`` function bound to the parent scope, for results that must outlive the block.
    """
    parent_scope = _scope.get()
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield partial(_write, parent_scope)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back, truncating the lineage.

    Unlike a cache or a checkpoint, Parquet supports downstream column pruning and gives the
    optimizer accurate size statistics.
    """
    return _write(_scope.get(), rows)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if temp_dir := _folders.pop(df, None):
            temp_dir.discard()


def _create_temp_folder(
    spark: SparkSession, label: str, scope: ExitStack | None
) -> files.TemporaryFolder:
    temp_dir = files.TemporaryFolder(
        spark, get_shared_folder(spark), f"shoptide-{label}"
    )
    if scope:
        scope.callback(temp_dir.discard)
    return temp_dir


def _write(scope: ExitStack | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    temp_dir = _create_temp_folder(spark, "step", scope)
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(f"{temp_dir.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")
    _folders[materialized_df] = temp_dir
    return materialized_df
