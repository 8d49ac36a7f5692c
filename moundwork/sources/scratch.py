"""Scratch tables for intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from moundwork.errors import SetupError
from moundwork.sources.filesystem import WorkFolder

_process_folders: dict[str, WorkFolder] = {}
_process_folders_lock = threading.Lock()
_temporary_folders: ContextVar[list[WorkFolder]] = ContextVar("temporary_tables")
_table_folders: WeakKeyDictionary[DataFrame, WorkFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SetupError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch directory, which is deleted at exit."""
    return _new_folder(spark, label).path


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and gives Spark
    accurate size statistics for deciding whether to broadcast the table.
    """
    spark = df.sparkSession
    folder = _new_folder(spark, "table")
    _temporary_folders.get([]).append(folder)
    df.write.parquet(folder.path)
    materialised_df = spark.read.schema(df.schema).parquet(folder.path)
    _table_folders[materialised_df] = folder
    return materialised_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames not returned by `materialise` are ignored."""
    for df in dfs:
        if df in _table_folders:
            _table_folders.pop(df).discard()


def materialise_and_release(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialise the next state of an iteration and release the state it was computed from."""
    materialised_df = materialise(next_df)
    release(previous_df)
    return materialised_df


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so that Spark cleans up unused shuffle files now rather than at its 30-minute interval."""
    spark._jvm.System.gc()


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialised in this block when it ends, rather than at process exit.

    Yields a function that materialises a result and retains it in the enclosing scope.
    """
    folders: list[WorkFolder] = []
    outer_folders = _temporary_folders.get([])

    def retain(df: DataFrame) -> DataFrame:
        materialised_df = df if _table_folders.get(df) in folders else materialise(df)
        folders.remove(_table_folders[materialised_df])
        outer_folders.append(_table_folders[materialised_df])
        return materialised_df

    token = _temporary_folders.set(folders)
    try:
        yield retain
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.discard()


def _new_folder(spark: SparkSession, label: str) -> WorkFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    with _process_folders_lock:
        if checkpoint_dir not in _process_folders:
            _process_folders[checkpoint_dir] = WorkFolder(
                spark, checkpoint_dir, "moundwork"
            )
            atexit.register(_discard_if_connected, _process_folders[checkpoint_dir])
    return WorkFolder(spark, _process_folders[checkpoint_dir].path, label)


def _discard_if_connected(folder: WorkFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.discard()
