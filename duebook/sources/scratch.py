"""Materialize intermediate DataFrames to shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from duebook.session import default_settings, is_local_mode
from duebook.sources.folders import Folder, OwnFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# Shuffle files are never reread once a DataFrame is materialized, so delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, list[OwnFolder]] = (
    WeakKeyDictionary()
)


def shared_folder(spark: SparkSession) -> Folder:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage, gives all downstream readers the same data, and gives the optimizer
    accurate size statistics. Unless explicitly deleted, the files last until the enclosing
    :func:`scratch_scope` exits or, outside a scope, until the application ends.
    """
    spark = rows.sparkSession
    folder = OwnFolder(shared_folder(spark), "duebook-scratch")
    scope = _scoped_folders.get()
    try:
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.options(**parquet_options).parquet(folder.path)
    finally:
        if scope is None:
            folder.remove_when_application_ends()
        else:
            scope.append(folder)
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized] = [folder]
    return materialized


def materialize_sequentially(parts: Iterable[DataFrame]) -> DataFrame:
    """Materialize the parts one at a time to limit peak shuffle disk usage, then union them."""
    materialized_parts = [materialize(part) for part in parts]
    combined = reduce(DataFrame.unionByName, materialized_parts)
    _materialized_folders[combined] = [
        folder for df in materialized_parts for folder in _materialized_folders.pop(df)
    ]
    return combined


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing results of :func:`materialize`, which must not be read again."""
    for rows in dfs:
        for folder in _materialized_folders.pop(rows):
            folder.remove()


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None, **parquet_options: str
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and, in the same pass, count all rows or those matching a condition."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized = materialize(
        rows.observe(observation, count_expr.alias("rows")), **parquet_options
    )
    return materialized, observation.get["rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs don't accumulate it."""
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediates that it materialized."""
    outer_scope = _scoped_folders.get()
    with scratch_scope():
        rows = build_df()
        token = _scoped_folders.set(outer_scope)
        try:
            return materialize(rows)
        finally:
            _scoped_folders.reset(token)
