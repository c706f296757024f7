"""SparkSession setup for the CLI, and helpers for sharing a session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static configs, which can't be changed once the session has started.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming batches and graph iterations repeat their plans, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and cluster configs override the recommended ones."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    _apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user hasn't already set."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
