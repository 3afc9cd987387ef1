"""Helpers for creating a SparkSession and sharing it between independent jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Static settings that must be set at startup. Everything else comes from the cluster config.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A job generates several hundred classes; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `STARTUP_SETTINGS` and `settings`.

    The library also works with sessions created elsewhere.
    """
    builder = SparkSession.builder.appName("cartlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit.

    Keep the block short: it holds a lock so that no thread restores another thread's overrides.
    """
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps small writes from leaving the cluster idle. All actions inherit the caller's job
    group, and the call waits for all of them even if one raises.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(
    *dfs: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[None]:
    """Persist DataFrames for reuse across actions, and unpersist them on exit.

    Lineage is preserved, so blocks lost to an executor failure are recomputed.
    """
    for df in dfs:
        df.persist(level)
    try:
        yield
    finally:
        for df in reversed(dfs):
            df.unpersist()
