"""Spark session settings that the jobs rely on."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_DEFAULTS = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Staged documents are read back in full, so variant shredding only adds overhead.
    "spark.sql.variant.inferShreddingSchema": "false",
}

# These reduce per-query overhead and can only be set at session startup.
STARTUP_DEFAULTS = {
    # No job adds session artifacts, so generated code does not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs with many steps exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 8
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``STARTUP_DEFAULTS``.

    Configuration passed to ``spark-submit`` overrides the defaults; ``settings`` overrides both.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    conf = (
        SparkConf()
        .setAppName(f"barolake {app_name}")
        .setAll(list((settings or {}).items()))
    )
    effective_conf = SparkContext.getOrCreate(conf).getConf()
    missing_defaults = {
        key: value
        for key, value in STARTUP_DEFAULTS.items()
        if not effective_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the JSON parsing and storage defaults without overriding existing session settings."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def unsorted_writes(spark: SparkSession, max_open_files: int = 32) -> Iterator[None]:
    """Enable concurrent output file writers inside a ``with`` block to skip the pre-write sort.

    By default Spark sorts each task's rows by partition before writing. Once a task has
    ``max_open_files`` files open, it falls back to sorting the remaining rows. A limit already set
    on the session is left unchanged.
    """
    if spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_FILE_WRITERS_KEY, max_open_files)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_FILE_WRITERS_KEY)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, wait for all of them and return the results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
