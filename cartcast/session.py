"""Spark session defaults and helpers for concurrent jobs and whole-stage codegen on wide tables."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing a Python call site for every column costs more than query planning on a wide table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state (seen ids and user-shop pairs) outgrows the heap, so store it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

CONCURRENT_JOBS_SETTING = "spark.cartcast.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 6


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``.

    The library works in any session and never changes a session's settings.
    """
    builder = SparkSession.builder.appName("cartcast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in the order of ``jobs``. Each job inherits the caller's job group and scratch space.
    """
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS)))
    ) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or the partition count.

    Spark fuses all operators between two shuffles, and the JVM won't JIT-compile a method larger than 8,000 bytes.
    """
    return df.coalesce(2**31 - 1)
