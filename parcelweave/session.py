"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state retains IDs indefinitely and would soon outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs exceed Spark's default codegen cache size of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("parcelweave").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
