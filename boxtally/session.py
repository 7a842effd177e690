"""SparkSession configuration and concurrent execution of independent actions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect results. Memory and cores are left to spark-submit.
STARTUP_CONF = {
    # Recording the Python call site of every column costs more than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Split skewed join partitions even if the next operator then needs an extra shuffle.
DEFAULT_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Spark's defaults for these suit a cluster. In local mode, default to the number of cores instead.
PARALLELISM_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

MAX_CONCURRENT_ACTIONS = 8

_conf_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Both `settings` and spark-submit options override `DEFAULT_CONF`."""
    builder = SparkSession.builder.appName("boxtally").config(map=STARTUP_CONF)
    builder = builder.config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(DEFAULT_CONF)
    if is_local_mode(spark):
        defaults |= dict.fromkeys(
            PARALLELISM_CONF_KEYS, str(spark.sparkContext.defaultParallelism)
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Apply `settings` to actions run inside the block and restore the previous values on exit.

    A lock is held throughout, so no thread restores a setting that another still needs.
    """
    with _conf_lock:
        previous_conf = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    This keeps executors busy while one action commits or waits on a straggler task. Any exception
    is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
