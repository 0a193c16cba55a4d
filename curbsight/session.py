"""Helpers for configuring a Spark session and running independent jobs concurrently."""

from __future__ import annotations

import os
import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect results, and jobs leave the caller's session config unchanged.
RECOMMENDED_CONFIG = {
    # Split skewed join partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative passes and streaming micro-batches generate the same code. Cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each sort and aggregate in a task allocates a full memory page (up to 64 MB by default), and an intersection test
    # chains about six of them. This page size still lets a task address 32 GB.
    "spark.buffer.pageSize": "4m",
    # Streaming queries never drop late data, so their state grows with the input and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_restore_stacks: dict[tuple[SparkSession, str], ExitStack] = {}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, overridden by ``config``. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("curbsight").config(map=RECOMMENDED_CONFIG)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", os.cpu_count())
    return builder.config(map=dict(config or {})).getOrCreate()


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shared_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Like :func:`spark_settings`, but reference-counted across threads. The last context to exit restores the value."""
    key = spark, name
    with _lock:
        if not _override_ref_counts[key]:
            _restore_stacks[key] = ExitStack()
            _restore_stacks[key].enter_context(spark_settings(spark, {name: value}))
        _override_ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                _restore_stacks.pop(key).close()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that one job's straggler tasks don't leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
