"""Helpers for creating a Spark session and sharing it between independent jobs."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
CONCURRENT_JOBS = 8

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with adaptive execution enabled; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("reelwise")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, task_count(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), cores)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not set on the session, until the last context using them exits."""
    with _settings_lock:
        unset_keys = {key for key in settings if spark.conf.get(key, None) is None}
        managed_keys = [
            key
            for key in settings
            if key in unset_keys or _setting_ref_counts[spark, key]
        ]
        for key in managed_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    max_workers: int = CONCURRENT_JOBS,
) -> list:
    """Call ``func`` on each item in a thread pool so that their Spark jobs run concurrently.

    Results keep the order of ``items``. Each thread inherits the caller's job group, tags and
    scratch scope. After a failure, items that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
