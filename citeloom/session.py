"""SparkSession setup and helpers for running jobs concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only: job results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setting_lock = threading.Lock()
_setting_ref_counts: Counter[tuple] = Counter()
_original_settings: dict[tuple, str] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("citeloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def switched_on(spark: SparkSession, key: str) -> Iterator[None]:
    """Temporarily enable a Spark setting, restoring its original value when the last thread exits the context."""
    setting_id = (spark._jsparkSession.sessionUUID(), key)
    with _setting_lock:
        if not _setting_ref_counts[setting_id]:
            _original_settings[setting_id] = spark.conf.get(key)
            spark.conf.set(key, "true")
        _setting_ref_counts[setting_id] += 1
    try:
        yield
    finally:
        with _setting_lock:
            _setting_ref_counts[setting_id] -= 1
            if not _setting_ref_counts[setting_id]:
                del _setting_ref_counts[setting_id]
                spark.conf.set(key, _original_settings.pop(setting_id))


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent steps in a thread pool, so that one Spark job's straggler tasks overlap with the next job.

    Results are returned in input order. On failure, pending steps are cancelled and the error is
    raised only after the running steps have finished, so the caller can safely clean up.
    """
    steps = list(steps)
    if max_workers == 1 or len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
