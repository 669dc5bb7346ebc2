"""Helpers for creating a SparkSession and running independent jobs concurrently in it."""

import os
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes building a wide plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage, and iterative jobs have many stages.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_MIN_GC_INTERVAL_SECONDS = 2
_MAX_GC_TIME_FRACTION = 0.05


def build_session(
    app_name: str = "tunelake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and shuffle partitions come from `settings` or spark-submit."""
    # In local mode, Spark's default 1 GB can't hold an export's ZIP file. Any explicit setting takes precedence.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override Spark SQL settings for the duration of a `with` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Trigger driver GC periodically during a `with` block so that Spark cleans up unreferenced shuffle files.

    Spark only cleans them up after a driver GC, which may not happen for 30 minutes on an idle driver.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        gc_seconds = 0.0
        while not stop_event.wait(
            max(_MIN_GC_INTERVAL_SECONDS, gc_seconds / _MAX_GC_TIME_FRACTION)
        ):
            start_time = time.monotonic()
            spark._jvm.System.gc()
            gc_seconds = time.monotonic() - start_time

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
