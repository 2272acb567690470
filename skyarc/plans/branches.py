"""Run independent branches of a job concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *branches: Callable[[], Any]) -> list[Any]:
    """Call every branch on its own thread, so that their Spark jobs overlap, and return the results in order."""
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(branch))
            for branch in branches
        ]
        return [future.result() for future in futures]


def run_once(compute: Callable[[], Any]) -> Callable[[], Any]:
    """Memoise a step shared by branches. The first caller runs it, and concurrent callers block until it finishes."""
    lock = threading.Lock()
    cached_compute = cache(compute)

    def get_or_compute() -> Any:
        with lock:
            return cached_compute()

    return get_or_compute
