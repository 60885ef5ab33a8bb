"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(*actions: Callable[[], Any], max_workers: int = 8) -> list[Any]:
    """Run actions in a thread pool and return their results in order.

    This lets a small write use the cores that a large one leaves idle. All actions finish before
    the first failure is raised, and they inherit the caller's job group, tags and context.
    """
    if len(actions) == 1:
        return [actions[0]()]
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
