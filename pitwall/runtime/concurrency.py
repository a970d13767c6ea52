"""Running independent Spark actions side by side."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, wraps
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions at once and return their results in order.

    Small writes leave most of a cluster idle when they take turns. Every action has ended before
    the first failure is raised, and each keeps the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in running]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> list[Any]:
    """Apply `action` to a handful of items at once and return the results in order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def shared_property(compute: Callable[[Any], Any]) -> property:
    """Cache a property so that of the actions that need it, one computes it and the others wait."""
    name = compute.__name__

    @wraps(compute)
    def get(instance: Any) -> Any:
        cached = vars(instance)
        with cached.setdefault(f"{name} lock", Lock()):
            if name not in cached:
                cached[name] = compute(instance)
            return cached[name]

    return property(get)
