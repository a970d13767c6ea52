"""Every ready-made query by name. Each takes a session and a data folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "matching",
    "dimensions",
    "plans",
    "streaming",
    "warehouse",
    "quality",
    "repairs",
    "upkeep",
    "reports",
    "analysis",
    "models",
)


def queries() -> dict[str, Query]:
    """Collect the public functions of each package's `queries` module."""
    modules = [import_module(f"pitwall.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
