"""Discover the built-in queries: functions that take a SparkSession and data directory and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "plans",
    "maintenance",
    "quality",
    "matching",
    "reports",
    "streaming",
    "sketches",
    "graph",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"playmart.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
