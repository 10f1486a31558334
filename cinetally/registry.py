"""Query registry: the public functions of the ``queries`` modules, each taking a session and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "jobs",
    "plans",
    "streaming",
    "graph",
    "models",
    "operators",
    "sources",
    "sinks",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = (import_module(f"cinetally.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
