"""Registry of built-in queries: the public `(spark, data_dir)` functions in each package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "jobs",
    "reports",
    "trends",
    "quality",
    "graph",
    "models",
    "streaming",
    "sources",
    "sinks",
    "plans",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries, keyed by name."""
    module = importlib.import_module(f"tunelake.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
