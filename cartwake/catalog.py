"""Registry of the library's named queries, for use from the CLI and notebooks."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "operators",
    "reports",
    "quality",
    "streaming",
    "mining",
    "models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"cartwake.{package}.queries")
    return {
        name: member
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and the source table directory."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
