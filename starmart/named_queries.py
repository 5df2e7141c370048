"""Registry of named queries, discovered from each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "etl.queries",
    "etl.step_queries",
    "quality.queries",
    "plans.queries",
    "reports.queries",
    "customers.queries",
    "products.queries",
    "models.queries",
)


def load_named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a Spark session and a directory of tables."""
    modules = (import_module(f"starmart.{name}") for name in _QUERY_MODULES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
