"""Query registry. Each query takes a session and a data directory and returns a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "analytics", "network", "models")
_registry: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function as a query, exposing it in the CLI under its name."""
    _registry[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name, in alphabetical order."""
    for name in _PACKAGES:
        package = importlib.import_module(f"skyledger.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_registry.items()))
