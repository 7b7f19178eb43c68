"""Query discovery and lookup by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "refreshes",
    "recovery",
    "worklists",
    "archive",
    "registry",
    "documents",
    "extraction",
    "tables",
    "audits",
    "molecules",
    "polymers",
    "supersession",
    "timings",
    "models",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
