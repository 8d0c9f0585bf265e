"""Predefined queries. Each takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns a DataFrame.

Queries that write results accept an ``output_dir``. It defaults to a new directory under
``spark.squallcast.outputDir``, or under the warehouse directory if that setting is not configured.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

_QUERY_MODULES = (
    "intake",
    "features",
    "models",
    "evaluation",
    "reports",
    "alerts",
    "monitoring",
    "streams",
)


def catalog() -> dict[str, Callable]:
    """Return all public query functions, keyed by name."""
    queries = {}
    for module in (import_module(f"{__name__}.{name}") for name in _QUERY_MODULES):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
