"""Predefined queries over a folder of input tables.

Each query takes `(spark, sf_dir)` and returns a DataFrame. Queries that run a job write to a new
scratch folder and read the output back; the input tables are never modified.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "sf_dir"] and not name.startswith("_"):
                queries[name] = function
    return queries
