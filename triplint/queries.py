"""Discover the library's queries by name.

A query is a public function with the exact signature ``(spark, location)`` that returns a DataFrame. Any query added
to a module in the packages below is automatically available to the CLI and the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triplint import analyses, models, operators, plans, schemas, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    queries = {}
    for package in (plans, operators, schemas, analyses, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                ) == ["spark", "location"]:
                    queries[name] = function
    return queries
