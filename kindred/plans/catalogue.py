"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kindred.plans import (
    estimates,
    evaluations,
    insights,
    intake,
    learned,
    merges,
    steps,
    streams,
    suggestions,
)

QUERY_MODULES = (
    intake,
    merges,
    suggestions,
    evaluations,
    insights,
    streams,
    estimates,
    learned,
    steps,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
