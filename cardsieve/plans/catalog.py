"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardsieve.plans import (
    alerts,
    evaluation,
    exports,
    features,
    messages,
    modelling,
    reports,
    steps,
    streams,
)

QUERY_MODULES = (
    exports,
    messages,
    features,
    modelling,
    evaluation,
    alerts,
    reports,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
