"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries import (
    building,
    customers,
    exploring,
    incremental,
    investigating,
    predicting,
    quality,
    reporting,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    quality,
    building,
    incremental,
    customers,
    reporting,
    exploring,
    investigating,
    predicting,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
