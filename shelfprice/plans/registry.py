"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfprice.plans import (
    articles,
    comparisons,
    deliveries,
    history,
    lookups,
    predictions,
    quality,
    streams,
)

_QUERY_MODULES = (
    deliveries,
    lookups,
    comparisons,
    history,
    quality,
    articles,
    streams,
    predictions,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
