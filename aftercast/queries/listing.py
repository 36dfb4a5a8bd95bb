"""Discovery of the built-in queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from aftercast.queries import (
    analyses,
    checks,
    controls,
    dashboards,
    dimensions,
    facts,
    learned,
    loads,
    reports,
    trends,
)

_QUERY_MODULES = (
    reports,
    loads,
    facts,
    dashboards,
    trends,
    checks,
    controls,
    dimensions,
    analyses,
    learned,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
