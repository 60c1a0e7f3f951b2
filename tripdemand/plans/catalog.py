"""Discovery of named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripdemand.plans import (
    backtests,
    demand,
    distributions,
    maps,
    patterns,
    predictions,
    quality,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    quality,
    patterns,
    distributions,
    maps,
    demand,
    training,
    streams,
    predictions,
    backtests,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
