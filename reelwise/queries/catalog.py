"""Look up queries and their SQL definitions by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelwise.queries import (
    baselines,
    evaluation,
    list_quality,
    models,
    preparation,
    profile,
    recommendations,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    preparation,
    profile,
    baselines,
    evaluation,
    models,
    recommendations,
    list_quality,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_definition(query: Query) -> str | None:
    """Return the equivalent SQL for a query, or None if it has no SQL definition."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
