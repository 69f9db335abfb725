"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtside.plans import (
    games,
    ingestion,
    lineups,
    models,
    publishing,
    quality,
    reports,
    seasons,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    ingestion,
    publishing,
    reports,
    games,
    lineups,
    seasons,
    quality,
    models,
    streams,
    steps,
)

QUERIES: dict[str, Query] = {
    name: query
    for module in AREAS
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
