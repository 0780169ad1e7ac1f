"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heliovine.queries import (
    audits,
    files,
    incremental,
    models,
    places,
    radiation,
    rankings,
    stations,
    statistics,
    steps,
    streams,
    study,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    study,
    rankings,
    radiation,
    statistics,
    models,
    files,
    places,
    stations,
    audits,
    incremental,
    streams,
    steps,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
