"""Registry of the library's queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "marquee.ingest.queries",
    "marquee.snapshot.queries",
    "marquee.metrics.queries",
    "marquee.reports.queries",
    "marquee.plans.queries",
    "marquee.quality.queries",
    "marquee.catalog.queries",
    "marquee.trends.queries",
    "marquee.models.queries",
    "marquee.streaming.queries",
    "marquee.steps.loading",
    "marquee.steps.conforming",
    "marquee.steps.scoring",
    "marquee.steps.reporting",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name. Each takes a session and a data directory."""
    return {
        name: function
        for module_name in QUERY_MODULES
        for name, function in vars(import_module(module_name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module_name
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for `query`, if any, by its uppercased name in the sibling `sql` module."""
    module_name = f"{query.__module__.rpartition('.')[0]}.sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )
