"""Predefined queries over a data directory: functions of ``(spark, data_dir)`` that return a DataFrame.

Queries that write tables or files also take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. If a query can be expressed in plain SQL, the accompanying
``<NAME>_SQL`` constant holds its DuckDB reference implementation, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartcast.queries import (
    activity,
    cleaning,
    columns,
    conversion,
    estimates,
    features,
    history,
    late_clicks,
    loading,
    missing,
    model,
    profiling,
    stat_maps,
    statistics,
)

QUERY_MODULES = (
    loading,
    cleaning,
    missing,
    profiling,
    statistics,
    estimates,
    conversion,
    activity,
    columns,
    stat_maps,
    features,
    history,
    model,
    late_clicks,
)


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
