"""Registry of runnable queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from clickreel.plans import films, graph, models, pages, reports, streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (pages, reports, streams, films, models, graph)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def equivalent_sql() -> dict[str, str]:
    """Return the DuckDB statement for each query that has an exact SQL equivalent."""
    modules = [
        import_module(f"{m.__name__}_sql")
        for m in (pages, reports, streams, films, graph)
    ]
    return {
        name: getattr(module, name.upper())
        for name in all_queries()
        for module in modules
        if hasattr(module, name.upper())
    }
