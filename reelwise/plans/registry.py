"""Registry of built-in queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelwise.plans import (
    catalog,
    models,
    profiles,
    ratings,
    recommendations,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Find the public functions defined in `modules` that are annotated to return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.get_annotations(function, eval_str=True).get("return") is DataFrame
    }


QUERIES = discover_queries(
    catalog, reports, profiles, ratings, models, recommendations, streams
)
