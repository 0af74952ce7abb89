"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "quintet.plans.films",
    "quintet.plans.deliveries",
    "quintet.plans.sentiment",
    "quintet.streaming",
    "quintet.plans.passengers",
    "quintet.plans.experiments",
    "quintet.plans.notebooks",
    "quintet.plans.audio",
    "quintet.plans.charts",
)


def discover_queries(
    packages: Sequence[str] = QUERY_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for package in packages
        for name, function in vars(import_module(f"{package}.queries")).items()
        if inspect.isfunction(function)
        and function.__module__ == f"{package}.queries"
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
