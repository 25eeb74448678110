"""Named query discovery for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridhouse.analytics import queries as analytics
from gridhouse.learning import queries as learning
from gridhouse.plans import queries as plans
from gridhouse.quality import queries as quality
from gridhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules, keyed by name.

    Each function takes a SparkSession and a directory path.
    """
    return {
        name: function
        for module in (plans, quality, analytics, learning, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
