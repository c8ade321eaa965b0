"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import (
    checks,
    customers,
    extracts,
    loads,
    monitoring,
    products,
    sales,
    site,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loads,
    extracts,
    checks,
    sales,
    customers,
    products,
    site,
    monitoring,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function in the query modules that takes `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
