"""Query discovery. A query is a public `(spark, data_dir)` function in the plans or streaming package."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablework import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if (
                    has_query_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return queries


def load_sql_definition(query: Query) -> str | None:
    """Load the equivalent DuckDB SQL from the file next to `query`, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
