"""Discovery of named queries and their reference SQL."""

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("plans", "quality", "analytics", "incremental", "streaming", "models")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"dueline.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of each package's ``sql/<name>.sql`` files, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_reference_sql(name: str) -> str:
    """Return a query's reference implementation in DuckDB SQL over the tracker tables.

    Tests use it as a simple, independent check of the business rules; no job runs it.
    Each ``{{other}}`` placeholder expands to the SQL file of that name as a subquery.
    """
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_reference_sql(match[1])})", template
    )
