"""Predefined queries over a health deployment's table directory.

Each query takes ``(spark, tables)`` and returns a DataFrame. Queries that run a job write its
output to a new directory under ``spark.checkpoint.dir`` and read the result back. Tests compare
a query against the equivalent DuckDB SQL in ``<name>.sql``, stored next to the query's module.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public query functions from all subpackages, keyed by name."""
    subpackages = [
        import_module(f"{__name__}.{m.name}")
        for m in pkgutil.iter_modules(__path__)
        if m.ispkg
    ]
    return {
        name: function
        for module in subpackages
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and name[0] != "_"
    }


def equivalent_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent (e.g. estimates)."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
