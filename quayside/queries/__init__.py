"""Predefined jobs with the signature ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables of :mod:`quayside.sources.tables` and is never modified. Jobs write to an
isolated trial environment in the shared folder, so they can be tested on a copy of production data.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs by name. A job is a public function in this package's modules that returns a DataFrame."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }


def get_reference_sql(name: str) -> str | None:
    """Return a job's equivalent DuckDB query over views of the input tables, or None if it has none."""
    path = resources.files(__name__) / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
