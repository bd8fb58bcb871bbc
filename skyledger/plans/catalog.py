"""Discovery of jobs and their equivalent DuckDB queries."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    battery,
    contacts,
    ingestion,
    live,
    maintenance,
    models,
    quality,
    reports,
    signal,
    silver,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    silver,
    reports,
    quality,
    battery,
    signal,
    contacts,
    live,
    maintenance,
    models,
)
_SQL = resources.files(__package__) / "sql"


def jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_ctes(query: str) -> str:
    """Prepend the shared common table expressions to a SELECT query."""
    return f"{(_SQL / 'shared_steps.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def sql_statements() -> dict[str, str]:
    """Return a self-contained query for each job that has one, over views named after the input tables."""
    sql_files = {name: _SQL / f"{name}.sql" for name in jobs()}
    return {
        name: with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        for name, sql_file in sql_files.items()
        if sql_file.is_file()
    }
