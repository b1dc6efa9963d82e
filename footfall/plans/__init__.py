"""Predefined queries over a data directory, grouped by subject area.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
tables also take an ``output`` directory, which defaults to a new one in ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have a reference implementation in an adjacent NAME.sql,
written in DuckDB's dialect and not optimized for scale. Tests compare each query against its SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public query functions of every subpackage, keyed by name."""
    module_names = [
        f"{__name__}.{subpackage.name}.queries"
        for subpackage in pkgutil.iter_modules(__path__)
    ]
    return {
        name: query
        for module in map(importlib.import_module, module_names)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs, such as ``openings``, to a SQL query."""
    shared_ctes = (
        Path(__file__).with_name("definitions.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{sql})"


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, if any. The SQL expects views named after the tables."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
