"""Registry of built-in queries and their reference SQL.

Every public function in a subpackage's `queries` module is a query that takes `(spark, data_dir)`.
If it can be expressed in SQL, its reference is the file of the same name in the adjacent `sql` directory. The SQL
targets DuckDB and favours clarity over performance. The tests validate the queries against it.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "plans",
    "ingest",
    "tracks",
    "encounters",
    "incidents",
    "traffic",
    "vessels",
    "streaming",
    "learning",
)

# SQL files may call haversine_m with four simple arguments; the call is expanded inline before execution.
_HAVERSINE_CALL = re.compile(
    r"haversine_m\(\s*([^(),]+),\s*([^(),]+),\s*([^(),]+),\s*([^(),]+?)\s*\)"
)
_HAVERSINE = (
    r"(CASE WHEN \1 + \2 + \3 + \4 IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(\3 - \1) / 2), 2)"
    r" + cos(radians(\1)) * cos(radians(\3)) * pow(sin(radians(\4 - \2) / 2), 2)))) END)"
)


def queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = (
        import_module(f"searoom.{subpackage}.queries") for subpackage in SUBJECTS
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL."""
    return name in _load_sql_files()


def sql(name: str) -> str:
    """Build a single SQL statement over the input tables, including the SQL files it depends on as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(
            r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[current]
        )
        dependencies[current] = sorted(set(filter(has_sql, referenced_tables)))
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return _HAVERSINE_CALL.sub(
        _HAVERSINE, "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
