"""Discover the built-in queries and their reference SQL.

Each package defines its queries in ``queries.py`` as functions that take a session and a data
directory. Where plain SQL can express a query, the package's ``sql/<name>.sql`` provides a DuckDB
reference implementation, written for simplicity rather than scale; the tests compare the two
results. A ``-- uses: a, b`` directive includes the named statements as CTEs, and ``a as t`` makes
``a`` shadow the raw table ``t`` in all subsequent statements.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "quality",
    "service_requests",
    "traffic",
    "collisions",
    "assets",
    "citywide",
    "streaming",
    "models",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    queries_by_name = {}
    for package in PACKAGES:
        module = import_module(f"{__package__}.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and inspect.getmodule(member) is module
            )
            if is_module_function and not name.startswith("_"):
                queries_by_name[name] = member
    return queries_by_name


def load_sql_files() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    sql_dirs = (
        resources.files(f"{__package__}.{package}") / "sql" for package in PACKAGES
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def build_statement(name: str) -> str:
    """Build the named SQL query as a single statement over the raw tables."""
    return with_dependencies(load_sql_files()[name])


def with_dependencies(sql: str) -> str:
    """Return ``sql`` with its direct and transitive dependencies prepended as CTEs."""
    sql_by_name, dependencies = load_sql_files(), {}

    def collect_dependencies(statement: str) -> None:
        for directive in _USES_PATTERN.findall(statement):
            for entry in directive.split(", "):
                name, _, alias = entry.partition(" as ")
                collect_dependencies(sql_by_name[name])
                dependencies.setdefault(alias or name, sql_by_name[name])

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS (\n{statement}\n)"
        for name, statement in {**dependencies, "stated": sql}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM stated"
