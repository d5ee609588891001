"""Registry of the built-in queries and their reference SQL.

Each query's SQL is in the ``sql`` folder of its package. It is a straightforward DuckDB
implementation, written independently of the Spark plan, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

_PACKAGES = (
    "starmart.plans",
    "starmart.analysis",
    "starmart.models",
    "starmart.streaming",
)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover every function that takes ``(spark, data_dir)`` and returns a DataFrame."""
    queries = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__
        ):
            module = importlib.import_module(f"{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                signature = inspect.signature(function)
                if (
                    function.__module__ == module.__name__
                    and list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    queries[name] = function
    return queries


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }


def resolve_sql_dependencies(sql: str) -> str:
    """Recursively inline the queries listed in ``-- uses:`` lines as CTEs, in dependency order."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for line in _USES_PATTERN.findall(text):
            for name in line.split(", "):
                collect_dependencies(sql_files()[name])
                dependencies.setdefault(name, sql_files()[name])

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{text})" for name, text in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql


def equivalent_sql(name: str) -> str:
    """Return a single DuckDB statement over the source tables, equivalent to the named query."""
    return resolve_sql_dependencies(sql_files()[name])
