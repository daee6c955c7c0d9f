"""Look up the named queries and the reference SQL that defines their expected results.

The files in ``sql/`` are plain, unoptimised DuckDB statements, kept as an independent check on
the Spark code. A statement may select from another by its name.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame

from promolens.queries import (
    dashboards,
    engagement,
    exports,
    predictions,
    publishing,
    reports,
    rules,
    streams,
    tags,
)

_QUERY_MODULES = (
    reports,
    tags,
    rules,
    exports,
    publishing,
    engagement,
    dashboards,
    streams,
    predictions,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session and a data directory; some take dates."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def statements() -> dict[str, str]:
    """Return all SQL statements by name, including helpers used only by other statements."""
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_file in (files(__package__) / "sql").iterdir()
    }


def statements_behind(name: str) -> list[str]:
    """Return the transitive dependencies of statement ``name`` in topological order."""
    dependencies = []
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name]):
        if source in statements():
            dependencies += [*statements_behind(source), source]
    return list(dict.fromkeys(dependencies))


def get_standalone_sql(name: str) -> str:
    """Return SQL that computes ``name`` from the input tables, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in [*statements_behind(name), name]
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
