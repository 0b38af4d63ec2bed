"""Finding the queries by name. Run this module to print ``docs/queries.md``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from threadpulse.queries import (
    archive,
    crawl,
    estimates,
    files,
    jobs,
    keywords,
    learning,
    pages,
    sentiment,
    streams,
    trends,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    pages,
    files,
    crawl,
    archive,
    keywords,
    sentiment,
    trends,
    estimates,
    learning,
    upkeep,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        query.__name__: query
        for module in _MODULES
        for query in _get_module_queries(module)
    }


def render_overview() -> str:
    """Render a Markdown overview of the queries from their docstrings."""
    lines = [
        "# Queries",
        "",
        "Run one with `threadpulse query <name> --data <folder>`.",
    ]
    for module in _MODULES:
        lines += ["", f"## {module.__name__}", "", module.__doc__, ""]
        lines += [
            f"- `{query.__name__}`: {query.__doc__}"
            for query in _get_module_queries(module)
        ]
    return "\n".join(lines)


def _get_module_queries(module: ModuleType) -> list[Query]:
    """Return the public functions defined in ``module``, excluding imported ones."""
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    ]


if __name__ == "__main__":
    print(render_overview())
