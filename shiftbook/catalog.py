"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "deliveries",
    "validation",
    "reports",
    "analytics",
    "audits",
    "streaming",
    "models",
)


def discover_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"shiftbook.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = {
    name: query for area in AREAS for name, query in discover_queries(area).items()
}
