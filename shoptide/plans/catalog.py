"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shoptide.plans import (
    audits,
    curation,
    ingestion,
    predictions,
    realtime,
    reports,
    serving,
)

Queries = dict[str, Callable[..., DataFrame]]

_QUERY_MODULES = (ingestion, realtime, serving, curation, audits, reports, predictions)


def all_queries() -> Queries:
    """Return every public function in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in _get_module_queries(module).items()
    }


def describe_queries() -> str:
    """Format each query's name and docstring summary, grouped by module."""
    lines = []
    for module in _QUERY_MODULES:
        lines.append(f"\n{_get_docstring_summary(module)}")
        lines += [
            f"  {name}: {_get_docstring_summary(query)}"
            for name, query in _get_module_queries(module).items()
        ]
    return "\n".join(lines)


def _get_module_queries(module: ModuleType) -> Queries:
    return {
        name: query
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_docstring_summary(obj: object) -> str:
    return (obj.__doc__ or "").partition("\n")[0]
