"""Look up the built-in jobs and reports by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from millrace.queries import (
    bad_lines,
    customers,
    estimates,
    landed,
    layouts,
    loads,
    merges,
    monitoring,
    quality,
    refinement,
    streams,
)

_QUERY_MODULES = (
    landed,
    refinement,
    bad_lines,
    loads,
    merges,
    quality,
    monitoring,
    estimates,
    layouts,
    customers,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the SQL equivalent of ``query`` with its default arguments, or ``None`` if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
