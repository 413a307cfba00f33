"""Small expression builders shared by the operators."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks, which JSON field names may contain, are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def columns_to_struct(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct. Structs compare field by field: strings by code point, nulls first."""
    return F.struct(*map(quoted, names))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if ``conditions`` is empty."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if ``conditions`` is empty."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching condition, or ``default`` if none match."""
    (first_label, first_condition), *remaining = conditions.items()
    case_expr = F.when(first_condition, first_label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )
