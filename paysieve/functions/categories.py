"""Column expressions for category mapping and rule evaluation."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def lookup_with_default(category: Column, mapping: Mapping, default: object) -> Column:
    """Map a category to its value, falling back to `default` for unmapped or null categories."""
    cases = [when(category == key, value) for key, value in mapping.items()]
    return coalesce(*cases, lit(default))


def priority_rank(category: Column, priority_order: Sequence[str]) -> Column:
    """Return a rank that is highest for the first category and 0 for unlisted or null ones."""
    ranks = {
        name: len(priority_order) - index for index, name in enumerate(priority_order)
    }
    return lookup_with_default(category, ranks, 0)


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return functools.reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Return true if any of the named columns is null."""
    return any_of(col(name).isNull() for name in columns)
