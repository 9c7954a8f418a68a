"""Combinators over lists of conditions and values."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def true_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_remove(
        F.array(
            *(F.when(cond, label).otherwise("") for label, cond in conditions.items())
        ),
        "",
    )


def stack_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator expression that explodes each input row into ``rows``, which must all have the same fields."""
    structs = (
        F.named_struct(
            *(arg for name, value in row.items() for arg in (F.lit(name), value))
        )
        for row in rows
    )
    return F.inline(F.array(*structs))


def fingerprint(*columns: str) -> Column:
    """Compute a 64-bit hash of the columns. Unlike plain ``xxhash64``, it distinguishes (null, 1) from (1, null)."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))
