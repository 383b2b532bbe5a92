"""Expressions for building sort keys, combining conditions and collecting matching labels."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, when


def nulls_last_sort_keys(*names: str) -> list[Column]:
    """Return sort keys that order each column's nulls last, even in a struct comparison."""
    return [key for name in names for key in (col(name).isNull(), col(name))]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def collect_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in input order. Null counts as false."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )
