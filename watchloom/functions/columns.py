"""Small helpers for building expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*names: str) -> Column:
    """Return true where no named column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def is_true(condition: Column | str) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def lookup(
    key: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``key`` in a small ``mapping`` whose values may be literals or columns."""
    return F.coalesce(
        *(F.when(column(key) == k, F.lit(v)) for k, v in mapping.items()),
        F.lit(default),
    )


def coalesce_to_empty_array(values: Column | str) -> Column:
    return F.coalesce(values, F.array())


def as_sorted_set(values: Column | str) -> Column:
    """Return the sorted, distinct, non-null elements of an array, or an empty array for null input."""
    return F.sort_array(
        F.array_distinct(F.array_compact(coalesce_to_empty_array(values)))
    )


def collect_sorted(value: Column | str) -> Column:
    """Aggregate each group's distinct non-null values into a sorted array."""
    return F.sort_array(F.collect_set(value))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so Catalyst does not inline it into every downstream filter."""
    return F.explode(F.array(value))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
