"""Join helpers for skewed keys.

Adaptive query execution splits a skewed join across tasks, but only if both sides come directly from a shuffle. A side
that was just grouped by the join key does not: Spark reuses its partitioning, and once that side is too large to
broadcast, a single task processes all rows of the hot key. These joins pack the keys into a new struct column to force
a separate shuffle on each side. A small side is still broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import all_not_null
from watchloom.session import materialize

MAX_BROADCAST_ROWS = 100_000


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    left, right = (df.withColumn("_keys", F.struct(*keys)) for df in (rows, other))
    return left.join(right.drop(*keys), "_keys", how).drop("_keys")


def join_skewed(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a standard inner, left, semi or anti join that tolerates skew however ``other`` is partitioned."""
    return null_safe_join(rows, other.filter(all_not_null(*keys)), keys, how)


def with_key_in(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``others``, using a semi join. Either side may be skewed."""
    return join_skewed(rows, others.select(*keys).distinct(), keys, "left_semi")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a table and add a broadcast hint if its row count is within the limit. Assumes narrow rows."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a side that grows with the data.

    Spark's size estimate ignores ``explode``, so it could otherwise broadcast a large table.
    """
    return rows.hint("merge")
