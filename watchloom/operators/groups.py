"""Ordered per-key operations that stay parallel under data skew.

A window sends all rows of a key to one task. That is the cheapest plan for most keys, but it does not scale to hot
keys such as the busiest service in a fleet. :class:`Groups` detects oversize groups once. Ordinary groups use plain
windows, while oversize groups are range-partitioned, processed in parallel and merged exactly.
Both paths produce the same results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchloom.operators.joins import null_safe_join
from watchloom.session import materialize, max_group_rows, shuffle_partitions

Order = Sequence[Column | str]

# Maximum number of keys to match with a literal IN list; larger sets use a join.
MAX_LISTED_KEYS = 2_000

# Group sizes are estimated from a sample in which a group at the limit has this many rows.
_SAMPLED_ROWS_AT_LIMIT = 1_000


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged: ``sum``, ``min`` or ``max`` of a value."""

    function: str
    value: Column | str

    def of(self, value: Column | str) -> Column:
        return getattr(F, self.function)(value)

    def merge(self, left: str, right: str) -> Column:
        if self.function == "sum":
            return F.coalesce(F.col(left) + F.col(right), left, right)
        return (
            F.least(left, right) if self.function == "min" else F.greatest(left, right)
        )


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys``, with groups too large for one task split into ``oversize`` (None if there are none).

    ``oversize_rows`` is the estimated total row count of the oversize groups, if available.
    """

    keys: Sequence[str]
    ordinary: DataFrame
    oversize: DataFrame | None
    few_oversize: bool
    oversize_rows: float | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        limit: int | None = None,
        counted: DataFrame | None = None,
    ) -> Self:
        """Detect groups with more than approximately ``limit`` rows, using one job over the key columns.

        If ``rows`` is expensive to compute, pass a cheaper table with at least as many rows per key as ``counted``.
        """
        limit = limit or max_group_rows(rows.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
        # Hashing treats null like any other key. A collision is harmless: it only splits a group unnecessarily.
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        sample = (rows if counted is None else counted).sample(fraction, seed=0)
        hot_keys = (
            sample.groupBy(F.expr(f"{key_hash} AS _hash"))
            .count()
            .filter(f"count > {limit * fraction}")
        )
        counts_by_hash = {
            f"{hash_value}L": count
            for hash_value, count in hot_keys.take(MAX_LISTED_KEYS + 1)
        }
        if not counts_by_hash:
            return cls(keys, rows, None, True)
        if len(counts_by_hash) <= MAX_LISTED_KEYS:
            is_hot = F.expr(f"{key_hash} IN ({', '.join(counts_by_hash)})")
            return cls(
                keys,
                rows.filter(~is_hot),
                rows.filter(is_hot),
                True,
                sum(counts_by_hash.values()) / fraction,
            )
        hot_keys, join_condition = materialize(hot_keys.select("_hash")), F.expr(
            f"{key_hash} = _hash"
        )
        return cls(
            keys,
            rows.join(hot_keys, join_condition, "left_anti"),
            rows.join(hot_keys, join_condition, "left_semi"),
            False,
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.oversize is None
            else self.ordinary.unionByName(self.oversize)
        )

    def map(
        self,
        transform: Callable[[DataFrame], DataFrame],
        oversize_transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Self:
        """Apply ``transform`` to all groups, using ``oversize_transform`` instead for oversize groups if given."""
        oversize = (
            None
            if self.oversize is None
            else (oversize_transform or transform)(self.oversize)
        )
        return replace(self, ordinary=transform(self.ordinary), oversize=oversize)

    def distinct(self, order_by: Sequence[str] = ()) -> Self:
        """Deduplicate rows. Ordinary groups share a single shuffle with downstream steps.

        If ``order_by`` matches those steps, the sort is shared too, so each task buffers its rows only once.
        """

        def deduplicate_within_groups(rows: DataFrame) -> DataFrame:
            rows = rows.repartition(*self.keys)
            return (
                _deduplicate_by_sort(rows, self.keys, order_by)
                if order_by
                else rows.distinct()
            )

        return self.map(deduplicate_within_groups, lambda rows: rows.distinct())

    def running(self, order_by: Order, **totals: MergeableAggregate) -> Self:
        """Add running aggregates over each group, up to and including the current row."""
        return self.map(
            lambda rows: _running_totals_by_window(rows, self.keys, order_by, totals),
            lambda rows: _running_totals_by_range(
                rows, self.keys, order_by, totals, self.oversize_rows
            ),
        )

    def numbered(self, order_by: Order, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.running(order_by, **{name: MergeableAggregate("sum", F.lit(1))})

    def looking_back(
        self,
        order_by: Order,
        lookback_rows: int,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> Self:
        """Apply ``transform(rows, window)``, whose window functions may read up to ``lookback_rows`` preceding rows."""
        block_window = Window.partitionBy(*self.keys, "_block").orderBy("_place")
        return self.map(
            lambda rows: transform(
                rows, Window.partitionBy(*self.keys).orderBy(*order_by)
            ),
            lambda rows: apply_in_blocks(
                rows,
                self.keys,
                order_by,
                lookback_rows,
                lambda blocks: transform(blocks, block_window),
                self.oversize_rows,
            ),
        )

    def with_quantiles(self, value: str, **probabilities: float) -> Self:
        """Add the group's exact, linearly interpolated quantiles of ``value`` to each of its rows."""

        def add_quantiles_by_window(rows: DataFrame) -> DataFrame:
            quantiles = F.percentile(value, list(probabilities.values())).over(
                Window.partitionBy(*self.keys)
            )
            quantile_columns = {
                name: F.col("_quantiles")[index]
                for index, name in enumerate(probabilities)
            }
            return (
                rows.withColumn("_quantiles", quantiles)
                .withColumns(quantile_columns)
                .drop("_quantiles")
            )

        def add_quantiles_by_rank(rows: DataFrame) -> DataFrame:
            rows = materialize(rows)
            return self._with_key_figures(
                rows, self._quantiles_by_rank(rows, value, probabilities)
            )

        return self.map(add_quantiles_by_window, add_quantiles_by_rank)

    def summarize(
        self, aggregates: Sequence[Column], value: str, **probabilities: float
    ) -> DataFrame:
        """Return one row per group with ``aggregates`` and the exact quantiles of ``value``."""

        def summarize_in_one_pass(rows: DataFrame) -> DataFrame:
            quantiles = (
                F.percentile(value, probability).alias(name)
                for name, probability in probabilities.items()
            )
            return rows.groupBy(*self.keys).agg(*aggregates, *quantiles)

        def summarize_by_rank(rows: DataFrame) -> DataFrame:
            quantiles = self._quantiles_by_rank(rows, value, probabilities)
            return self._with_key_figures(
                rows.groupBy(*self.keys).agg(*aggregates), quantiles
            )

        return self.map(summarize_in_one_pass, summarize_by_rank).rows()

    def _with_key_figures(self, rows: DataFrame, key_stats: DataFrame) -> DataFrame:
        """Left join a table with one row per oversize key, broadcasting it if there are known to be few such keys."""
        return null_safe_join(
            rows,
            F.broadcast(key_stats) if self.few_oversize else key_stats,
            self.keys,
            "left",
        )

    def _quantiles_by_rank(
        self, rows: DataFrame, value: str, probabilities: dict[str, float]
    ) -> DataFrame:
        """Compute exact quantiles per group from the cumulative frequencies of its distinct values."""
        non_null_rows = rows.filter(F.col(value).isNotNull())
        value_counts = materialize(
            non_null_rows.groupBy(*self.keys, value).agg(F.count("*").alias("_copies"))
        )
        cumulative_count = {"_through": MergeableAggregate("sum", "_copies")}
        ranked = _running_totals_by_range(
            value_counts, self.keys, [value], cumulative_count, self.oversize_rows
        )
        group_sizes = value_counts.groupBy(*self.keys).agg(
            F.sum("_copies").alias("_size")
        )

        def interpolate_quantile(probability: float) -> Column:
            position = (F.col("_size") - 1) * probability
            lower = F.min(F.when(F.col("_through") > F.floor(position), F.col(value)))
            upper = F.min(F.when(F.col("_through") > F.ceil(position), F.col(value)))
            return lower + (upper - lower) * F.max(position - F.floor(position))

        quantiles = (
            interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
        return (
            self._with_key_figures(ranked, group_sizes)
            .groupBy(*self.keys)
            .agg(*quantiles)
        )


def _running_totals_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    totals: dict[str, MergeableAggregate],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {name: agg.of(agg.value).over(running_window) for name, agg in totals.items()}
    )


def _rows_per_block(rows: DataFrame) -> int:
    return max(max_group_rows(rows.sparkSession) // 4, 1)


def _running_totals_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    totals: dict[str, MergeableAggregate],
    estimated_rows: float | None,
) -> DataFrame:
    """Run a parallel prefix scan: compute running totals per range, then merge in the totals of preceding ranges.

    Spark collects a few hundred sample keys per range partition, so ``estimated_rows`` caps the partition count.
    """
    num_partitions = 4 * shuffle_partitions(rows.sparkSession)
    if estimated_rows:
        num_partitions = min(
            num_partitions, math.ceil(estimated_rows / _rows_per_block(rows))
        )
    # Range boundaries are sampled, so materialize the partition IDs to keep both downstream branches consistent.
    partitioned = rows.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned).withColumn("_group", F.struct(*keys))
    partition_keys = ["_group", "_range"]
    prefix_aggregates = {f"_before_{name}": agg for name, agg in totals.items()}
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        partitioned.groupBy(*partition_keys)
        .agg(
            *(agg.of(agg.value).alias(name) for name, agg in prefix_aggregates.items())
        )
        .withColumns(
            {
                name: agg.of(name).over(preceding_window)
                for name, agg in prefix_aggregates.items()
            }
        )
    )
    return (
        _running_totals_by_window(partitioned, partition_keys, order_by, totals)
        .join(prefix_totals, partition_keys)
        .withColumns(
            {name: agg.merge(name, f"_before_{name}") for name, agg in totals.items()}
        )
        .drop(*partition_keys, *prefix_aggregates)
    )


def apply_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    lookback_rows: int,
    transform: Callable[[DataFrame], DataFrame],
    estimated_rows: float | None = None,
) -> DataFrame:
    """Split groups into blocks that each overlap the previous one by ``lookback_rows``, then apply ``transform``.

    ``transform`` sees each row's ``_block`` and its row number in the group as ``_place``. Output for the duplicated
    overlap rows is dropped.
    """
    block_size = max(lookback_rows, _rows_per_block(rows))
    numbered = _running_totals_by_range(
        rows,
        keys,
        order_by,
        {"_place": MergeableAggregate("sum", F.lit(1))},
        estimated_rows,
    )
    primary_block = f"(_place - 1) div {block_size}"
    last_block = f"(_place - 1 + {lookback_rows}) div {block_size}"
    blocks = numbered.selectExpr(
        "*", f"explode(sequence({primary_block}, {last_block})) AS _block"
    )
    return (
        transform(blocks).filter(f"_block = {primary_block}").drop("_place", "_block")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    count: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked from 1.

    Spark applies limits of up to 1000 to each input partition before the shuffle, so hot keys shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= count)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    return top_n_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def _deduplicate_by_sort(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate without hash tables: sorting by ``keys``, ``order_by`` and all columns makes duplicates adjacent."""
    window = Window.partitionBy(*keys).orderBy(*order_by, *rows.columns)
    is_first = F.row_number().over(window) == F.rank().over(window)
    normalized_zeros = {
        name: F.col(name) + 0.0 for name, dtype in rows.dtypes if dtype == "double"
    }
    return (
        rows.withColumn("_first", is_first)
        .filter("_first")
        .drop("_first")
        .withColumns(normalized_zeros)
    )


def deduplicate_by_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct rows, range-partitioned and sorted by ``keys``. Each key should have few rows."""
    return _deduplicate_by_sort(rows.repartitionByRange(*keys), keys)


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Iterate over each key in a partition with its batch slices. Rows must be sorted by non-null ``keys``."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        group_starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        key_values = zip(*(batch[key].take(group_starts).to_pylist() for key in keys))
        return zip(
            key_values,
            (
                batch[start:end]
                for start, end in pairwise([*group_starts.tolist(), batch.num_rows])
            ),
        )

    keyed_slices = (
        pair for batch in batches if batch.num_rows for pair in split_by_key(batch)
    )
    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(keyed_slices, itemgetter(0))
    )


def map_whole_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply a vectorised ``transform`` to chunks of complete groups. Groups must fit in a task and have non-null keys.

    For millions of tiny groups such as traces, this avoids the per-group call overhead of ``applyInPandas``.
    """
    keys = list(keys)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending_group = None
        for batch in batches:
            chunk = pd.concat([pending_group, batch], ignore_index=True)
            last_group_start = int(
                np.argmax((chunk[keys] == chunk[keys].iloc[-1]).all(axis=1))
            )
            pending_group = chunk.iloc[last_group_start:]
            if last_group_start:
                yield transform(chunk.iloc[:last_group_start])
        if pending_group is not None:
            yield transform(pending_group.reset_index(drop=True))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(process_partition, schema)
    )
