"""Shared helpers for training MLlib models."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from watchloom.session import shuffle_partitions, run_concurrently


def with_deterministic_order(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by a unique ``key``. MLlib samples by row position, so this makes seeded fits reproducible."""
    return df.repartition(
        shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key)


def fit_in_parallel(candidates: Sequence[tuple[Estimator, DataFrame]]) -> list[Model]:
    """Fit the candidate estimators concurrently, so the cluster does not idle between their many short jobs."""
    fit_calls = (partial(estimator.fit, df) for estimator, df in candidates)
    return run_concurrently(candidates[0][1].sparkSession, *fit_calls)
