"""Correlation and lead-lag analysis of time series. Both operators expect bucket means, not raw points."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import all_not_null
from watchloom.functions.numbers import round_for_comparison
from watchloom.functions.times import to_micros
from watchloom.operators.groups import first_row_per_group
from watchloom.operators.joins import never_broadcast

MIN_SHARED_BUCKETS = 12

# A series with a range below this is treated as constant, so its correlation is undefined.
MIN_RANGE = 1e-9


def _pearson(x: str, y: str) -> list[Column]:
    has_variance = f"least(max({x}) - min({x}), max({y}) - min({y})) >= {MIN_RANGE}"
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return [
        F.count("*").alias("buckets"),
        F.expr(f"IF({has_variance}, {coefficient}, NULL) AS correlation"),
    ]


def correlate_service_metrics(buckets: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of metrics within a service."""

    def alias_join_side(name: str) -> DataFrame:
        return buckets.selectExpr(
            "service",
            "bucket_start",
            f"metric_name AS metric_{name}",
            f"value AS {name}",
        )

    return (
        alias_join_side("a")
        .join(never_broadcast(alias_join_side("b")), ["service", "bucket_start"])
        .filter("metric_a < metric_b")
        .groupBy("service", "metric_a", "metric_b")
        .agg(*_pearson("a", "b"))
        .filter(F.col("buckets") >= MIN_SHARED_BUCKETS)
    )


def find_best_lags(
    buckets: DataFrame, calls: DataFrame, step: timedelta, max_lag: int
) -> DataFrame:
    """Return the lag with the highest correlation for each caller-callee pair; positive if the callee leads."""
    bucket_index = f"unix_micros(bucket_start) div {to_micros(step)}"
    callers = buckets.selectExpr(
        "service AS caller", f"{bucket_index} AS slot", "value AS follower"
    )
    callees = buckets.selectExpr(
        "*", f"explode(sequence({-max_lag}, {max_lag})) AS lag_steps"
    ).selectExpr(
        "service AS callee",
        f"{bucket_index} + lag_steps AS slot",
        "lag_steps",
        "value AS leader",
    )
    by_lag = (
        callers.join(calls.filter("caller != callee"), "caller")
        .join(never_broadcast(callees), ["callee", "slot"])
        .groupBy("caller", "callee", "lag_steps")
        .agg(*_pearson("leader", "follower"))
        .filter((F.col("buckets") >= MIN_SHARED_BUCKETS) & all_not_null("correlation"))
    )
    return first_row_per_group(
        by_lag,
        ["caller", "callee"],
        [round_for_comparison("correlation").desc(), F.abs("lag_steps"), "lag_steps"],
    )
