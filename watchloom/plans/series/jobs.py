"""Jobs that transform and correlate metric series."""

from pyspark.sql import DataFrame, SparkSession

from watchloom.functions.times import FIVE_MINUTES, QUARTER_HOUR
from watchloom.operators import correlation, series, topology
from watchloom.sources.tables import read_table, read_tables


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to five-minute intervals and forward-fill gaps."""
    return series.resample(read_table(spark, data_dir, "metric_samples"), FIVE_MINUTES)


def latest_hot_points(spark: SparkSession, data_dir: str, count: int = 60) -> DataFrame:
    """Return the latest ``count`` points per series from the last 24 hours, used as the detectors' input window."""
    latest = series.get_recent_points(
        read_table(spark, data_dir, "metric_samples"), count
    )
    return latest.select(*series.SERIES_KEYS, "recency", "event_id", "ts", "value")


def annotate_series_for_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series into 15-minute buckets, adding the previous day's value and an active incident flag."""
    return series.chart_series(
        *read_tables(spark, data_dir, "metric_samples", "incident_tickets"),
        QUARTER_HOUR
    )


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each service's metrics."""
    return correlation.correlate_service_metrics(
        series.bucket_means(read_table(spark, data_dir, "metric_samples"), FIVE_MINUTES)
    )


def leading_indicators(
    spark: SparkSession, data_dir: str, max_lag: int = 6
) -> DataFrame:
    """For each dependency edge, find which service's latency leads and the lag in five-minute steps."""
    samples, catalog = read_tables(spark, data_dir, "metric_samples", "service_catalog")
    latency = series.bucket_means(
        samples.filter("metric_name = 'latency'"), FIVE_MINUTES
    )
    return correlation.find_best_lags(
        latency, topology.calls(catalog), FIVE_MINUTES, max_lag
    )
