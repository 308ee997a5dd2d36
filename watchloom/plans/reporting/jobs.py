"""Reporting jobs for service health, incident response and platform health."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from watchloom.functions.times import HOUR
from watchloom.operators import reporting
from watchloom.settings import DEFAULTS, Settings
from watchloom.sources.tables import read_table, read_tables


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise traffic, error rate and latency per service and hour."""
    return reporting.health_by_period(
        read_table(spark, data_dir, "app_logs"), HOUR, "hour_start"
    )


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate daily latency percentiles per service and across all services, accurate to within ``rank_error``."""
    return reporting.estimate_latency_percentiles(
        read_table(spark, data_dir, "app_logs"), rank_error
    )


def sla_compliance(
    spark: SparkSession, data_dir: str, objective: float = 0.999
) -> DataFrame:
    """Report availability SLO compliance per service and day, per service, and overall."""
    return reporting.compute_availability(
        read_table(spark, data_dir, "app_logs"), Fraction(str(objective))
    )


def response_time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time to detect, acknowledge and resolve incidents (MTTD, MTTA, MTTR) per team and day."""
    tables = read_tables(
        spark, data_dir, "incident_tickets", "alert_actions", "service_catalog"
    )
    return reporting.compute_response_times(*tables)


def daily_platform_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily platform health: volume, redeliveries, lateness, anomalies, alerts and detection delay."""
    tables = read_tables(
        spark, data_dir, "metric_samples", "monitor_signals", "incident_tickets"
    )
    return reporting.compute_platform_health(
        *tables, settings.voting, settings.stream.lateness
    )
