"""Aggregate tables for the dashboards."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import all_not_null
from watchloom.functions.numbers import finite_or_null, is_finite
from watchloom.functions.severity import is_server_error
from watchloom.functions.times import arrived_late, bucket_start, seconds_between
from watchloom.operators import voting
from watchloom.operators.alerts import with_team
from watchloom.operators.cleaning import has_time_and_service, clean_logs
from watchloom.operators.groups import Groups
from watchloom.settings import VotingSettings


def health_by_period(logs: DataFrame, period: timedelta, period_col: str) -> DataFrame:
    """Compute traffic, errors, and mean and exact p95 latency per service and period."""
    log_lines = logs.filter(has_time_and_service()).select(
        "log_id",
        "service",
        bucket_start("ts", period).alias(period_col),
        is_server_error().alias("failed"),
        finite_or_null("latency_ms").alias("latency_ms"),
    )
    aggregates = [
        F.count("*").alias("requests"),
        F.count_if("failed").alias("errors"),
        F.expr("avg(int(failed)) AS error_rate"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    ]
    period_groups = Groups.of(log_lines, ["service", period_col]).distinct()
    return period_groups.summarize(aggregates, "latency_ms", p95_latency_ms=0.95)


def estimate_latency_percentiles(logs: DataFrame, rank_error: float) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency per service and across all services (null ``service``).

    The quantile sketches are merged across tasks and stay small regardless of log volume.
    """
    log_lines = clean_logs(
        logs.filter(is_finite("latency_ms")), "latency_ms"
    ).withColumn("day", F.to_date("ts"))
    percentiles = F.percentile_approx(
        "latency_ms", [0.5, 0.95, 0.99], round(2 / rank_error)
    )
    return (
        log_lines.groupingSets([["day", "service"], ["day"]], "day", "service")
        .agg(F.count("*").alias("requests"), percentiles.alias("p"))
        .selectExpr(
            "day",
            "service",
            "requests",
            "p[0] AS p50_ms",
            "p[1] AS p95_ms",
            "p[2] AS p99_ms",
        )
    )


def compute_availability(logs: DataFrame, slo_target: Fraction) -> DataFrame:
    """Compute SLO attainment and error budget usage per service and day, per service, and overall.

    ``met`` uses integer arithmetic to avoid rounding errors.
    """
    requests = clean_logs(logs.filter(all_not_null("status")), "status").withColumn(
        "day", F.to_date("ts")
    )
    daily_counts = requests.groupBy("service", "day").agg(
        F.count("*").alias("all"), F.count_if(~is_server_error()).alias("fine")
    )
    totals = daily_counts.rollup("service", "day").agg(
        F.sum("all").alias("requests"), F.sum("fine").alias("good")
    )
    return totals.withColumns(
        {
            "attainment": F.expr("good / requests"),
            "met": F.expr(
                f"good * {slo_target.denominator} >= requests * {slo_target.numerator}"
            ),
            "budget_used": F.try_divide(
                F.expr("requests - good"), float(1 - slo_target) * F.col("requests")
            ),
        }
    )


def compute_response_times(
    tickets: DataFrame, actions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the mean seconds to detect (MTTD), acknowledge (MTTA) and resolve (MTTR) per team and day."""
    responses = (
        actions.join(tickets, "incident_id")
        .withColumn("delay", seconds_between("detected_at", "ts"))
        .filter("delay >= 0")
        .groupBy("incident_id")
        .agg(
            F.expr(
                "min(delay) FILTER (WHERE action_type = 'acknowledged') AS until_acknowledged"
            ),
            F.expr(
                "min(delay) FILTER (WHERE action_type = 'resolved') AS until_resolved"
            ),
        )
    )
    detection_delay = seconds_between("started_at", "detected_at")
    return (
        with_team(tickets, catalog)
        .join(responses, "incident_id", "left")
        .groupBy("team", F.to_date("detected_at").alias("day"))
        .agg(
            F.count("*").alias("incidents"),
            F.count("until_resolved").alias("resolved"),
            F.avg(F.when(detection_delay >= 0, detection_delay)).alias("mttd_seconds"),
            F.avg("until_acknowledged").alias("mtta_seconds"),
            F.avg("until_resolved").alias("mttr_seconds"),
        )
    )


def compute_platform_health(
    metric_samples: DataFrame,
    signals: DataFrame,
    tickets: DataFrame,
    settings: VotingSettings,
    max_delay: timedelta,
) -> DataFrame:
    """Compute daily counts of received, duplicate and late events, anomalies and alerts, plus mean detection delay."""
    ingestion_stats = (
        metric_samples.groupBy(
            "event_id",
            F.to_date("received_at").alias("day"),
            arrived_late(max_delay).alias("late"),
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("day")
        .agg(
            F.sum("copies").alias("rows_received"),
            F.expr("sum(copies - 1) AS redelivered"),
            F.count_if("late").alias("late_events"),
        )
    )
    detection_stats = (
        voting.confirm(
            voting.ballots(signals, F.max("received_at").alias("decided_at")), settings
        )
        .groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("anomalies"),
            F.avg(seconds_between("ts", "decided_at")).alias("mean_delay_seconds"),
        )
    )
    alert_stats = tickets.groupBy(F.to_date("detected_at").alias("day")).agg(
        F.count("*").alias("alerts")
    )
    daily_stats = ingestion_stats.join(detection_stats, "day", "full").join(
        alert_stats, "day", "full"
    )
    return daily_stats.fillna(
        0, ["rows_received", "redelivered", "late_events", "anomalies", "alerts"]
    )
