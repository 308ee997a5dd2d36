"""Group anomalies into incidents, rank the incidents and enrich them with business calendar events."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchloom.functions.columns import (
    as_sorted_set,
    collect_sorted,
    is_true,
    coalesce_to_empty_array,
    all_not_null,
    union_all,
)
from watchloom.functions.hashing import fingerprint
from watchloom.functions.numbers import round_for_comparison
from watchloom.functions.severity import classify_severity, severity_order
from watchloom.functions.times import (
    HOUR,
    bucket_start,
    to_micros,
    micros_between,
    shift_timestamp,
)
from watchloom.operators.feedback import with_latest_review
from watchloom.operators.groups import Groups, MergeableAggregate, top_n_per_group
from watchloom.operators.joins import null_safe_join
from watchloom.operators.temporal import interval_join


def sessionize_events(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    collect_cols: Mapping[str, str] | None = None,
    **totals: MergeableAggregate
) -> DataFrame:
    """Group each key's events into sessions in which consecutive events are at most ``gap`` apart.

    Return one row per session with ``started_at``, ``ended_at`` and the ``totals`` aggregates. ``collect_cols`` maps
    output names to columns whose sorted distinct values are collected. Events in a time bucket of length ``gap``
    always share a session, so only the buckets need sorting, regardless of a key's event rate.
    """
    collect_cols, window = collect_cols or {}, Window.partitionBy(*keys).orderBy(
        "started_at"
    )
    continues_session = is_true(
        micros_between(F.lag("ended_at").over(window), "started_at") <= to_micros(gap)
    )
    return (
        events.groupBy(*keys, bucket_start("ts", max(gap, timedelta(microseconds=1))))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            *(
                aggregate.of(aggregate.value).alias(name)
                for name, aggregate in totals.items()
            ),
            *(
                F.collect_set(column).alias(name)
                for name, column in collect_cols.items()
            ),
        )
        .withColumn("_opens_at", F.when(~continues_session, F.col("started_at")))
        .withColumn("started_at", F.max("_opens_at").over(window))
        .groupBy(*keys, "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            *(aggregate.of(name).alias(name) for name, aggregate in totals.items()),
            *(
                as_sorted_set(F.flatten(F.collect_set(name))).alias(name)
                for name in collect_cols
            ),
        )
    )


def group_into_incidents(
    anomalies: DataFrame,
    gap: timedelta,
    score_col: str = "confidence",
    **collect_cols: str
) -> DataFrame:
    """Sessionize each service's anomalies across all metrics, keeping the maximum ``score_col`` per incident."""
    totals = {
        "anomalies": MergeableAggregate("sum", F.lit(1)),
        score_col: MergeableAggregate("max", score_col),
    }
    sessions = sessionize_events(
        anomalies, ["service"], gap, {"metrics": "metric_name"} | collect_cols, **totals
    )
    return sessions.select(
        "service",
        "started_at",
        "ended_at",
        "anomalies",
        "metrics",
        score_col,
        *collect_cols,
    )


def incident_key() -> Column:
    return fingerprint("service", "started_at")


def with_stable_ids(
    sessions: DataFrame,
    previous: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    new_id: Column,
) -> DataFrame:
    """Assign each session the ``incident_id`` of the first ``previous`` session it continues, or else ``new_id``.

    Late events can shift a session's start, merge sessions or split one. A previous session's ID carries over to the
    first session within ``gap`` of it, which prevents duplicate notifications for the same incident under a new ID.
    """
    boundaries = [
        previous.withColumn("_at", shift_timestamp("started_at", -gap)),
        sessions.withColumn("_at", F.col("ended_at")),
    ]
    lookahead_window = Window.partitionBy(*keys).orderBy(F.desc("_at"))
    inherited_ids = (
        union_all(boundaries)
        .withColumn(
            "_heir",
            F.min(F.when(F.isnull("incident_id"), F.col("started_at"))).over(
                lookahead_window
            ),
        )
        .filter(
            all_not_null("incident_id")
            & (F.col("_heir") <= shift_timestamp("ended_at", gap))
        )
        .groupBy(*keys, F.col("_heir").alias("started_at"))
        .agg(F.min_by("incident_id", "_at").alias("incident_id"))
    )
    return sessions.join(inherited_ids, [*keys, "started_at"], "left").withColumn(
        "incident_id", F.coalesce("incident_id", new_id)
    )


def as_tickets(incidents: DataFrame) -> DataFrame:
    """Add the ticket columns required by diagnosis and alerting to incidents scored by ``deviation``."""
    return incidents.withColumns(
        {
            "severity": classify_severity(round_for_comparison("deviation")),
            "detected_at": F.col("started_at"),
            "summary": F.format_string(
                "%d anomalies in %s", "anomalies", F.array_join("metrics", ", ")
            ),
        }
    )


def prioritize_tickets(
    tickets: DataFrame, feedback: DataFrame, max_per_day: int
) -> DataFrame:
    """Return each day's top tickets, ranked by severity, then highest frequency, then fewest false alarms.

    Frequency and false alarms are counted per service and incident type.
    """
    group_keys = ["service", "incident_type"]
    recurrence = (
        with_latest_review(tickets, feedback, "is_false_positive")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("frequency"),
            F.count_if("is_false_positive").alias("false_alarms"),
        )
    )
    enriched = null_safe_join(tickets, recurrence, group_keys).withColumn(
        "day", F.to_date("detected_at")
    )
    order_by = [
        severity_order("severity"),
        F.desc("frequency"),
        "false_alarms",
        "incident_id",
    ]
    ranked = top_n_per_group(enriched, ["day"], order_by, max_per_day)
    return ranked.select(
        "day", "rank", "incident_id", "severity", "frequency", "false_alarms"
    )


def _split_overlapping_periods(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's half-open event intervals into disjoint periods, with the count of active ``events``."""
    deltas = (
        events.filter("ends_at IS NULL OR ends_at > starts_at")
        .selectExpr(
            *keys, "stack(2, starts_at, 1, ends_at, -1) AS (started_at, change)"
        )
        .filter(all_not_null("started_at"))
        .groupBy(*keys, "started_at")
        .agg(F.sum("change").alias("change"))
    )

    def with_end_time(df: DataFrame, descending_window: WindowSpec) -> DataFrame:
        next_start = F.lag("started_at").over(descending_window)
        return df.withColumn(
            "ended_at", shift_timestamp(next_start, -timedelta(microseconds=1))
        )

    return (
        Groups.of(deltas, keys)
        .running(["started_at"], events=MergeableAggregate("sum", "change"))
        .looking_back([F.desc("started_at")], 1, with_end_time)
        .rows()
        .filter("events > 0")
    )


def business_context(tickets: DataFrame, context_events: DataFrame) -> DataFrame:
    """Return the count and titles of same-service or company-wide business events active at each ticket's start."""
    # Company-wide events use an empty array as their scope because, unlike null, it matches as a join key.
    scope = F.array_compact(F.array("service"))
    events = (
        context_events.filter("kind = 'business'").distinct().withColumn("scope", scope)
    )
    scopes = F.array_distinct(F.array(scope, F.array().cast("array<string>")))
    ticket_starts = tickets.select(
        "incident_id", F.col("started_at").alias("ts"), F.explode(scopes).alias("scope")
    )
    active_events = (
        interval_join(
            _split_overlapping_periods(events, ["scope", "title"]),
            ticket_starts,
            ["scope"],
            HOUR,
        )
        .groupBy("incident_id")
        .agg(
            F.sum("events").alias("event_count"),
            collect_sorted("title").alias("event_titles"),
        )
    )
    enriched = tickets.select("incident_id").join(active_events, "incident_id", "left")
    return enriched.fillna(0).withColumn(
        "event_titles", coalesce_to_empty_array("event_titles")
    )
