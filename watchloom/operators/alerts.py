"""Alert routing, enrichment, rate limiting and lifecycle tracking for incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from watchloom.functions.columns import (
    all_of,
    as_sorted_set,
    lookup,
    coalesce_to_empty_array,
    union_all,
)
from watchloom.functions.hashing import JSON_OPTIONS
from watchloom.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    to_micros,
    micros_between,
)
from watchloom.operators.cleaning import with_catalog
from watchloom.operators.groups import (
    Groups,
    MergeableAggregate,
    first_row_per_group,
    top_n_per_group,
)
from watchloom.operators.joins import null_safe_join, join_skewed, with_key_in
from watchloom.operators.temporal import totals_as_of
from watchloom.session import materialize
from watchloom.settings import Route

# Maps each operator action to the resulting alert state.
ACTION_TO_STATE = {
    "acknowledged": "acknowledged",
    "resolved": "resolved",
    "reopened": "open",
}
STATES = ("open", "acknowledged", "resolved")


def with_team(tickets: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_catalog(tickets, catalog, "team").fillna({"team": "unassigned"})


def engineer_on_call() -> Column:
    """Return the ``on_call`` engineer at ``detected_at``. Overlapping shifts resolve by latest start, then by name."""
    return F.expr(
        """array_min(transform(
             filter(on_call, shift -> shift.engineer IS NOT NULL AND shift.starts_at <= detected_at
                                      AND (shift.ends_at IS NULL OR detected_at < shift.ends_at)),
             shift -> struct(-unix_micros(shift.starts_at) AS age, shift.engineer AS engineer))).engineer"""
    )


def in_business_hours() -> Column:
    """Return whether ``detected_at`` is on Monday to Friday, from 09:00 (inclusive) to 17:00 (exclusive) UTC."""
    return F.expr("weekday(detected_at) < 5 AND hour(detected_at) BETWEEN 9 AND 16")


def default_destinations(routes: Sequence[Route]) -> Column:
    """Return the ``(channel, target)`` array for the row's ``severity``, falling back to the log channel."""

    def build_destinations(*pairs: tuple[str, str]) -> Column:
        return F.array(
            *(
                F.struct(F.lit(c).alias("channel"), F.lit(t).alias("target"))
                for c, t in pairs
            )
        )

    by_severity = {
        severity: build_destinations(
            *(
                (route.channel, route.target)
                for route in routes
                if route.severity == severity
            )
        )
        for severity in dict.fromkeys(route.severity for route in routes)
    }
    return lookup("severity", by_severity, build_destinations(("log", "log")))


def default_channels(routes: Sequence[Route]) -> Column:
    return as_sorted_set(default_destinations(routes)["channel"])


def route(alerts: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Return one row per alert and destination, using the defaults plus matches in the optional ``routes`` column."""
    destinations = default_destinations(routes)
    if "routes" in alerts.columns:
        match_columns = {
            "severity": F.col("severity"),
            "incident_type": F.col("incident_type"),
            "business_hours": in_business_hours(),
        }

        def matches_alert(rule: Column) -> Column:
            conditions = (
                rule[name].isNull() | (rule[name] == column)
                for name, column in match_columns.items()
            )
            return (
                rule["channel"].isNotNull()
                & rule["target"].isNotNull()
                & all_of(conditions)
            )

        extra_destinations = F.transform(
            F.filter("routes", matches_alert),
            lambda rule: F.struct(
                rule["channel"].alias("channel"), rule["target"].alias("target")
            ),
        )
        destinations = F.concat(
            destinations, coalesce_to_empty_array(extra_destinations)
        )
    return alerts.select("*", F.inline(F.array_distinct(destinations)))


def payload(detail_columns: Sequence[str]) -> Column:
    """Build the channel-specific JSON payload for the row's ``channel`` and ``target``."""
    title = F.concat_ws(
        " ",
        F.concat(F.lit("["), F.upper("severity"), F.lit("]")),
        "incident_id",
        "service",
        "summary",
    )
    text = F.concat_ws(
        "\n",
        *(
            F.concat(F.lit(f"{name}: "), F.col(name).cast("string"))
            for name in detail_columns
        ),
    )
    target = F.col("target")

    def build_message(**channel_fields: Column) -> Column:
        fields = (value.alias(name) for name, value in channel_fields.items())
        return F.to_json(
            F.struct(
                "incident_id",
                "service",
                "severity",
                "summary",
                *detail_columns,
                *fields,
            ),
            JSON_OPTIONS,
        )

    payloads_by_channel = {
        "slack": build_message(
            channel=target,
            text=F.concat_ws("\n", title, text),
            actions=F.lit(["acknowledge", "resolve"]),
        ),
        "pagerduty": build_message(
            routing_key=target,
            event_action=F.lit("trigger"),
            dedup_key=F.col("incident_id"),
            payload=F.struct(
                title.alias("summary"), F.col("service").alias("source"), "severity"
            ),
        ),
        "jira": build_message(
            fields=F.struct(
                target.alias("issuetype"),
                title.alias("summary"),
                text.alias("description"),
            )
        ),
        "email": build_message(to=target, subject=title, body=text),
    }
    return lookup(
        "channel", payloads_by_channel, build_message(target=target, message=title)
    )


def enrich(
    tickets: DataFrame, catalog: DataFrame, runbooks: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return each ticket's team, engineer, most specific runbook and last confirmed cause for its service and type."""
    keys = ["service", "incident_type"]
    latest_first = [F.desc("updated_at"), "page_id"]
    service_runbooks = first_row_per_group(
        runbooks, ["service"], latest_first
    ).selectExpr("service", "url AS general_url")
    page_incident_types = with_key_in(
        runbooks.selectExpr("page_id", "service AS incident_type"),
        tickets,
        "incident_type",
    )
    type_runbooks = first_row_per_group(
        runbooks.join(page_incident_types, "page_id"), keys, latest_first
    ).selectExpr(*keys, "url AS specific_url")
    confirmed_causes = (
        feedback.filter("NOT is_false_positive AND reason IS NOT NULL")
        .join(tickets, "incident_id")
        .selectExpr(*keys, "submitted_at AS ts", "feedback_id", "reason")
    )
    last_review = MergeableAggregate("max", F.struct("ts", "feedback_id", "reason"))
    alerts = tickets.select("incident_id", *keys, "detected_at")
    alerts = totals_as_of(
        alerts, confirmed_causes, keys, "detected_at", strict=True, review=last_review
    )
    return (
        with_catalog(alerts, catalog, "team", "on_call")
        .transform(join_skewed, service_runbooks, ["service"], "left")
        .transform(join_skewed, type_runbooks, keys, "left")
        .select(
            "incident_id",
            "team",
            engineer_on_call().alias("engineer"),
            F.coalesce("specific_url", "general_url").alias("runbook_url"),
            F.col("review.reason").alias("last_known_cause"),
        )
    )


def throttle(tickets: DataFrame, catalog: DataFrame, max_per_hour: int) -> DataFrame:
    """Return each alert's ``outcome``: ``sent``, ``duplicate`` within its hour, or ``capped`` by the team rate limit."""
    alerts = with_team(tickets, catalog).withColumn(
        "hour_start", bucket_start("detected_at", HOUR)
    )
    order_by = ["detected_at", "incident_id"]
    deduplicated = first_row_per_group(
        alerts, ["hour_start", "service", "incident_type"], order_by
    )
    sent = top_n_per_group(deduplicated, ["team", "hour_start"], order_by, max_per_hour)
    outcome = "CASE WHEN sent THEN 'sent' WHEN original THEN 'capped' ELSE 'duplicate' END AS outcome"
    return (
        alerts.join(
            deduplicated.selectExpr("incident_id", "true AS original"),
            "incident_id",
            "left",
        )
        .join(sent.selectExpr("incident_id", "true AS sent"), "incident_id", "left")
        .selectExpr("incident_id", "team", "hour_start", outcome)
    )


def suppress_routed_alerts(routed_alerts: DataFrame, max_per_hour: int) -> DataFrame:
    """Mark duplicate and rate-limited alerts per destination and hour, adding ``outcome`` and ``duplicate_of``.

    Alerts after the first for a service and incident type are ``duplicate``. Of the others, the first
    ``max_per_hour`` per ``team`` are ``queued`` and the rest are ``capped``.
    """
    alerts = routed_alerts.withColumn("_hour", bucket_start("detected_at", HOUR))
    bucket_keys = ["channel", "target", "_hour"]
    dedup_keys = [*bucket_keys, "service", "incident_type"]
    order_by = ["detected_at", "incident_id"]
    deduplicated = materialize(
        first_row_per_group(
            alerts.select(*dedup_keys, "team", *order_by), dedup_keys, order_by
        )
    )
    within_limit = top_n_per_group(
        deduplicated, [*bucket_keys, "team"], order_by, max_per_hour
    ).select(*bucket_keys, "incident_id", "rank")
    first_alerts = deduplicated.join(
        within_limit, [*bucket_keys, "incident_id"], "left"
    ).selectExpr(*dedup_keys, "incident_id AS _first", "rank")
    outcome = "CASE WHEN incident_id != _first THEN 'duplicate' WHEN rank IS NULL THEN 'capped' ELSE 'queued' END"
    return (
        null_safe_join(alerts, first_alerts, dedup_keys)
        .withColumns(
            {
                "outcome": F.expr(outcome),
                "duplicate_of": F.nullif("_first", "incident_id"),
            }
        )
        .drop("_hour", "_first", "rank")
    )


def find_unacknowledged_alerts(
    tickets: DataFrame,
    actions: DataFrame,
    now: Column,
    remind_minutes: int = 15,
    escalate_minutes: int = 60,
) -> DataFrame:
    """Return unacknowledged, unresolved alerts of at least medium severity due a reminder or escalation at ``now``."""
    responses = actions.filter(
        F.col("action_type").isin("acknowledged", "resolved") & (F.col("ts") <= now)
    )
    should_escalate = (F.col("severity") != "medium") & (
        F.col("waiting_minutes") >= escalate_minutes
    )
    return (
        tickets.filter("severity IN ('medium', 'high', 'critical')")
        .join(responses.select("incident_id").distinct(), "incident_id", "left_anti")
        .withColumn(
            "waiting_minutes",
            F.floor(micros_between("detected_at", now) / to_micros(MINUTE)),
        )
        .filter(F.col("waiting_minutes") >= remind_minutes)
        .withColumn(
            "next_step", F.when(should_escalate, "escalate").otherwise("remind")
        )
        .select("incident_id", "service", "severity", "waiting_minutes", "next_step")
    )


def state_changes(actions: DataFrame) -> DataFrame:
    """Return the actions that set an alert's ``state``. Redelivered actions are not deduplicated."""
    changes = actions.filter(F.col("action_type").isin(*ACTION_TO_STATE))
    return changes.withColumn("state", lookup("action_type", ACTION_TO_STATE))


def compute_state_durations(
    tickets: DataFrame, actions: DataFrame, now: Column
) -> DataFrame:
    """Return each alert's latest state and the seconds spent in each state between detection and ``now``."""
    initial_states = tickets.selectExpr(
        "incident_id", "detected_at AS ts", "'open' AS state"
    )
    changes = (
        state_changes(actions).join(tickets, "incident_id").filter("ts >= detected_at")
    )
    history = union_all(
        [initial_states, changes.select("incident_id", "ts", "state", "action_id")]
    )

    def with_end_time(df: DataFrame, latest_first_window: WindowSpec) -> DataFrame:
        return df.withColumn("until", F.lag("ts").over(latest_first_window))

    durations = (
        F.expr(f"sum(IF(state = '{state}', lasted, 0)) / 1e6 AS {state}_seconds")
        for state in STATES
    )
    return (
        Groups.of(history, ["incident_id"])
        .distinct()
        .looking_back([F.desc("ts"), F.desc("action_id")], 1, with_end_time)
        .rows()
        .withColumn("lasted", micros_between("ts", F.coalesce("until", now)))
        .groupBy("incident_id")
        .agg(F.expr("max(state) FILTER (WHERE until IS NULL) AS state"), *durations)
    )
