"""Collect incident evidence: changes, logs, signals and operator actions."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from watchloom.functions.columns import (
    as_sorted_set,
    collect_sorted,
    coalesce_to_empty_array,
    all_not_null,
    union_all,
)
from watchloom.functions.severity import (
    is_error_level,
    is_server_error,
    normalize_log_level,
)
from watchloom.functions.times import (
    FIVE_MINUTES,
    HOUR,
    micros_between,
    seconds_between,
)
from watchloom.operators import topology
from watchloom.operators.cleaning import clean_logs
from watchloom.operators.groups import Groups, MergeableAggregate, top_n_per_group
from watchloom.operators.joins import join_skewed, never_broadcast
from watchloom.operators.temporal import (
    TimeBand,
    band_join,
    interval_join,
    prefilter_events_by_band,
    totals_as_of,
    band_join_representatives,
)
from watchloom.session import materialize

# Changes are matched in the hour up to an incident's start; logs and signals within five minutes of the start.
HOUR_BEFORE = TimeBand("started_at", HOUR)
AROUND_START = TimeBand("started_at", FIVE_MINUTES, FIVE_MINUTES)

# Ordered from most to least severe, which matches their alphabetical order.
EVIDENCE_LOG_LEVELS = ("CRITICAL", "ERROR", "WARN")


def select_incident_starts(tickets: DataFrame) -> DataFrame:
    return tickets.select("incident_id", "service", "started_at")


def get_change_events(context_events: DataFrame) -> DataFrame:
    """Return deploy and config events with their event time as ``ts``. Redelivered events are not deduplicated."""
    changes = context_events.filter("kind IN ('deploy', 'config')")
    return changes.selectExpr(
        "context_id", "kind", "service", "title", "starts_at AS ts"
    )


def error_lines(logs: DataFrame, *columns: str) -> DataFrame:
    return logs.filter(is_error_level()).select("service", "ts", *columns)


def filter_logs_to_incident_range(tickets: DataFrame, logs: DataFrame) -> DataFrame:
    """Filter logs to the padded range of incident start times, using literal bounds for predicate pushdown."""
    min_micros, max_micros = tickets.agg(
        F.min(AROUND_START.start), F.max(AROUND_START.end)
    ).first()
    return logs.filter(
        F.col("ts").between(
            *(
                F.timestamp_micros(F.lit(bound).cast("long"))
                for bound in (min_micros, max_micros)
            )
        )
    )


def with_latest_change(
    tickets: DataFrame, context_events: DataFrame, band: TimeBand = HOUR_BEFORE
) -> DataFrame:
    """Return each ticket with its service's latest change within ``band``, or nulls if there is none."""
    latest_change = MergeableAggregate(
        "max", F.struct("ts", "context_id", "kind", "title")
    )
    return (
        totals_as_of(
            select_incident_starts(tickets),
            get_change_events(context_events),
            ["service"],
            "started_at",
            change=latest_change,
        )
        .withColumn("change", F.when(band.holds("change.ts"), F.col("change")))
        .selectExpr(
            "*",
            "change.context_id",
            "change.kind",
            "change.title",
            "change.ts AS changed_at",
        )
        .withColumn("seconds_before", seconds_between("changed_at", "started_at"))
        .drop("service", "started_at", "change")
    )


def select_evidence_logs(
    tickets: DataFrame, logs: DataFrame, top_n: int = 10, band: TimeBand = AROUND_START
) -> DataFrame:
    """Return each ticket's ``top_n`` log lines within ``band``, ranked by level and then by proximity to its start.

    Lines are numbered chronologically per service and level, and each ticket joins only to the positions near its
    start. The cost of an error burst therefore scales with its size, not its size times the overlapping tickets.
    """
    partition_keys = ["service", "level"]
    relevant_logs = logs.withColumn("level", normalize_log_level()).filter(
        F.col("level").isin(*EVIDENCE_LOG_LEVELS)
    )
    cleaned_logs = clean_logs(
        prefilter_events_by_band(tickets, relevant_logs, ["service"], band),
        "level",
        "message",
    )
    # Among lines with the same timestamp, only the first top_n can be selected.
    candidate_logs = top_n_per_group(
        cleaned_logs, [*partition_keys, "ts"], ["log_id"], top_n
    ).drop("rank")
    exploded_levels = F.explode(F.lit(list(EVIDENCE_LOG_LEVELS))).alias("level")
    probes = select_incident_starts(tickets).select(
        "*", F.col("started_at").alias("ts"), exploded_levels
    )
    groups = Groups.of(
        materialize(
            union_all([candidate_logs, probes.filter(all_not_null("service"))])
        ),
        partition_keys,
    )
    is_log = F.isnotnull("log_id")
    numbered = groups.running(
        ["ts", "log_id", "incident_id"],
        place=MergeableAggregate("sum", is_log.cast("int")),
    ).rows()
    # Searching backward reaches a timestamp's top-ranked lines last, so look back an extra top_n positions.
    positions = F.sequence(F.col("place") - 2 * top_n, F.col("place") + top_n)
    probe_positions = numbered.filter(~is_log).select(
        "incident_id",
        "started_at",
        *partition_keys,
        F.explode(positions).alias("place"),
    )
    numbered_logs = numbered.filter(is_log).drop("incident_id", "started_at")
    nearby_logs = never_broadcast(probe_positions).join(
        numbered_logs, [*partition_keys, "place"]
    )
    order_by = ["level", F.abs(micros_between("started_at", "ts")), "log_id"]
    top_logs = top_n_per_group(
        nearby_logs.filter(band.holds("ts")), ["incident_id"], order_by, top_n
    )
    return top_logs.select("incident_id", "rank", "log_id", "ts", "level", "message")


def format_prompt_line(
    label: str, values: Column | str, separator: str = ", "
) -> Column:
    """Format an array as a ``label: values`` prompt line, using ``none`` if it is null or empty."""
    joined = F.nullif(F.array_join(values, separator), F.lit(""))
    return F.concat(F.lit(f"{label}: "), F.coalesce(joined, F.lit("none")))


def build_context_records(
    tickets: DataFrame,
    signals: DataFrame,
    catalog: DataFrame,
    context_events: DataFrame,
    logs: DataFrame,
) -> DataFrame:
    """Build one record per ticket with the context for root cause analysis and a prompt describing it."""
    incident_starts = select_incident_starts(tickets)
    join_keys = ["service"]

    def get_values_near_start(events: DataFrame, column: str) -> DataFrame:
        return band_join_representatives(
            incident_starts,
            events.select(*join_keys, "ts", column),
            join_keys,
            AROUND_START,
            [column],
        )

    evidence_dfs = [
        get_values_near_start(signals.filter("flagged"), "metric_name"),
        get_values_near_start(logs.filter("status >= 400"), "status"),
        band_join(
            incident_starts,
            get_change_events(context_events).distinct(),
            join_keys,
            HOUR_BEFORE,
        ),
    ]
    evidence_by_incident = (
        union_all(evidence_dfs)
        .groupBy("incident_id")
        .agg(
            collect_sorted("metric_name").alias("flagged_metrics"),
            collect_sorted("status").alias("error_codes"),
            collect_sorted("context_id").alias("change_ids"),
        )
    )
    array_columns = (
        "flagged_metrics",
        "error_codes",
        "callers",
        "callees",
        "change_ids",
    )
    keywords = F.concat(
        F.array("service"),
        "flagged_metrics",
        F.col("error_codes").cast("array<string>"),
    )
    prompt = F.concat_ws(
        "\n",
        F.format_string(
            "Incident %s began at %s UTC in %s.",
            "incident_id",
            F.col("started_at").cast("string"),
            F.coalesce("service", F.lit("an unknown service")),
        ),
        F.concat(F.lit("Summary: "), "summary"),
        *(
            format_prompt_line(
                name.replace("_", " ").capitalize(), F.col(name).cast("array<string>")
            )
            for name in array_columns
        ),
        F.lit(
            "Name the most likely root cause, the evidence for it and the next steps."
        ),
    )
    return (
        tickets.join(evidence_by_incident, "incident_id", "left")
        .transform(
            join_skewed, topology.direct_neighbours(catalog), ["service"], "left"
        )
        .withColumns({name: coalesce_to_empty_array(name) for name in array_columns})
        .select(
            "incident_id",
            *array_columns,
            as_sorted_set(keywords).alias("keywords"),
            prompt.alias("prompt"),
        )
    )


def build_timelines(
    tickets: DataFrame,
    context_events: DataFrame,
    signals: DataFrame,
    logs: DataFrame,
    actions: DataFrame,
) -> DataFrame:
    """Build a chronologically numbered timeline of each ticket's milestones, changes, signals, errors and actions."""

    def to_timeline_events(df: DataFrame, kind: str, id_column: str) -> DataFrame:
        return df.selectExpr(
            "incident_id", "ts", f"'{kind}' AS kind", f"{id_column} AS source_id"
        )

    def with_gap_seconds(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "gap_seconds", seconds_between(F.lag("ts").over(window), "ts")
        )

    join_keys = ["service"]
    milestones_expr = "stack(3, 'started', started_at, 'detected', detected_at, 'ended', ended_at) AS (kind, ts)"
    flagged_signals = (
        signals.filter("flagged").select("signal_id", "service", "ts").distinct()
    )
    event_dfs = [
        tickets.selectExpr("incident_id", milestones_expr).filter(all_not_null("ts")),
        to_timeline_events(
            band_join(
                tickets,
                get_change_events(context_events).distinct(),
                join_keys,
                HOUR_BEFORE,
            ),
            "change",
            "context_id",
        ),
        to_timeline_events(
            interval_join(tickets, flagged_signals, join_keys), "signal", "signal_id"
        ),
        to_timeline_events(
            band_join(
                tickets,
                clean_logs(logs.filter(is_server_error())),
                join_keys,
                AROUND_START,
            ),
            "error",
            "log_id",
        ),
        to_timeline_events(
            actions.join(tickets, "incident_id", "left_semi"), "action", "action_id"
        ).distinct(),
    ]
    return (
        Groups.of(materialize(union_all(event_dfs)), ["incident_id"])
        .numbered(["ts", "kind", "source_id"], "seq")
        .looking_back(["seq"], 1, with_gap_seconds)
        .rows()
        .select("incident_id", "seq", "ts", "kind", "source_id", "gap_seconds")
    )
