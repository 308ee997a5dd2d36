"""Incident impact: the number of affected services, requests and users."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from watchloom.functions.columns import all_not_null
from watchloom.functions.severity import is_server_error
from watchloom.operators import topology
from watchloom.operators.cleaning import has_time_and_service
from watchloom.operators.groups import Groups, MergeableAggregate
from watchloom.operators.joins import join_skewed, never_broadcast, with_key_in
from watchloom.operators.temporal import end_micros_or_max, interval_join, totals_as_of
from watchloom.session import materialize, max_group_rows

IMPACT_COUNT_COLUMNS = ("requests", "failed_requests", "users")

# Up to this many overlapping tickets, a join produces no more rows per log line than the sweep would.
MAX_JOINED_DEPTH = 4


def compute_blast_radius(
    tickets: DataFrame, catalog: DataFrame, logs: DataFrame, max_hops: int = 2
) -> DataFrame:
    """Count each ticket's affected services (its own and upstream callers), and their distinct traces and users."""
    affected = materialize(
        topology.neighbourhood_with_self(catalog, tickets, "upstream", max_hops)
    )
    # At this stage, each count column holds the IDs whose distinct values will be counted.
    log_lines = logs.filter(has_time_and_service()).select(
        F.col("service").alias("reached"),
        "ts",
        F.col("trace_id").alias("requests"),
        F.when(is_server_error(), F.col("trace_id")).alias("failed_requests"),
        F.col("user_id").cast("string").alias("users"),
    )
    intervals = tickets.filter("(ended_at < started_at) IS NOT TRUE")
    intervals = intervals.select("incident_id", "service", "started_at", "ended_at")
    sweep_services = _services_to_sweep(intervals, affected, log_lines)
    counts = _count_by_join(
        join_skewed(intervals, sweep_services, ["service"], "left_anti"),
        affected,
        log_lines,
    )
    if not sweep_services.isEmpty():
        counts = counts.unionByName(
            _count_by_sweep(
                with_key_in(intervals, sweep_services, "service"), affected, log_lines
            )
        )
    service_counts = affected.groupBy("service").agg(F.count("*").alias("services"))
    services_per_ticket = join_skewed(
        tickets, service_counts, ["service"], "left"
    ).select("incident_id", "services")
    return services_per_ticket.join(counts, "incident_id", "left").fillna(0)


def _services_to_sweep(
    intervals: DataFrame, affected: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Return services whose estimated join size (affected log lines times peak concurrent tickets) is too large."""
    deltas = intervals.selectExpr(
        "service", "stack(2, started_at, 1, ended_at, -1) AS (ts, change)"
    )
    overlap_depths = (
        Groups.of(deltas.filter(all_not_null("ts")), ["service"])
        .running(["ts", F.desc("change")], depth=MergeableAggregate("sum", "change"))
        .rows()
        .groupBy("service")
        .agg(F.max("depth").alias("depth"))
        .filter(F.col("depth") > MAX_JOINED_DEPTH)
    )
    log_counts = overlap_depths.join(affected, "service").transform(
        join_skewed, log_lines.groupBy("reached").count(), ["reached"]
    )
    join_sizes = log_counts.groupBy("service").agg(
        F.expr("sum(double(count) * depth) AS pairs")
    )
    return materialize(
        join_sizes.filter(
            F.col("pairs") > max_group_rows(intervals.sparkSession)
        ).select("service")
    )


def _count_by_join(
    intervals: DataFrame, affected: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Compute impact counts with an interval join, for services where little ticket overlap keeps fan-out low."""
    joined = interval_join(
        intervals.join(affected, "service"), never_broadcast(log_lines), ["reached"]
    )
    return joined.groupBy("incident_id").agg(
        *(F.count_distinct(name).alias(name) for name in IMPACT_COUNT_COLUMNS)
    )


def _count_by_sweep(
    intervals: DataFrame, affected: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Compute impact counts without joining tickets to log lines, for services with many overlapping tickets.

    Each service's tickets are ranked by start time. An occurrence of a trace or user is the first one in every ticket
    that started since its previous occurrence and has not yet ended. That range of ranks is the difference of two
    prefixes, each of which decomposes into a few Fenwick tree nodes. Each ticket then sums its nodes as of its end.
    """
    ranked = materialize(
        Groups.of(intervals, ["service"])
        .numbered(["started_at", "incident_id"], "rank")
        .rows()
    )
    levels_expr = f"explode(sequence(0, {ranked.count().bit_length()})) AS level"
    node_keys = ["service", "level", "node"]
    entity_keys = ["service", "kind", "identity"]

    def with_previous_prefix(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("begun_before", F.lag("begun", 1, 0).over(window))

    affected_logs = log_lines.join(
        with_key_in(affected, ranked, "service"), "reached"
    ).select("service", "ts", *IMPACT_COUNT_COLUMNS)
    ticket_starts = ranked.selectExpr("service", "started_at AS ts")
    occurrences = (
        totals_as_of(
            affected_logs,
            ticket_starts,
            ["service"],
            "ts",
            begun=MergeableAggregate("sum", F.lit(1)),
        )
        .unpivot(
            ["service", "ts", "begun"], list(IMPACT_COUNT_COLUMNS), "kind", "identity"
        )
        .filter(all_not_null("begun", "identity"))
        .groupBy(*entity_keys, "begun")
        .agg(F.min("ts").alias("ts"))
    )
    updates = (
        Groups.of(materialize(occurrences), entity_keys)
        .looking_back(["begun"], 1, with_previous_prefix)
        .rows()
        .selectExpr(
            "service",
            "kind",
            "ts",
            "stack(2, begun, 1, begun_before, -1) AS (prefix, sign)",
        )
        .selectExpr("*", levels_expr)
        .filter("bit_get(prefix, level) = 1")
        .selectExpr("*", "shiftright(prefix, level + 1) AS node")
    )
    lookups = (
        ranked.selectExpr("*", levels_expr)
        .filter("bit_get(rank - 1, level) = 0")
        .selectExpr(
            "incident_id",
            "ended_at",
            "service",
            "level",
            "shiftright(rank - 1, level + 1) AS node",
        )
    )
    totals = {
        name: MergeableAggregate("sum", F.when(F.col("kind") == name, F.col("sign")))
        for name in IMPACT_COUNT_COLUMNS
    }
    node_totals = totals_as_of(
        lookups,
        updates,
        node_keys,
        F.timestamp_micros(end_micros_or_max("ended_at")),
        **totals,
    )
    return node_totals.groupBy("incident_id").agg(
        *(F.sum(name).alias(name) for name in IMPACT_COUNT_COLUMNS)
    )
