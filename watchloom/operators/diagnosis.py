"""Rule-based root cause analysis."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import (
    collect_sorted,
    lookup,
    coalesce_to_empty_array,
    all_not_null,
    union_all,
)
from watchloom.functions.severity import is_error_level
from watchloom.operators import evidence, topology
from watchloom.operators.evidence import AROUND_START, HOUR_BEFORE
from watchloom.operators.groups import MergeableAggregate, top_n_per_group
from watchloom.operators.joins import join_skewed
from watchloom.operators.temporal import (
    TimeBand,
    totals_in_band,
    band_join_representatives,
)
from watchloom.session import materialize

PRE_INCIDENT_BAND = TimeBand("started_at", timedelta(minutes=10))
CONCURRENT_INCIDENT_BAND = TimeBand(
    "started_at", timedelta(minutes=30), timedelta(minutes=30)
)

# Base confidence for each cause, in order of precedence.
CAUSE_CONFIDENCE = {"deploy": 0.75, "config": 0.65, "dependency": 0.55, "errors": 0.4}
UNKNOWN_CONFIDENCE = 0.1
CORROBORATION_BONUS = 0.1

# Maps error message patterns to recommended actions; the first matching pattern is used.
ERROR_REMEDIES = {
    r"(?i)out of memory|heap": "Take a heap dump, then restart the workers or raise their memory limit",
    r"(?i)\block|query|database": "Look for slow queries and lock contention in the database",
    r"(?i)connection|upstream": "Check the health and connection pools of the peers it talks to",
    r"(?i)timeout|stalled": "Look for saturated workers and scale out if needed",
}

# Weight of each signal in a candidate service's score, out of 100.
ROOT_CAUSE_WEIGHTS = {
    "deepest_failure": 40,
    "first_failure": 25,
    "recent_change": 20,
    "error_logs": 15,
}


def find_causes(
    tickets: DataFrame,
    context_events: DataFrame,
    logs: DataFrame,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Add ``cause``, plus a column named after each possible cause that holds its latest evidence, or null.

    Dependency failures are checked only if ``catalog`` is provided.
    """
    incident_starts = evidence.select_incident_starts(tickets)
    join_keys = ["service"]

    def select_evidence(
        matches: DataFrame, cause_expr: str, subject_expr: str, detail_expr: str
    ) -> DataFrame:
        evidence_expr = f"struct(ts, string({subject_expr}) AS subject, coalesce({detail_expr}, '') AS detail) AS clue"
        return matches.selectExpr(
            "incident_id", f"{cause_expr} AS cause", evidence_expr
        )

    recent_changes = band_join_representatives(
        incident_starts,
        evidence.get_change_events(context_events),
        join_keys,
        HOUR_BEFORE,
        ["kind"],
    )
    error_logs = band_join_representatives(
        incident_starts,
        evidence.error_lines(logs, "log_id", "message"),
        join_keys,
        AROUND_START,
    )
    evidence_dfs = [
        select_evidence(recent_changes, "kind", "context_id", "title"),
        select_evidence(error_logs, "'errors'", "log_id", "message"),
    ]
    if catalog is not None:
        failures = tickets.selectExpr(
            "service", "started_at AS ts", "incident_id AS earlier_id"
        )
        dependency_failures = band_join_representatives(
            topology.expand_to_callees(incident_starts, catalog),
            failures,
            join_keys,
            PRE_INCIDENT_BAND,
        )
        evidence_dfs.append(
            select_evidence(
                dependency_failures, "'dependency'", "earlier_id", "service"
            )
        )
    latest_per_cause = (
        F.max(F.when(F.col("cause") == cause, F.col("clue"))).alias(cause)
        for cause in CAUSE_CONFIDENCE
    )
    cause = F.coalesce(
        *(F.when(all_not_null(cause), cause) for cause in CAUSE_CONFIDENCE),
        F.lit("unknown"),
    )
    evidence_by_incident = (
        union_all(evidence_dfs).groupBy("incident_id").agg(*latest_per_cause)
    )
    return tickets.join(evidence_by_incident, "incident_id", "left").withColumn(
        "cause", cause
    )


def explain(diagnosed_tickets: DataFrame) -> DataFrame:
    """Add a readable hypothesis, confidence, evidence and recommended actions to the output of :func:`find_causes`."""
    service = F.coalesce("service", F.lit("an unknown service"))

    def format_evidence(cause: str, template: str) -> Column:
        fields = (
            F.col(f"{cause}.subject"),
            F.col(f"{cause}.ts").cast("string"),
            F.col(f"{cause}.detail"),
        )
        return F.when(all_not_null(cause), F.format_string(template, *fields))

    hypotheses = {
        "deploy": F.format_string(
            "Deploy %s of %s introduced the fault", "deploy.subject", service
        ),
        "config": F.format_string(
            "Configuration change %s of %s introduced the fault",
            "config.subject",
            service,
        ),
        "dependency": F.format_string(
            "%s suffers from the failure of its dependency %s",
            service,
            "dependency.detail",
        ),
        "errors": F.format_string("%s is failing with errors of its own", service),
    }
    first_steps = {
        "deploy": F.format_string("Rollback deploy %s", "deploy.subject"),
        "config": F.format_string("Revert configuration change %s", "config.subject"),
        "dependency": F.format_string(
            "Resolve %s of %s first", "dependency.subject", "dependency.detail"
        ),
        "errors": F.format_string("Read the error log from line %s", "errors.subject"),
    }
    message = F.col("errors.detail")
    remedy = F.coalesce(
        *(
            F.when(message.rlike(pattern), text)
            for pattern, text in ERROR_REMEDIES.items()
        )
    )
    evidence_messages = F.array(
        format_evidence("deploy", "Deploy %s at %s: %s"),
        format_evidence("config", "Configuration change %s at %s: %s"),
        format_evidence("dependency", "Incident %s began at %s in dependency %s"),
        format_evidence("errors", "Log line %s at %s: %s"),
        F.when(
            F.col("cause") == "unknown", "Nothing suspicious was found around the start"
        ),
    )
    is_corroborated = all_not_null("errors") & (F.col("cause") != "errors")
    confidence = (
        lookup("cause", CAUSE_CONFIDENCE, UNKNOWN_CONFIDENCE)
        + is_corroborated.cast("int") * CORROBORATION_BONUS
    )
    first_step = lookup("cause", first_steps, "Have the on-call engineer investigate")
    return diagnosed_tickets.withColumns(
        {
            "root_cause_hypothesis": lookup(
                "cause", hypotheses, "The cause is unknown: nothing points to one"
            ),
            "confidence": F.round(confidence, 2),
            "evidence": F.array_compact(evidence_messages),
            "recommended_actions": F.array_compact(F.array(first_step, remedy)),
        }
    )


EXPLANATION_COLUMNS = (
    "root_cause_hypothesis",
    "confidence",
    "evidence",
    "recommended_actions",
)


def build_rca_reports(
    tickets: DataFrame,
    context_events: DataFrame,
    logs: DataFrame,
    catalog: DataFrame,
    runbooks: DataFrame,
) -> DataFrame:
    """Build the full RCA report for each ticket, including the services within two hops and its service's runbooks."""
    # Materialize the small set of error logs once and reuse it for both the counts and the causes.
    logs = materialize(
        logs.filter(is_error_level()).select(
            "log_id", "service", "ts", "level", "message"
        )
    )
    incident_starts = evidence.select_incident_starts(tickets)
    error_logs = evidence.error_lines(logs, "log_id").distinct()
    error_counts = totals_in_band(
        incident_starts,
        error_logs,
        ["service"],
        AROUND_START,
        error_lines=MergeableAggregate("sum", F.lit(1)),
    )
    runbook_urls = runbooks.groupBy("service").agg(
        collect_sorted("url").alias("related_docs")
    )
    return (
        explain(find_causes(incident_starts, context_events, logs, catalog))
        .join(
            error_counts.select("incident_id", "error_lines").fillna(0), "incident_id"
        )
        .transform(with_blast_radius, tickets, catalog)
        .transform(join_skewed, runbook_urls, ["service"], "left")
        .withColumn("related_docs", coalesce_to_empty_array("related_docs"))
        .select(
            "incident_id",
            "service",
            "cause",
            "error_lines",
            "blast_radius",
            "related_docs",
            *EXPLANATION_COLUMNS,
            "started_at",
        )
    )


def with_blast_radius(
    rows: DataFrame, tickets: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add ``blast_radius`` to rows derived from ``tickets``: other services within two hops upstream or downstream."""
    neighbours_by_service = topology.bidirectional_neighbourhood(
        catalog, tickets, 2
    ).groupBy("service")
    joined = join_skewed(
        rows,
        neighbours_by_service.agg(collect_sorted("reached").alias("blast_radius")),
        ["service"],
        "left",
    )
    return joined.withColumn("blast_radius", coalesce_to_empty_array("blast_radius"))


def rank_root_cause_candidates(
    tickets: DataFrame,
    catalog: DataFrame,
    context_events: DataFrame,
    logs: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return each ticket's ``top_n`` root cause candidates among its service and those within two hops downstream.

    The confidence is the sum of the matching :data:`ROOT_CAUSE_WEIGHTS` divided by 100, not a probability.
    """
    join_keys = ["service"]
    reachable_services = topology.neighbourhood_with_self(
        catalog, tickets, "downstream", 2
    )
    candidates = materialize(
        evidence.select_incident_starts(tickets)
        .join(reachable_services, join_keys)
        .selectExpr("incident_id", "reached AS service", "started_at")
    )
    failures = tickets.selectExpr("service", "started_at AS ts")
    failing_candidates = totals_in_band(
        candidates,
        failures,
        join_keys,
        CONCURRENT_INCIDENT_BAND,
        failed_at=MergeableAggregate("min", "ts"),
    )
    failing_candidates = materialize(
        failing_candidates.filter(all_not_null("failed_at"))
    )
    dependency_failures = band_join_representatives(
        topology.expand_to_callees(failing_candidates, catalog),
        failures,
        join_keys,
        CONCURRENT_INCIDENT_BAND,
    )
    impacted_callers = dependency_failures.selectExpr(
        "incident_id", "caller AS service"
    )
    first_failure_times = failing_candidates.groupBy("incident_id").agg(
        F.min("failed_at").alias("failed_at")
    )
    signals = {
        "deepest_failure": failing_candidates.join(
            impacted_callers, ["incident_id", "service"], "left_anti"
        ),
        "first_failure": failing_candidates.join(
            first_failure_times, ["incident_id", "failed_at"]
        ),
        "recent_change": band_join_representatives(
            candidates,
            evidence.get_change_events(context_events).select(*join_keys, "ts"),
            join_keys,
            HOUR_BEFORE,
        ),
        "error_logs": band_join_representatives(
            candidates, evidence.error_lines(logs), join_keys, AROUND_START
        ),
    }
    candidate_signals = union_all(
        df.selectExpr("incident_id", "service AS candidate", f"'{signal}' AS sign")
        for signal, df in signals.items()
    )
    score = sum(
        F.bool_or(F.col("sign") == signal).cast("int") * weight
        for signal, weight in ROOT_CAUSE_WEIGHTS.items()
    )
    scored = candidate_signals.groupBy("incident_id", "candidate").agg(
        (score / 100).alias("confidence")
    )
    ranked = top_n_per_group(
        scored, ["incident_id"], [F.desc("confidence"), "candidate"], top_n
    )
    return ranked.select("incident_id", "rank", "candidate", "confidence")
