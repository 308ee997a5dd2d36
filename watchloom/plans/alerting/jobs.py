"""Jobs that route alerts to responders and track delivery and acknowledgement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.columns import lookup
from watchloom.functions.hashing import fingerprint
from watchloom.models import ensemble
from watchloom.operators import alerts, delivery, diagnosis, incidents, knowledge
from watchloom.operators.cleaning import with_catalog
from watchloom.operators.groups import MergeableAggregate
from watchloom.operators.joins import join_skewed
from watchloom.plans.detection.jobs import queued_rule_hits, run_detection_rules
from watchloom.plans.diagnosis.jobs import store_reports
from watchloom.session import materialize
from watchloom.settings import DEFAULTS, Settings
from watchloom.sources.outbox import Outbox, build_idempotency_key
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_tables

_RULE_ALERT_SCHEMA = "incident_id STRING, rule_name STRING, service STRING, started_at TIMESTAMP, ended_at TIMESTAMP"


def _with_responders(
    tickets: DataFrame, catalog: DataFrame, wiki: DataFrame
) -> DataFrame:
    """Add the on-call ``engineer``, service-specific ``routes`` and ``runbook_url`` columns."""
    with_engineer = with_catalog(tickets, catalog, "on_call", "routes").withColumn(
        "engineer", alerts.engineer_on_call()
    )
    return join_skewed(
        with_engineer.drop("on_call"),
        knowledge.runbook_links(wiki),
        ["service"],
        "left",
    )


def dispatch_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Route every incident by severity, service, type and hour, and queue one payload per destination."""
    tickets, catalog, wiki = read_tables(
        spark, data_dir, "incident_tickets", "service_catalog", "wiki_pages"
    )
    routed = alerts.route(_with_responders(tickets, catalog, wiki), settings.routes)
    outbox = Outbox(OutputFolder(spark, out_dir))
    outbox.queue(
        routed.withColumn("payload", alerts.payload(["engineer", "runbook_url"]))
    )
    return outbox.read().select(
        "incident_id",
        "channel",
        "target",
        "engineer",
        "runbook_url",
        "payload",
        "idempotency_key",
    )


def queue_complete_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Queue deduplicated, rate-limited alerts on every route with cause, blast radius, engineer and runbook."""
    out = OutputFolder(spark, out_dir)
    table_names = (
        "incident_tickets",
        "context_events",
        "app_logs",
        "service_catalog",
        "wiki_pages",
    )
    tickets, context_events, logs, catalog, wiki = read_tables(
        spark, data_dir, *table_names
    )
    tickets = tickets.drop("symptoms", "embedding")
    enriched = (
        diagnosis.explain(diagnosis.find_causes(tickets, context_events, logs, catalog))
        .select(*tickets.columns, "cause", "recommended_actions")
        .transform(diagnosis.with_blast_radius, tickets, catalog)
        .transform(_with_responders, catalog, wiki)
        .transform(alerts.with_team, catalog)
    )
    detail_cols = ["engineer", "runbook_url", "cause", "blast_radius"]
    message_cols = {
        "payload": alerts.payload([*detail_cols, "recommended_actions"]),
        "idempotency_key": build_idempotency_key(),
    }
    routed = alerts.route(materialize(enriched), settings.routes).drop("routes")
    outcomes = materialize(
        alerts.suppress_routed_alerts(
            routed, settings.delivery.alerts_per_hour
        ).withColumns(message_cols)
    )
    is_queued = F.col("outcome") == "queued"
    keys = ["idempotency_key"]
    Outbox(out).queue(outcomes.filter(is_queued))

    output_cols = [
        "incident_id",
        "channel",
        "target",
        "outcome",
        "duplicate_of",
        *detail_cols,
        *message_cols,
    ]
    with_date = outcomes.select(*output_cols, F.to_date("detected_at").alias("date"))
    out.table("held_back", ["date"], indexed_by=keys).upsert(
        with_date.filter(~is_queued), keys, with_date.filter(is_queued)
    )
    return outcomes.select(*output_cols)


def route_rule_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the detection rules, sessionize their queued hits, and queue the resulting alerts with cause and engineer."""
    out = OutputFolder(spark, out_dir)
    keys = ["rule_name", "service"]
    gap = settings.detection.incident_gap
    table_names = "context_events", "app_logs", "service_catalog", "wiki_pages"
    context_events, logs, catalog, wiki = read_tables(spark, data_dir, *table_names)
    run_detection_rules(spark, data_dir, out.root, settings)
    severities = {rule.name: rule.severity for rule in settings.rules if rule.alert}
    hits = queued_rule_hits(out).filter(F.col("rule_name").isin(list(severities)))

    alert_table = out.table("rule_alerts")
    sessions = incidents.sessionize_events(
        hits, keys, gap, hits=MergeableAggregate("sum", F.lit(1))
    )
    existing = alert_table.read(StructType.fromDDL(_RULE_ALERT_SCHEMA))
    new_id = F.substring(fingerprint(*keys, "started_at"), 1, 24)
    tickets = materialize(
        incidents.with_stable_ids(sessions, existing, keys, gap, new_id)
    )
    alert_table.append_new(tickets.select(*existing.columns), ["incident_id"])
    ticket_cols = {
        "incident_type": F.col("rule_name"),
        "severity": lookup("rule_name", severities, ""),
        "detected_at": F.col("started_at"),
        "summary": F.format_string("%d hits of rule %s", "hits", "rule_name"),
    }
    diagnosed = diagnosis.find_causes(
        tickets.withColumns(ticket_cols), context_events, logs
    )
    routed = materialize(
        alerts.route(_with_responders(diagnosed, catalog, wiki), settings.routes)
    )
    detail_cols = ["hits", "engineer", "runbook_url", "cause"]
    Outbox(out).queue(routed.withColumn("payload", alerts.payload(detail_cols)))
    return routed.select(*keys, "started_at", "channel", "target", *detail_cols)


def build_diagnosis_reports(diagnosed: DataFrame, wiki: DataFrame) -> DataFrame:
    """Build a report for each diagnosed ticket, including its service's runbook URL."""
    report_cols = (
        "incident_id",
        "service",
        "severity",
        "summary",
        "started_at",
        "detected_at",
        "cause",
        "runbook_url",
    )
    with_runbook = join_skewed(
        diagnosis.explain(diagnosed), knowledge.runbook_links(wiki), ["service"], "left"
    )
    return materialize(
        with_runbook.select(*report_cols, *diagnosis.EXPLANATION_COLUMNS)
    )


def build_diagnosis_alerts(reports: DataFrame, settings: Settings) -> DataFrame:
    payload = alerts.payload(["cause", "root_cause_hypothesis", "runbook_url"])
    return alerts.route(reports, settings.routes).withColumn("payload", payload)


def queue_diagnosed_alerts(
    tickets: DataFrame, wiki: DataFrame, out: OutputFolder, settings: Settings
) -> DataFrame:
    """Persist reports for diagnosed tickets, queue their alerts, and return the reports."""
    reports = build_diagnosis_reports(tickets, wiki)
    store_reports(out, reports)
    Outbox(out).queue(build_diagnosis_alerts(reports, settings))
    return reports


def alert_on_detected_incidents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ensemble detection, incident grouping, diagnosis, routing and queueing end to end in one batch."""
    out = OutputFolder(spark, out_dir)
    table_names = (
        "metric_samples",
        "wiki_pages",
        "context_events",
        "app_logs",
        "service_catalog",
    )
    samples, wiki, *context_tables = read_tables(spark, data_dir, *table_names)
    _, anomalies = ensemble.fit_and_confirm(samples, settings)
    grouped = incidents.group_into_incidents(
        anomalies, settings.detection.incident_gap, "deviation"
    )
    tickets = incidents.as_tickets(grouped).withColumn(
        "incident_id", F.substring(incidents.incident_key(), 1, 24)
    )
    reports = queue_diagnosed_alerts(
        diagnosis.find_causes(materialize(tickets), *context_tables),
        wiki,
        out,
        settings,
    )
    return reports.withColumn(
        "channels", alerts.default_channels(settings.routes)
    ).drop("detected_at")


def retry_failed_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decide which outbox entries to retry with exponential backoff and which to send to the dead-letter queue."""
    actions = delivery.decide_delivery_actions(
        *read_tables(spark, data_dir, "outbox_entries", "delivery_attempts"),
        settings.delivery
    )
    actions = materialize(actions)
    queue = lookup("decision", {"send": "send", "retry": "send", "dead_letter": "dead"})
    # The send and dead-letter queues share one fully overwritten table, so an entry is never in both.
    queue_table = OutputFolder(spark, out_dir).table(
        "delivery_queues", ["queue", "priority"]
    )
    queue_table.replace(actions.withColumn("queue", queue).filter("queue IS NOT NULL"))
    return actions.drop("incident_id", "target", "queued_at", "payload")


def monitor_alert_queues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor each channel's backlog, failures and dead letters, and raise an internal alert when it is unhealthy."""
    tables = read_tables(spark, data_dir, "outbox_entries", "delivery_attempts")
    health = materialize(delivery.compute_queue_health(*tables, settings.delivery))
    keys = ["channel", "bucket_start"]
    OutputFolder(spark, out_dir).record_events(
        "alerting.queue.unhealthy", health.filter("alarm"), keys, "bucket_start"
    )
    return health


def enrich_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its owning team, on-call engineer, runbook and last confirmed cause."""
    table_names = (
        "incident_tickets",
        "service_catalog",
        "wiki_pages",
        "operator_feedback",
    )
    tickets, catalog, wiki, feedback = read_tables(spark, data_dir, *table_names)
    return alerts.enrich(tickets, catalog, knowledge.runbooks(wiki), feedback)


def throttle_alerts(spark: SparkSession, data_dir: str, per_hour: int = 3) -> DataFrame:
    """Flag duplicates and apply an hourly rate limit per team to prevent alert storms."""
    return alerts.throttle(
        *read_tables(spark, data_dir, "incident_tickets", "service_catalog"), per_hour
    )


def pending_alert_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unacknowledged alerts due for a reminder or escalation, as of the latest detection."""
    tickets, actions = read_tables(spark, data_dir, "incident_tickets", "alert_actions")
    return alerts.find_unacknowledged_alerts(
        tickets, actions, tickets.agg(F.max("detected_at")).scalar()
    )


def alert_state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's current state and time spent in each state, as of the latest detection or action."""
    tickets, actions = read_tables(spark, data_dir, "incident_tickets", "alert_actions")
    as_of = (
        actions.select("ts")
        .union(tickets.select("detected_at"))
        .agg(F.max("ts"))
        .scalar()
    )
    return alerts.compute_state_durations(tickets, actions, as_of)
