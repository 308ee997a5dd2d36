"""Jobs that group anomalies into incidents and diagnose their root causes."""

from pyspark.sql import DataFrame, SparkSession

from watchloom.functions.times import DAY_PARTS, calendar_parts
from watchloom.models import language
from watchloom.models.language import LanguageModel
from watchloom.operators import (
    diagnosis,
    evidence,
    incidents,
    knowledge,
    similarity,
    voting,
)
from watchloom.operators.feedback import get_latest_reviews
from watchloom.operators.joins import join_skewed
from watchloom.plans.knowledge.jobs import search_pages_by_vector
from watchloom.session import materialize
from watchloom.settings import DEFAULTS, Settings
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_table, read_tables


def store_reports(
    out: OutputFolder, reports: DataFrame, withdrawn: DataFrame | None = None
) -> None:
    """Upsert reports partitioned by start date and emit an ``anomaly.rca.ready`` event for each.

    Each incident has a single report and a single event, even if its start date is later corrected.
    """
    keys = ["incident_id"]
    date_parts = calendar_parts("started_at")
    withdrawn = (
        None
        if withdrawn is None
        else withdrawn.withColumns(date_parts).select(*keys, *date_parts)
    )
    out.table("anomalies-rca", DAY_PARTS, "json", indexed_by=keys).upsert(
        reports.withColumns(date_parts), keys, withdrawn
    )
    ready_events = reports.select("incident_id", "service", "cause", "started_at")
    out.record_events(
        "anomaly.rca.ready", ready_events, keys, "started_at", time_may_change=True
    )


def group_anomalies_into_incidents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge a service's concurrent confirmed anomalies into one incident, so multiple metrics raise a single alert."""
    anomalies = voting.confirmed_checks(
        read_table(spark, data_dir, "monitor_signals"), settings.voting
    )
    grouped = incidents.group_into_incidents(anomalies, settings.detection.incident_gap)
    return grouped.withColumn("incident_key", incidents.incident_key())


def rank_incidents(spark: SparkSession, data_dir: str, per_day: int = 50) -> DataFrame:
    """Select each day's highest-priority incidents by severity, recurrence and operator feedback."""
    return incidents.prioritize_tickets(
        *read_tables(spark, data_dir, "incident_tickets", "operator_feedback"), per_day
    )


def recent_change_before_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to its service's latest deployment or configuration change in the preceding hour."""
    return evidence.with_latest_change(
        *read_tables(spark, data_dir, "incident_tickets", "context_events")
    )


def incident_log_evidence(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Select the most relevant error and warning log lines around the start of each incident."""
    return evidence.select_evidence_logs(
        *read_tables(spark, data_dir, "incident_tickets", "app_logs"), count
    )


def incident_business_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the incidents that began during a sale, a campaign or another business event."""
    return incidents.business_context(
        *read_tables(spark, data_dir, "incident_tickets", "context_events")
    )


def incident_context_payload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a JSON record and prompt per incident from its signals, adjacent services, changes and error codes."""
    table_names = (
        "incident_tickets",
        "monitor_signals",
        "service_catalog",
        "context_events",
        "app_logs",
    )
    records = evidence.build_context_records(
        *read_tables(spark, data_dir, *table_names)
    )
    return (
        OutputFolder(spark, out_dir)
        .table("incident_context", format="json")
        .replace(records)
    )


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each incident's changes, signals, errors and operator actions in chronological order."""
    table_names = (
        "incident_tickets",
        "context_events",
        "monitor_signals",
        "app_logs",
        "alert_actions",
    )
    return evidence.build_timelines(*read_tables(spark, data_dir, *table_names))


def rank_root_causes(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Rank the services most likely to have caused each incident."""
    tables = read_tables(
        spark,
        data_dir,
        "incident_tickets",
        "service_catalog",
        "context_events",
        "app_logs",
    )
    return diagnosis.rank_root_cause_candidates(*tables, count)


def similar_past_incidents(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """For each incident, find the past incidents with the most similar symptoms and their effective fixes."""
    tickets, feedback = read_tables(
        spark, data_dir, "incident_tickets", "operator_feedback"
    )
    fixes = get_latest_reviews(
        feedback, "remediation_effective", "action_taken"
    ).filter("remediation_effective")
    fixes = fixes.selectExpr("incident_id AS past_incident_id", "action_taken AS fix")
    matches = join_skewed(
        similarity.find_similar_past_incidents(tickets, count),
        fixes,
        ["past_incident_id"],
        "left",
    )
    return matches.select(
        "incident_id", "rank", "past_incident_id", "similarity", "fix"
    )


def write_rca_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a root cause report per incident from recent changes, failing dependencies, error logs and runbooks."""
    tables = read_tables(
        spark,
        data_dir,
        "incident_tickets",
        "context_events",
        "app_logs",
        "service_catalog",
    )
    reports = materialize(
        diagnosis.build_rca_reports(
            *tables, knowledge.runbooks(read_table(spark, data_dir, "wiki_pages"))
        )
    )
    store_reports(OutputFolder(spark, out_dir), reports)
    return reports.drop("started_at")


def language_model_rca(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Use ``model`` to explain each incident from its evidence and retrieved wiki passages, and persist the results.

    The library does not bundle a model. Without one, prompts are still built and the explanations fall back to the
    rule-based findings.
    """
    table_names = (
        "incident_tickets",
        "wiki_pages",
        "context_events",
        "app_logs",
        "service_catalog",
    )
    tickets, wiki, *context_tables = read_tables(spark, data_dir, *table_names)
    findings = diagnosis.explain(diagnosis.find_causes(tickets, *context_tables))
    sections = knowledge.sections(
        knowledge.current_pages(wiki, "url", "markup", "body")
    )
    passages = language.select_top_passages(
        tickets, search_pages_by_vector(spark, data_dir, count=3), sections
    )
    responses = language.with_answers(language.with_prompt(findings, passages), model)
    explanations = responses.select(
        "incident_id",
        "service",
        "cause",
        "explanation",
        "remedy",
        "sources",
        "answered_by",
        "prompt",
    )
    return (
        OutputFolder(spark, out_dir)
        .table("explanations", format="json")
        .replace(explanations)
    )
