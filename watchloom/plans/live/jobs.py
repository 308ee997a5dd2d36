"""Streaming jobs. Each processes the available data in its input tables and returns the persisted result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.columns import all_not_null
from watchloom.functions.times import HOUR, MINUTE, QUARTER_HOUR, arrived_late
from watchloom.models import ensemble
from watchloom.models.forests import IsolationForest
from watchloom.operators import alerts, diagnosis, rules
from watchloom.operators.cleaning import APM_MEASURES, clean_apm_samples
from watchloom.operators.evidence import filter_logs_to_incident_range
from watchloom.operators.series import filter_valid_samples
from watchloom.plans.alerting.jobs import (
    build_diagnosis_alerts,
    build_diagnosis_reports,
    queue_diagnosed_alerts,
)
from watchloom.plans.diagnosis.jobs import store_reports
from watchloom.plans.learning.jobs import publish_forest
from watchloom.settings import DEFAULTS, Settings
from watchloom.sources.outbox import Outbox
from watchloom.sources.store import OutputFolder
from watchloom.sources.tables import read_table, read_tables, stream_table
from watchloom.sources.versions import VersionStore
from watchloom.streaming.access import AccessBurstDetector
from watchloom.streaming.alert_status import AlertStatusStore
from watchloom.streaming.failed_calls import match_failed_calls
from watchloom.streaming.live_alerts import (
    LiveAlertProcessor,
    Publisher,
    over_limit_and_unusual,
)
from watchloom.streaming.runner import hour_partition_columns, run_stream
from watchloom.streaming.tiers import HotAndColdStore
from watchloom.streaming.windows import HourlyWindowAggregator, SlidingWindowAggregator

_ANOMALY_SCHEMA = """
    event_id BIGINT, service STRING, metric_name STRING, ts TIMESTAMP, value DOUBLE, severity STRING,
    methods_triggered ARRAY<STRING>, confidence DOUBLE"""


def stream_hot_and_cold_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the metric stream to a 24-hour hot store and a cold store that retains the full history."""
    out = OutputFolder(spark, out_dir)
    points = filter_valid_samples(
        stream_table(spark, data_dir, "metric_samples", settings.stream), "unit"
    )
    tiered_store = HotAndColdStore(out, points.schema)
    run_stream(points, out, "hot_and_cold", tiered_store.store, settings.stream)
    return tiered_store.summary()


def stream_window_aggregates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain per-series aggregates over one-hour windows with a 15-minute slide, including all late data."""
    out = OutputFolder(spark, out_dir)
    points = filter_valid_samples(
        stream_table(spark, data_dir, "metric_samples", settings.stream)
    )
    aggregator = SlidingWindowAggregator(out, points.schema, HOUR, QUARTER_HOUR)
    run_stream(points, out, "windows", aggregator.update, settings.stream)
    return aggregator.read()


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append hourly aggregates per series once the watermark closes the window, and store late points separately."""
    out = OutputFolder(spark, out_dir)
    points = filter_valid_samples(
        stream_table(spark, data_dir, "metric_samples", settings.stream), "received_at"
    )
    aggregator = HourlyWindowAggregator(out, points.schema, settings.stream.lateness)
    run_stream(points, out, "closed_windows", aggregator.update, settings.stream)
    return aggregator.read()


def _run_streaming_ensemble(
    out: OutputFolder,
    name: str,
    data_dir: str,
    settings: Settings,
    publish: Publisher | None = None,
) -> LiveAlertProcessor:
    """Run ensemble detection on the metric stream. If no model is saved, first fit one on historical on-time points."""
    spark = out.spark
    versions = VersionStore(out, "models/point_forest")
    if (version := versions.current()) is None:
        history = read_table(spark, data_dir, "metric_samples").filter(
            ~arrived_late(settings.stream.lateness)
        )
        version = publish_forest(
            ensemble.fit_and_confirm(history, settings)[0], ensemble.FEATURES, versions
        )
    model = IsolationForest.load(spark, versions.path(version, "model"))
    schema = StructType.fromDDL(_ANOMALY_SCHEMA)

    def detect_anomalies(points: DataFrame) -> DataFrame:
        confirmed = ensemble.confirm_with_model(
            ensemble.judged_points(points, settings), model, settings
        )
        return confirmed.select(*schema.names, "deviation")

    metric_stream = filter_valid_samples(
        stream_table(spark, data_dir, "metric_samples", settings.stream), "received_at"
    )
    processor = LiveAlertProcessor(
        out, name, metric_stream.schema, detect_anomalies, settings, publish
    )
    run_stream(metric_stream, out, name, processor.process, settings.stream)
    return processor


def stream_confirmed_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Confirm streaming anomalies by a vote of all three detector families, using a model fitted once on history."""
    processor = _run_streaming_ensemble(
        OutputFolder(spark, out_dir), "live_vote", data_dir, settings
    )
    return processor.anomalies.read(StructType.fromDDL(_ANOMALY_SCHEMA))


def stream_metrics_to_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ensemble voting, incident grouping and root cause analysis, then queue one outbox entry per channel.

    Later points can update or retract an incident's report and outbox entries. Its idempotency keys remain stable.
    """
    out = OutputFolder(spark, out_dir)

    def publish(
        anomalies: DataFrame,
        changed_incidents: DataFrame,
        previous_incidents: DataFrame,
    ) -> None:
        out.record_events(
            "anomaly.confirmed", anomalies.drop("deviation"), ["event_id"], "ts"
        )
        if not changed_incidents.union(previous_incidents).isEmpty():
            context_events, logs, wiki = read_tables(
                spark, data_dir, "context_events", "app_logs", "wiki_pages"
            )
            diagnosed = diagnosis.find_causes(
                changed_incidents,
                context_events,
                filter_logs_to_incident_range(changed_incidents, logs),
            )
            reports = build_diagnosis_reports(diagnosed, wiki)
            store_reports(out, reports, previous_incidents)
            Outbox(out).amend(
                build_diagnosis_alerts(reports, settings),
                alerts.route(previous_incidents, settings.routes),
            )

    incident_alerts = _run_streaming_ensemble(
        out, "live_outbox", data_dir, settings, publish
    ).alerts()
    output_cols = (
        "service",
        "started_at",
        "channel",
        "event_ids",
        "severity",
        "cause",
        "payload",
        "idempotency_key",
    )
    return incident_alerts.join(Outbox(out).read(), "incident_id").select(*output_cols)


def stream_samples_to_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Group series outliers that also exceed their threshold into incidents, and raise one routed alert for each."""
    out = OutputFolder(spark, out_dir)
    points = filter_valid_samples(
        stream_table(spark, data_dir, "metric_samples", settings.stream), "received_at"
    )
    # On-time points for metrics with no threshold can be dropped: they cannot be anomalies or affect any.
    has_limit = F.col("metric_name").isin(*settings.detection.limits)
    relevant_points = points.filter(has_limit | arrived_late(settings.stream.lateness))
    processor = LiveAlertProcessor(
        out,
        "live",
        points.schema,
        partial(over_limit_and_unusual, settings=settings),
        settings,
    )
    run_stream(relevant_points, out, processor.name, processor.process, settings.stream)
    return processor.alerts().select(
        "service",
        "started_at",
        "ended_at",
        "anomalies",
        "metrics",
        "severity",
        "channels",
    )


def stream_failed_access_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    threshold: int = 5,
    window_minutes: float = 10,
) -> DataFrame:
    """Detect users in the log stream whose denied calls exceed ``threshold`` within ``window_minutes``."""
    out = OutputFolder(spark, out_dir)
    failures = rules.denied_calls(
        stream_table(spark, data_dir, "app_logs", settings.stream),
        "user_id",
        "received_at",
    )
    detector = AccessBurstDetector(
        out, threshold, window_minutes * MINUTE, settings.stream.lateness
    )
    run_stream(failures, out, "access_bursts", detector.count, settings.stream)
    return detector.read()


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the APM stream with the saved isolation forest. If none exists, first fit one on the earliest day."""
    out = OutputFolder(spark, out_dir)
    versions = VersionStore(out, "models/isolation_forest")
    if (version := versions.current()) is None:
        history = clean_apm_samples(read_table(spark, data_dir, "apm_samples"), "ts")
        training_samples = history.filter(
            F.to_date("ts") == history.agg(F.to_date(F.min("ts"))).scalar()
        )
        version = publish_forest(
            IsolationForest.fit(training_samples, "sample_id", APM_MEASURES),
            APM_MEASURES,
            versions,
        )
    model = IsolationForest.load(spark, versions.path(version, "model"))
    scores_table = out.table("scores", ["date", "hour"])

    def score_batch(batch: DataFrame, _: int) -> None:
        scored = clean_apm_samples(
            batch.filter(all_not_null("ts")), "service", "ts"
        ).withColumns(
            {
                "score": model.score(*APM_MEASURES),
                "model_version": F.lit(version),
                **hour_partition_columns("ts"),
            }
        )
        scores_table.append_new(scored.drop(*APM_MEASURES), ["sample_id"])

    apm_stream = stream_table(spark, data_dir, "apm_samples", settings.stream)
    run_stream(apm_stream, out, "scoring", score_batch, settings.stream)
    return scores_table.read(
        StructType.fromDDL(
            "sample_id BIGINT, service STRING, ts TIMESTAMP, score DOUBLE"
        )
    )


def stream_incident_error_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join streaming incidents to failed calls near their start time, regardless of arrival order."""
    tickets, logs = (
        stream_table(spark, data_dir, name, settings.stream)
        for name in ("incident_tickets", "app_logs")
    )
    return match_failed_calls(
        tickets, logs, OutputFolder(spark, out_dir), settings.stream
    )


def stream_incidents_to_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Diagnose each incoming incident and queue alerts with its likely root cause and runbook."""
    out = OutputFolder(spark, out_dir)

    def diagnose_batch(tickets: DataFrame, _: int) -> None:
        context_events, logs, wiki = read_tables(
            spark, data_dir, "context_events", "app_logs", "wiki_pages"
        )
        queue_diagnosed_alerts(
            diagnosis.find_causes(
                tickets, context_events, filter_logs_to_incident_range(tickets, logs)
            ),
            wiki,
            out,
            settings,
        )

    ticket_stream = stream_table(
        spark, data_dir, "incident_tickets", settings.stream
    ).drop("symptoms", "embedding")
    run_stream(ticket_stream, out, "diagnosis", diagnose_batch, settings.stream)
    return (
        Outbox(out)
        .read()
        .select("incident_id", "channel", "cause", "runbook_url", "payload")
    )


def stream_alert_status_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert acknowledge, resolve and reopen actions into a status table keyed by incident."""
    out = OutputFolder(spark, out_dir)
    changes = alerts.state_changes(
        stream_table(spark, data_dir, "alert_actions", settings.stream)
    )
    status_store = AlertStatusStore(out, changes.schema)
    run_stream(changes, out, "alert_status", status_store.apply, settings.stream)
    return status_store.read()
