"""Schemas and readers for the input tables. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from watchloom.session import configure
from watchloom.settings import StreamSettings

# Event tables may contain exact duplicate rows caused by redelivery. The first column is a unique key only in the
# service catalog, incident tickets, raw objects and stream records.
SCHEMAS = {
    "metric_samples": """
        event_id BIGINT, ts TIMESTAMP, service STRING, metric_name STRING, value DOUBLE, unit STRING,
        received_at TIMESTAMP""",
    "app_logs": """
        log_id BIGINT, ts TIMESTAMP, trace_id STRING, span_id STRING, parent_span_id STRING, service STRING,
        level STRING, path STRING, message STRING, status BIGINT, latency_ms DOUBLE, user_id BIGINT,
        received_at TIMESTAMP""",
    "apm_samples": """
        sample_id BIGINT, ts TIMESTAMP, trace_id STRING, span_id STRING, parent_span_id STRING, service STRING,
        cpu DOUBLE, memory DOUBLE, latency DOUBLE, throughput BIGINT, is_anomaly BOOLEAN""",
    "raw_objects": "object_key STRING, landed_at TIMESTAMP, body BINARY",
    "stream_records": """
        sequence_no BIGINT, stream_name STRING, received_at TIMESTAMP, payload_encoding STRING, payload STRING""",
    "monitor_signals": """
        signal_id BIGINT, ts TIMESTAMP, service STRING, metric_name STRING, value DOUBLE, baseline DOUBLE,
        family STRING, detector STRING, flagged BOOLEAN, received_at TIMESTAMP""",
    "service_catalog": """
        service STRING, service_group STRING, environment STRING, team STRING, callees ARRAY<STRING>,
        on_call ARRAY<STRUCT<engineer: STRING, starts_at: TIMESTAMP, ends_at: TIMESTAMP>>,
        routes ARRAY<STRUCT<severity: STRING, incident_type: STRING, business_hours: BOOLEAN, channel: STRING,
                            target: STRING>>""",
    "context_events": """
        context_id BIGINT, kind STRING, service STRING, title STRING, starts_at TIMESTAMP, ends_at TIMESTAMP""",
    "incident_tickets": """
        incident_id STRING, service STRING, incident_type STRING, severity STRING, started_at TIMESTAMP,
        detected_at TIMESTAMP, ended_at TIMESTAMP, symptoms ARRAY<STRING>, summary STRING, embedding ARRAY<FLOAT>""",
    "alert_actions": "action_id BIGINT, incident_id STRING, ts TIMESTAMP, action_type STRING, actor STRING",
    "operator_feedback": """
        feedback_id BIGINT, incident_id STRING, submitted_at TIMESTAMP, is_false_positive BOOLEAN,
        root_cause_correct BOOLEAN, severity_adjustment STRING, remediation_effective BOOLEAN, reason STRING,
        action_taken STRING, user_comments STRING""",
    "wiki_pages": """
        page_id BIGINT, crawl_date DATE, revision INT, url STRING, space STRING, title STRING, author STRING,
        labels ARRAY<STRING>, updated_at TIMESTAMP, markup STRING, body STRING, embedding ARRAY<FLOAT>""",
    "outbox_entries": """
        idempotency_key BIGINT, incident_id STRING, channel STRING, target STRING, priority STRING,
        queued_at TIMESTAMP, payload STRING""",
    "delivery_attempts": """
        attempt_id BIGINT, idempotency_key BIGINT, attempted_at TIMESTAMP, channel STRING, outcome STRING""",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return (
        configure(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def create_file_stream_reader(
    spark: SparkSession, settings: StreamSettings
) -> DataStreamReader:
    """Create a file stream reader that applies the configured limit on files per micro-batch."""
    reader = configure(spark).readStream
    return (
        reader.option("maxFilesPerTrigger", settings.files_per_batch)
        if settings.files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, settings: StreamSettings
) -> DataFrame:
    """Stream a table's files, oldest first. The glob allows the table to be a single file or a directory."""
    return (
        create_file_stream_reader(spark, settings)
        .schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )
