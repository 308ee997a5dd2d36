"""Outbox of alerts queued for delivery by a separate sender. The library itself does not send alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.hashing import fingerprint
from watchloom.sources.store import OutputFolder

_KEY_COLUMNS = ("idempotency_key",)
_SCHEMA = """
    idempotency_key STRING, incident_id STRING, destination STRUCT<channel: STRING, target: STRING>, payload STRING,
    engineer STRING, cause STRING, runbook_url STRING"""


class Outbox:
    """Alert payloads partitioned by severity, channel and detection date, one entry per incident and destination."""

    def __init__(self, out: OutputFolder) -> None:
        self.table = out.table(
            "outbox", ["severity", "channel", "date"], indexed_by=_KEY_COLUMNS
        )

    def queue(self, alerts_df: DataFrame) -> None:
        """Append routed alerts, skipping those already queued even if their severity or detection time has changed."""
        self.table.append_new(
            _build_outbox_entries(alerts_df, build_idempotency_key()), _KEY_COLUMNS
        )

    def amend(self, alerts_df: DataFrame, previous_df: DataFrame) -> None:
        """Upsert one entry per incident and channel, and delete entries whose alerts appear only in ``previous_df``."""
        key = fingerprint("incident_id", "channel")
        self.table.upsert(
            _build_outbox_entries(alerts_df, key),
            _KEY_COLUMNS,
            _build_outbox_entries(previous_df, key),
        )

    def read(self) -> DataFrame:
        return (
            self.table.read(StructType.fromDDL(_SCHEMA))
            .select("*", "destination.*")
            .drop("destination")
        )


def build_idempotency_key() -> Column:
    return fingerprint("incident_id", "channel", "target")


def _build_outbox_entries(alerts_df: DataFrame, key: Column) -> DataFrame:
    def build_partition_col(name: str) -> Column:
        return F.coalesce(F.nullif(name, F.lit("")), F.lit("none")).alias(name)

    optional_cols = (
        (
            F.col(name)
            if name in alerts_df.columns
            else F.lit(None).cast("string").alias(name)
        )
        for name in ("payload", "engineer", "cause", "runbook_url")
    )
    return alerts_df.select(
        key.alias("idempotency_key"),
        "incident_id",
        F.struct("channel", "target").alias("destination"),
        *optional_cols,
        build_partition_col("severity"),
        build_partition_col("channel"),
        F.to_date("detected_at").alias("date"),
    )
