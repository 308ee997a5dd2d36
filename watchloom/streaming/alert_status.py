"""Maintain the current status of every alert from the stream of operator actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.columns import union_all
from watchloom.operators.joins import with_key_in
from watchloom.session import run_concurrently
from watchloom.sources.store import OutputFolder
from watchloom.streaming.runner import ArrivalLog

_STATUS_SCHEMA = """
    incident_id STRING, state STRING, updated_at TIMESTAMP, updated_by STRING, first_acknowledged_at TIMESTAMP,
    actions BIGINT"""


class AlertStatusStore:
    """Stores one status row per incident, partitioned by the hour it was first seen and indexed by ``incident_id``.

    Operators act on recent incidents, so a batch reads and rewrites only a few partitions regardless of history size.
    """

    def __init__(self, out: OutputFolder, schema: StructType) -> None:
        self.out = out
        self.actions = ArrivalLog(out, "alert_history", "action_id", schema)
        self.table = out.table(
            "alert_status", ["first_hour"], indexed_by=["incident_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_actions_df = self.actions.land(batch_df, batch_id)

        def emit_events(state: str) -> None:
            actions_df = new_actions_df.filter(F.col("state") == state).select(
                "action_id", "incident_id", "actor", "ts"
            )
            self.out.record_events(f"alert.{state}", actions_df, ["action_id"], "ts")

        self.table.recover()
        self.table.upsert(self._merged(new_actions_df, batch_id), ["incident_id"])
        run_concurrently(
            self.out.spark,
            lambda: emit_events("acknowledged"),
            lambda: emit_events("resolved"),
        )

    def read(self) -> DataFrame:
        return self.table.read(StructType.fromDDL(_STATUS_SCHEMA))

    def _merged(self, new_actions_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated status of incidents with new actions, skipping those this batch has already updated."""
        updates_df = new_actions_df.selectExpr(
            "incident_id",
            "state",
            "ts AS updated_at",
            "actor AS updated_by",
            "IF(state = 'acknowledged', ts, NULL) AS first_acknowledged_at",
            "1L AS actions",
            "action_id",
            "bigint(date_format(ts, 'yyyyMMddHH')) AS first_hour",
        )
        existing_df = self.table.read_for(
            updates_df, StructType([*updates_df.schema]).add("batch_id", "long")
        )
        return (
            union_all(
                [with_key_in(existing_df, new_actions_df, "incident_id"), updates_df]
            )
            .groupBy("incident_id")
            .agg(
                F.max(F.struct("updated_at", "action_id", "state", "updated_by")).alias(
                    "last"
                ),
                F.min("first_acknowledged_at").alias("first_acknowledged_at"),
                F.sum("actions").alias("actions"),
                F.min_by(
                    "first_hour", F.struct(F.isnull("batch_id"), "first_hour")
                ).alias("first_hour"),
                F.max("batch_id").alias("applied"),
            )
            .filter(~F.col("applied").eqNullSafe(batch_id))
            .selectExpr(
                "* EXCEPT (last, applied)", "last.*", f"{batch_id}L AS batch_id"
            )
        )
