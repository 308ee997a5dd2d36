"""Detect bursts of denied calls per user, with exact counts even when failures arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from watchloom.functions.times import HOUR, ZERO_DURATION, arrived_late
from watchloom.operators import rules
from watchloom.operators.joins import with_key_in
from watchloom.session import materialize
from watchloom.sources.store import OutputFolder
from watchloom.streaming.runner import (
    ArrivalLog,
    hour_partition_columns,
    get_hour_partitions_in_range,
)

_FAILURE_SCHEMA = "log_id BIGINT, user_id BIGINT, ts TIMESTAMP"


class AccessBurstDetector:
    """Writes ``access/failures``, ``access/late`` and ``access/bursts``, which has one row per rule match."""

    def __init__(
        self, out: OutputFolder, threshold: int, window: timedelta, lateness: timedelta
    ) -> None:
        self.threshold = threshold
        self.window = window
        self.lateness = lateness
        self.failures = ArrivalLog(
            out, "access/failures", "log_id", StructType.fromDDL(_FAILURE_SCHEMA)
        )
        self.late = ArrivalLog(
            out,
            "access/late",
            "log_id",
            StructType.fromDDL(_FAILURE_SCHEMA),
            hourly=False,
        )
        self.hits = out.table("access/bursts", ["date", "hour"])

    def count(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late.store(batch_df.filter(arrived_late(self.lateness)), batch_id)
        new_failures_df = self.failures.land(
            batch_df.filter(~arrived_late(self.lateness)), batch_id
        )
        # An out-of-order failure also increases the counts of the failures in the window after it.
        affected_hours_df, input_hours_df = (
            get_hour_partitions_in_range(new_failures_df, "ts", lookback, self.window)
            for lookback in (ZERO_DURATION, self.window + HOUR)
        )
        user_failures_df = materialize(
            with_key_in(self.failures.read(input_hours_df), new_failures_df, "user_id")
        )
        bursts_df = rules.bursts(
            user_failures_df, "user_id", self.threshold, self.window
        ).withColumns(hour_partition_columns("ts"))
        self.hits.upsert(
            with_key_in(bursts_df, affected_hours_df, "date", "hour"), ["log_id"]
        )

    def read(self) -> DataFrame:
        return self.hits.read(StructType.fromDDL(f"{_FAILURE_SCHEMA}, attempts BIGINT"))
