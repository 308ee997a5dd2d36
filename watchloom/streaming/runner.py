"""Micro-batch stream execution, with a deduplicated arrival log and a state store shared across batches."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.times import HOUR, ZERO_DURATION, bucket_start, shift_timestamp
from watchloom.settings import StreamSettings
from watchloom.sources.store import OutputFolder, Table


def run_stream(
    stream_df: DataFrame,
    out: OutputFolder,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings,
) -> None:
    """Pass each micro-batch to ``process_batch``, resuming from the checkpoint ``name`` in the output folder."""
    trigger_seconds = settings.trigger_seconds
    trigger = (
        {"availableNow": True}
        if trigger_seconds is None
        else {"processingTime": f"{trigger_seconds} seconds"}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", out.path(f"checkpoints/{name}")
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def hour_partition_columns(ts_col: Column | str) -> dict[str, Column]:
    return {"date": F.to_date(ts_col), "hour": F.hour(ts_col)}


def get_hour_partitions_in_range(
    df: DataFrame,
    ts_col: str,
    before: timedelta = ZERO_DURATION,
    after: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Return the ``(date, hour)`` partitions that overlap ``[ts_col - before, ts_col + after]`` for any row."""
    first_hour, last_hour = (
        bucket_start(shift_timestamp(ts_col, offset), HOUR)
        for offset in (-before, after)
    )
    ranges_df = df.select(first_hour.alias("first"), last_hour.alias("last")).distinct()
    hours_df = ranges_df.selectExpr(
        "explode(sequence(first, last, INTERVAL 1 HOUR)) AS start"
    )
    return hours_df.withColumns(hour_partition_columns("start")).drop("start")


class ArrivalLog:
    """A deduplicated table of stream rows, partitioned by the hour of ``ts`` and tagged with their first batch ID.

    A redelivered row has the same ``ts``, so each batch is deduplicated only against the partitions it touches. No
    streaming state is used, and late rows are never dropped. For low-volume streams, set ``hourly=False`` to
    partition by date only.
    """

    def __init__(
        self,
        out: OutputFolder,
        name: str,
        key: str,
        schema: StructType,
        hourly: bool = True,
    ) -> None:
        self.table = out.table(
            name, ["date", "hour"] if hourly else ["date"], distinct_along=key
        )
        self.key, self.columns = key, schema.names
        self.schema = StructType(
            [*schema, *StructType.fromDDL("batch_id BIGINT, date DATE, hour INT")]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "batch_id": F.lit(batch_id).cast("long"),
            **hour_partition_columns("ts"),
        }
        self.table.append_new(batch_df.withColumns(metadata_columns), [self.key])

    def land(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return previously unseen rows. Replaying the batch returns the same rows."""
        is_first_write = not self.table.exists()
        self.store(batch_df, batch_id)
        if is_first_write:
            return self.read()
        stored_df = self.table.read_partitions(
            batch_df.withColumns(hour_partition_columns("ts")), self.schema
        )
        return stored_df.filter(F.col("batch_id") == batch_id).select(*self.columns)

    def read(self, partitions_df: DataFrame | None = None) -> DataFrame:
        """Read all stored rows, or only those in the given partitions (see :func:`get_hour_partitions_in_range`)."""
        stored_df = (
            self.table.read(self.schema)
            if partitions_df is None
            else self.table.read_partitions(partitions_df, self.schema)
        )
        return stored_df.select(*self.columns)

    def read_dates(self, date_filter: Column) -> DataFrame:
        """Read the rows in partitions whose ``date`` matches ``date_filter``."""
        return self.table.read(self.schema).filter(date_filter).select(*self.columns)


class BatchStateStore:
    """State tables passed between batches. Writes alternate between two slots to preserve a replayed batch's input."""

    def __init__(self, out: OutputFolder, name: str, batch_id: int) -> None:
        self.out = out
        self.name = name
        self.batch_id = batch_id

    def take(self, state_name: str, schema: StructType) -> DataFrame:
        previous_state_df = self._table(state_name, self.batch_id - 1).read(schema)
        return previous_state_df if self.batch_id else previous_state_df.limit(0)

    def leave(self, state_name: str, state_df: DataFrame) -> DataFrame:
        return self._table(state_name, self.batch_id).replace(state_df)

    def take_clock(self) -> int | None:
        """Return the timestamp saved by the previous batch in epoch microseconds, or None if there is none yet."""
        clock_row = (
            self.take("clock", StructType.fromDDL("at BIGINT")).first()
            if self.batch_id
            else None
        )
        return clock_row and clock_row["at"]

    def leave_clock(self, ts_micros: int | None) -> None:
        self.leave(
            "clock",
            self.out.spark.range(1, numPartitions=1).select(
                F.lit(ts_micros).cast("long").alias("at")
            ),
        )

    def _table(self, state_name: str, batch_id: int) -> Table:
        return self.out.table(f"state/{self.name}/slot={batch_id % 2}/{state_name}")
