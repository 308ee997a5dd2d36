"""Tiered storage for a metric stream: a cold store with the full history and a hot store with the last 24 hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.columns import all_not_null, union_all
from watchloom.functions.times import DAY, HOUR, to_micros
from watchloom.operators.series import SERIES_KEYS, is_hot
from watchloom.sources.store import OutputFolder
from watchloom.streaming.runner import (
    ArrivalLog,
    BatchStateStore,
    get_hour_partitions_in_range,
)

_HOT_SLOT_COUNT = DAY // HOUR


class HotAndColdStore:
    """Maintains both storage tiers. The hot store is a ring buffer of 24 partitions (slots), one per hour of the day.

    When the latest timestamp advances into or within a slot, that slot is rebuilt from the cold store without its
    expired points. Late points are appended to the other slots. A batch therefore touches about an hour of data
    rather than a full day.
    """

    def __init__(self, out: OutputFolder, schema: StructType) -> None:
        self.out = out
        self.cold = ArrivalLog(out, "cold", "event_id", schema)
        self._ring = out.table("hot", ["slot"])
        self._ring_schema = StructType([*schema]).add("slot", "integer")

    def hot(self) -> DataFrame:
        return (
            self._ring.read(self._ring_schema)
            .filter(all_not_null("event_id"))
            .drop("slot")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        state_store = BatchStateStore(self.out, "hot_store", batch_id)
        new_points_df = self.cold.land(batch_df, batch_id)
        new_point_count, batch_max_micros = new_points_df.agg(
            F.count("*"), F.max(F.unix_micros("ts"))
        ).first()
        previous_max_micros = state_store.take_clock()
        latest_micros = max(
            (
                micros
                for micros in (previous_max_micros, batch_max_micros)
                if micros is not None
            ),
            default=None,
        )
        latest_ts = F.timestamp_micros(F.lit(latest_micros).cast("long"))
        if new_point_count:
            stale_slots = _get_slots_with_expired_points(
                previous_max_micros, latest_micros
            )
            if stale_slots:
                self._rewrite(stale_slots, latest_ts)
            if len(stale_slots) < _HOT_SLOT_COUNT:
                new_hot_points_df = new_points_df.filter(is_hot(latest_ts)).withColumn(
                    "slot", F.hour("ts")
                )
                self._ring.append_new(
                    new_hot_points_df.filter(~F.col("slot").isin(stale_slots)),
                    ["event_id"],
                )
        state_store.leave_clock(latest_micros)
        update_event_df = self.out.one_row(
            batch_id=batch_id, new_points=new_point_count, newest_ts=latest_ts
        )
        self.out.record_events(
            "storage.hot.updated", update_event_df, ["batch_id"], "newest_ts"
        )

    def summary(self) -> DataFrame:
        """Return the cache key, cold and hot point counts, and latest hot point for each series."""
        cold_stats_df = (
            self.cold.read()
            .groupBy(*SERIES_KEYS)
            .agg(F.count("*").alias("cold_points"))
        )
        latest_point = F.max(F.struct("ts", "event_id", "value")).alias("last")
        hot_stats_df = (
            self.hot()
            .groupBy(*SERIES_KEYS)
            .agg(F.count("*").alias("hot"), latest_point)
        )
        return cold_stats_df.join(hot_stats_df, list(SERIES_KEYS), "left").selectExpr(
            *SERIES_KEYS,
            "concat_ws(':', 'metrics', service, metric_name) AS hot_key",
            "cold_points",
            "coalesce(hot, 0) AS hot_points",
            "last.ts AS latest_ts",
            "last.value AS latest_value",
        )

    def _rewrite(self, slots: list[int], latest_ts: Column) -> None:
        partitions_df = get_hour_partitions_in_range(
            self.out.one_row(ts=latest_ts), "ts", before=DAY
        ).filter(F.col("hour").isin(slots))
        hot_points_df = (
            self.cold.read(partitions_df)
            .filter(is_hot(latest_ts))
            .withColumn("slot", F.hour("ts"))
        )
        # Add a placeholder row per slot so Spark overwrites the partition even if all its points have expired.
        self._ring.replace_partitions(
            union_all([hot_points_df, partitions_df.selectExpr("hour AS slot")])
        )


def _get_slots_with_expired_points(
    previous_micros: int | None, current_micros: int
) -> list[int]:
    """Return the slots (hours of the day) where points expired between ``previous_micros`` and ``current_micros``."""
    if previous_micros == current_micros:
        return []
    last_hour = current_micros // to_micros(HOUR)
    first_hour = (
        last_hour - _HOT_SLOT_COUNT + 1
        if previous_micros is None
        else max(previous_micros // to_micros(HOUR), last_hour - _HOT_SLOT_COUNT + 1)
    )
    return [hour % _HOT_SLOT_COUNT for hour in range(first_hour, last_hour + 1)]
