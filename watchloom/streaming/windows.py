"""Windowed aggregations: sliding windows that accept arbitrarily late data, and hourly windows emitted once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.columns import is_true
from watchloom.functions.times import (
    HOUR,
    arrived_late,
    bucket_start,
    to_interval_string,
    to_micros,
)
from watchloom.operators.series import SERIES_KEYS
from watchloom.session import materialize, run_concurrently
from watchloom.sources.store import OutputFolder
from watchloom.streaming.runner import (
    ArrivalLog,
    BatchStateStore,
    hour_partition_columns,
    get_hour_partitions_in_range,
)

_WINDOW_SCHEMA = """
    service STRING, metric_name STRING, window_start TIMESTAMP, points BIGINT, mean_value DOUBLE, min_value DOUBLE,
    max_value DOUBLE"""


class SlidingWindowAggregator:
    """Maintains sliding windows partitioned by start hour, recomputing only the partitions affected by new points."""

    def __init__(
        self, out: OutputFolder, schema: StructType, length: timedelta, slide: timedelta
    ) -> None:
        if length % slide:
            raise ValueError("A window's length must be a multiple of its slide")
        self.length, self.slide = length, slide
        self.points = ArrivalLog(out, "window_points", "event_id", schema)
        self.table = out.table("windows", ["date", "hour"])

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_points_df = self.points.land(batch_df, batch_id)
        affected_panes_df = materialize(
            new_points_df.select(
                bucket_start("ts", self.slide).alias("pane")
            ).distinct()
        )
        lookback = self.length - self.slide
        window = F.window(
            "pane", to_interval_string(self.length), to_interval_string(self.slide)
        )
        # Pre-aggregate by pane (one slide interval) so each point is shuffled once rather than once per window.
        windows_df = (
            self.points.read(
                get_hour_partitions_in_range(
                    affected_panes_df, "pane", lookback, self.length + HOUR
                )
            )
            .groupBy(*SERIES_KEYS, bucket_start("ts", self.slide).alias("pane"))
            .agg(
                *(
                    F.expr(f"{agg_func}(value) AS {agg_func}")
                    for agg_func in ("count", "sum", "min", "max")
                )
            )
            .groupBy(*SERIES_KEYS, window["start"].alias("window_start"))
            .agg(
                F.sum("count").alias("points"),
                (F.sum("sum") / F.sum("count")).alias("mean_value"),
                F.min("min").alias("min_value"),
                F.max("max").alias("max_value"),
            )
            .withColumns(hour_partition_columns("window_start"))
        )
        self.table.replace_partitions(
            windows_df.join(
                get_hour_partitions_in_range(affected_panes_df, "pane", lookback),
                ["date", "hour"],
                "left_semi",
            )
        )

    def read(self) -> DataFrame:
        return self.table.read(StructType.fromDDL(_WINDOW_SCHEMA))


class HourlyWindowAggregator:
    """Appends each hour's statistics to ``closed_windows`` once the watermark passes the end of the window.

    The watermark is the latest ``received_at`` minus the allowed lateness, so producer clock skew cannot affect it.
    Every point is either aggregated, buffered until its window closes, or written to ``set_aside`` because it
    arrived late or its window had already closed.
    """

    def __init__(
        self, out: OutputFolder, schema: StructType, allowed_lateness: timedelta
    ) -> None:
        self.out, self.lateness = out, allowed_lateness
        self.accepted = ArrivalLog(
            out, "state/closed_windows/points", "event_id", schema
        )
        self.set_aside = ArrivalLog(out, "set_aside", "event_id", schema, hourly=False)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        state_store = BatchStateStore(self.out, "closed_windows", batch_id)
        previous_watermark = state_store.take_clock()
        max_received_micros = batch_df.agg(F.max(F.unix_micros("received_at"))).first()[
            0
        ]
        watermark_candidates = [
            previous_watermark,
            (
                None
                if max_received_micros is None
                else max_received_micros - to_micros(self.lateness)
            ),
        ]
        watermark = max(
            (candidate for candidate in watermark_candidates if candidate is not None),
            default=None,
        )
        was_closed, is_closed = (
            is_true(
                F.col("ts")
                < bucket_start(
                    F.timestamp_micros(F.lit(watermark_micros).cast("long")), HOUR
                )
            )
            for watermark_micros in (previous_watermark, watermark)
        )
        is_late = arrived_late(self.lateness)
        accepted_df = batch_df.filter(~is_late & ~was_closed)
        closed_window_points_df = batch_df.filter(~is_late & was_closed)
        uncounted_df = closed_window_points_df.join(
            self.accepted.read(
                get_hour_partitions_in_range(closed_window_points_df, "ts")
            ),
            "event_id",
            "left_anti",
        )
        run_concurrently(
            self.out.spark,
            lambda: self.accepted.store(accepted_df, batch_id),
            lambda: self.set_aside.store(
                batch_df.filter(is_late).unionByName(uncounted_df), batch_id
            ),
        )

        pending_hours_df = accepted_df.select(bucket_start("ts", HOUR).alias("ts"))
        pending_hours_df = materialize(
            pending_hours_df.union(
                state_store.take("open_hours", pending_hours_df.schema)
            ).distinct()
        )
        grouped_by_window = self.accepted.read(
            get_hour_partitions_in_range(pending_hours_df.filter(is_closed), "ts")
        ).groupBy(*SERIES_KEYS, bucket_start("ts", HOUR).alias("window_start"))
        aggregations = {
            "points": "count",
            "mean_value": "avg",
            "min_value": "min",
            "max_value": "max",
        }
        windows_df = grouped_by_window.agg(
            *(
                F.expr(f"{agg_func}(value) AS {alias}")
                for alias, agg_func in aggregations.items()
            )
        )
        self.out.table(f"closed_windows/batch_id={batch_id}").replace(windows_df)
        state_store.leave("open_hours", pending_hours_df.filter(~is_closed))
        state_store.leave_clock(watermark)

    def read(self) -> DataFrame:
        return self.out.table("closed_windows").read(StructType.fromDDL(_WINDOW_SCHEMA))
