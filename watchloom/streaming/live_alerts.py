"""Streaming pipeline that turns metric points into anomalies, incidents and alerts.

A batch's *scope* is the set of services it contains, each from its earliest new point onwards. Anomaly detection and
incident grouping are rerun for that scope, and any differences are upserted into the stored anomalies and alerts.
Nothing else is read or written, so cost scales with batch size and unchanged alerts are never rewritten.

Points that exceed the allowed lateness are stored separately, so no point is expected before the *watermark*: the
latest ``received_at`` minus the allowed lateness. Points after the watermark, plus one lookback window per series, are
carried between batches as state, which is normally all the history a batch needs. History is read from the full point
log only for services with a backfill from before the watermark.

Spark rescans all rows and columns of a batch's files on every action. Since the first batch can contain any amount of
history, it is written to the log up front, and its scope and lookback windows are read from there. Later batches do not
block alerts on the log write.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchloom.functions.columns import union_all
from watchloom.functions.hashing import fingerprint
from watchloom.functions.severity import relative_deviation
from watchloom.functions.times import DAY, arrived_late, to_micros, shift_timestamp
from watchloom.operators import detectors, incidents
from watchloom.operators.alerts import default_channels
from watchloom.operators.joins import join_skewed, with_key_in
from watchloom.operators.series import (
    POINT_COLUMNS,
    SERIES_KEYS,
    group_into_series,
    get_last_n_points,
    with_history,
)
from watchloom.session import materialize, run_concurrently
from watchloom.settings import Settings
from watchloom.sources.store import OutputFolder
from watchloom.streaming.runner import (
    ArrivalLog,
    BatchStateStore,
    hour_partition_columns,
)

# Takes points and returns the anomalous ones with their relative ``deviation``.
AnomalyDetector = Callable[[DataFrame], DataFrame]

# Takes a batch's anomalies, its new or updated incidents, and the previous versions of updated or deleted incidents.
Publisher = Callable[[DataFrame, DataFrame, DataFrame], None]

_MIN_TIMESTAMP_MICROS = -(2**62)

_ALERT_SCHEMA = """
    incident_id STRING, service STRING, started_at TIMESTAMP, ended_at TIMESTAMP, anomalies BIGINT,
    metrics ARRAY<STRING>, event_ids ARRAY<BIGINT>, severity STRING, detected_at TIMESTAMP, summary STRING,
    channels ARRAY<STRING>, date DATE"""


def over_limit_and_unusual(points: DataFrame, settings: Settings) -> DataFrame:
    """Return the points that both exceed the static limit and are z-score outliers."""
    detection = settings.detection
    is_over_limit = F.col("value") > detectors.get_metric_limit(detection.limits)
    is_outlier = detectors.detect_zscore_outlier("baseline", detection)["flagged"]
    anomalies = with_history(group_into_series(points), detection.lookback).filter(
        is_over_limit & is_outlier
    )
    return anomalies.select(
        *POINT_COLUMNS, relative_deviation("value", "baseline").alias("deviation")
    )


def _join_scope_start(df: DataFrame, scope: DataFrame) -> DataFrame:
    return join_skewed(df, scope.select("service", "since"), ["service"])


def _filter_to_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    return _join_scope_start(df, scope).filter("ts >= since").drop("since")


def _get_scope_time_bounds(scope: DataFrame) -> tuple[int | None, int | None]:
    """Return the earliest event time and the latest arrival time in ``scope``, in microseconds."""
    return scope.agg(
        F.min(F.unix_micros("since")), F.max(F.unix_micros("reached"))
    ).first()


def _micros_to_date(micros: int) -> date:
    return date(1970, 1, 1) + micros // to_micros(DAY) * DAY


class LiveAlertProcessor:
    """Writes the ``points``, ``late_points``, ``anomalies`` and ``alerts`` tables under ``name``.

    Each incident has one alert, partitioned by its end date. The ``incident_id`` stays stable as the incident grows.
    """

    def __init__(
        self,
        out: OutputFolder,
        name: str,
        schema: StructType,
        detector: AnomalyDetector,
        settings: Settings,
        publish: Publisher | None = None,
    ) -> None:
        self.out = out
        self.name = name
        self.judge = detector
        self.settings = settings
        self.publish = publish
        self.log = ArrivalLog(out, f"{name}/points", "event_id", schema)
        self.late = ArrivalLog(
            out, f"{name}/late_points", "event_id", schema, hourly=False
        )
        self.anomalies = out.table(f"{name}/anomalies", ["date", "hour"])
        self._alerts = out.table(f"{name}/alerts", ["date"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lateness = self.settings.stream.lateness
        state_store = BatchStateStore(self.out, self.name, batch_id)
        on_time = batch.filter(~arrived_late(lateness))
        event_micros = F.unix_micros("ts")
        is_first_batch = not self.log.table.exists()
        incoming = self.log.land(on_time, batch_id) if is_first_batch else on_time
        scope, prev_watermark = run_concurrently(
            self.out.spark, lambda: self._scope_of(incoming), state_store.take_clock
        )
        start_micros, max_arrival_micros = _get_scope_time_bounds(scope)
        prev_watermark = (
            _MIN_TIMESTAMP_MICROS if prev_watermark is None else prev_watermark
        )
        watermark = (
            prev_watermark
            if max_arrival_micros is None
            else max(prev_watermark, max_arrival_micros - to_micros(lateness))
        )

        # Use the batch's files: the detector shuffles all its input, and reading the log would put more points in each task.
        points = live_points = on_time.filter(event_micros >= prev_watermark)
        state_points = state_store.take("points", batch.schema)
        recent = incoming.filter(event_micros >= prev_watermark).unionByName(
            state_points
        )
        if start_micros is not None and start_micros < prev_watermark:
            # Points before the watermark are usually redelivered duplicates; only new ones count as a backfill.
            backfill = materialize(
                self.log.land(
                    on_time.filter(event_micros < prev_watermark), batch_id
                ).filter(event_micros < prev_watermark)
            )
            new_points, recent = live_points.unionByName(backfill), recent.unionByName(
                backfill
            )
            scope = self._scope_of(new_points)
            if (
                start_micros := _get_scope_time_bounds(scope)[0]
            ) is not None and start_micros < prev_watermark:
                points = new_points.unionByName(
                    self._logged_history(self._scope_of(backfill), recent, start_micros)
                )

        def save_late_points_and_state() -> None:
            # Late points and points after the watermark are a small part of a large batch, so select both in one scan.
            late_or_pending = materialize(
                batch.filter(arrived_late(lateness) | (event_micros >= watermark))
            )
            self.late.store(late_or_pending.filter(arrived_late(lateness)), batch_id)
            pending = (
                late_or_pending.filter(~arrived_late(lateness))
                .unionByName(state_points)
                .filter(event_micros >= watermark)
            )
            state_store.leave(
                "points",
                self._lookback(recent.filter(event_micros < watermark)).unionByName(
                    pending
                ),
            )

        run_concurrently(
            self.out.spark,
            lambda: (
                None
                if start_micros is None
                else self._amend(points, state_points, scope, start_micros, batch_id)
            ),
            lambda: None if is_first_batch else self.log.store(live_points, batch_id),
            save_late_points_and_state,
            lambda: state_store.leave_clock(watermark),
        )

    def alerts(self) -> DataFrame:
        """Return one alert per incident, whether open or closed."""
        return self._alerts.read(StructType.fromDDL(_ALERT_SCHEMA))

    def _scope_of(self, points: DataFrame) -> DataFrame:
        time_bounds = F.min("ts").alias("since"), F.max("received_at").alias("reached")
        return materialize(points.groupBy("service").agg(*time_bounds))

    def _lookback(self, points: DataFrame) -> DataFrame:
        return get_last_n_points(points, self.settings.detection.lookback)

    def _logged_history(
        self, scope: DataFrame, recent: DataFrame, start_micros: int
    ) -> DataFrame:
        """Return the logged points in ``scope`` plus the preceding lookback window.

        Older date partitions are scanned only for sparse series.
        """
        in_date_range = F.col("date") >= _micros_to_date(start_micros) - DAY
        logged_points = materialize(
            _join_scope_start(self.log.read_dates(in_date_range), scope)
        )
        history = logged_points.filter("ts < since").drop("since")
        full_lookback_series = (
            history.groupBy(*SERIES_KEYS)
            .count()
            .filter(F.col("count") >= self.settings.detection.lookback)
        )
        sparse_series = materialize(
            _join_scope_start(recent, scope)
            .select(*SERIES_KEYS)
            .distinct()
            .join(full_lookback_series, list(SERIES_KEYS), "anti")
        )
        if not sparse_series.isEmpty():
            history = history.unionByName(
                with_key_in(
                    self.log.read_dates(~in_date_range), sparse_series, *SERIES_KEYS
                )
            )
        return materialize(
            self._lookback(history).unionByName(
                logged_points.filter("ts >= since").drop("since")
            )
        )

    def _amend(
        self,
        points: DataFrame,
        state_points: DataFrame,
        scope: DataFrame,
        start_micros: int,
        batch_id: int,
    ) -> None:
        """Recompute and upsert the anomalies and alerts in ``scope``.

        ``points`` contains only services in scope, so only ``state_points`` from earlier batches needs filtering.
        """
        points = points.unionByName(with_key_in(state_points, scope, "service"))
        anomalies, reopened = run_concurrently(
            self.out.spark,
            lambda: materialize(_filter_to_scope(self.judge(points), scope)),
            lambda: self._reopened(scope, start_micros),
        )
        current = self._regrouped(anomalies, reopened, batch_id)
        previous = reopened.drop("since")
        dated_anomalies = anomalies.withColumns(hour_partition_columns("ts"))
        stored_anomalies = _filter_to_scope(
            self.anomalies.read(dated_anomalies.schema).filter(
                F.col("date") >= _micros_to_date(start_micros)
            ),
            scope,
        )

        def publish_and_upsert_alerts() -> None:
            # Publish before writing, so a replayed batch sees either the same changes or none.
            if self.publish is not None:
                changed = materialize(
                    current.subtract(previous).union(previous.subtract(current))
                )
                self.publish(
                    anomalies,
                    *(
                        df.join(changed, "incident_id", "left_semi")
                        for df in (current, previous)
                    ),
                )
            self._alerts.upsert(current, ["incident_id"], previous)

        run_concurrently(
            self.out.spark,
            publish_and_upsert_alerts,
            lambda: self.anomalies.upsert(
                dated_anomalies, ["event_id"], stored_anomalies
            ),
        )

    def _reopened(self, scope: DataFrame, start_micros: int) -> DataFrame:
        """Return the stored incidents that anomalies in ``scope`` could affect, each with its service's ``since``."""
        gap = self.settings.detection.incident_gap
        self._alerts.recover()
        self.anomalies.recover()
        recent_alerts = self.alerts().filter(
            F.col("date") >= _micros_to_date(start_micros - to_micros(gap))
        )
        return materialize(
            _join_scope_start(recent_alerts, scope).filter(
                shift_timestamp("ended_at", gap) >= F.col("since")
            )
        )

    def _regrouped(
        self, anomalies: DataFrame, reopened: DataFrame, batch_id: int
    ) -> DataFrame:
        """Build the alerts that replace ``reopened`` by regrouping ``anomalies`` with earlier stored anomalies."""
        gap = self.settings.detection.incident_gap
        previous = reopened.drop("since")
        if (
            start_date := reopened.agg(F.to_date(F.min("started_at"))).first()[0]
        ) is not None:
            incident_starts = reopened.groupBy("service", "since").agg(
                F.min("started_at").alias("began")
            )
            stored_anomalies = self.anomalies.read(
                StructType([*anomalies.schema]).add("date", "date")
            )
            prior_anomalies = join_skewed(
                stored_anomalies.filter(F.col("date") >= start_date),
                incident_starts,
                ["service"],
            )
            anomalies = union_all(
                [anomalies, prior_anomalies.filter("ts >= began AND ts < since")]
            )
        grouped_incidents = incidents.group_into_incidents(
            anomalies, gap, "deviation", event_ids="event_id"
        )
        new_id = F.substring(
            fingerprint("service", "started_at", F.lit(batch_id)), 1, 24
        )
        tickets = incidents.as_tickets(
            incidents.with_stable_ids(
                grouped_incidents, previous, ["service"], gap, new_id
            )
        )
        alert_columns = {
            "channels": default_channels(self.settings.routes),
            "date": F.to_date("ended_at"),
        }
        return materialize(tickets.withColumns(alert_columns).select(*previous.columns))
