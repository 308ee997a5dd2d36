"""Metric series: one service's readings of one metric, in order of time and then of id."""

import math
from collections.abc import Callable, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from watchloom.functions.columns import all_not_null
from watchloom.functions.numbers import is_finite
from watchloom.functions.times import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    bucket_start,
    to_interval_string,
    to_micros,
    shift_timestamp,
)
from watchloom.operators.groups import Groups, apply_in_blocks, top_n_per_group
from watchloom.operators.temporal import flag_overlap

SERIES_KEYS = ("service", "metric_name")
SERIES_ORDER = ("ts", "event_id")
POINT_COLUMNS = ("event_id", *SERIES_KEYS, "ts", "value")

Batches = Iterator[pa.RecordBatch]

_HISTORY_STAT_COLUMNS = ("baseline", "spread", "previous_value")

# A window aggregates its sliding frame anew for every row. Beyond this many rows, a vectorised scan is used instead.
_SHORT_FRAME = 4

# Doubles span this many powers of two, so a weight below 2 ** -2098 turns even the largest of them into zero.
_DOUBLE_EXPONENT_RANGE = 2098

# Series are hashed into this many slots, which bounds a broadcast table of one time per slot.
_SERIES_SLOTS = 2**21


def filter_valid_samples(metric_samples: DataFrame, *columns: str) -> DataFrame:
    """The samples with a time, a series and a finite value. Redelivered copies are still among them."""
    return metric_samples.filter(
        all_not_null("ts", *SERIES_KEYS) & is_finite("value")
    ).select(*POINT_COLUMNS, *columns)


def group_into_series(metric_samples: DataFrame) -> Groups:
    """The points grouped into series, ready for ordered work with a single shuffle."""
    return Groups.of(filter_valid_samples(metric_samples), SERIES_KEYS).distinct(
        SERIES_ORDER
    )


def _with_window_history(
    rows: DataFrame, window: WindowSpec, lookback: int
) -> DataFrame:
    before = window.rowsBetween(-lookback, -1)
    return rows.withColumns(
        {
            "history": F.least(F.row_number().over(window) - 1, F.lit(lookback)),
            "baseline": F.avg("value").over(before),
            "spread": F.stddev_samp("value").over(before),
            "previous_value": F.lag("value").over(window),
        }
    )


def _apply_series_scan(
    series: Groups,
    lookback: int,
    reach: int,
    scan: Callable[[Batches], Batches],
    figures: tuple[str, ...],
) -> DataFrame:
    """Add ``history`` and the ``figures`` of a ``scan`` that looks at most ``reach`` points back.

    The scan gets one series or block after another, each in order and beginning at a ``history`` of 0.
    """

    def step(
        rows: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]
    ) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn(
            "history", F.least(place - 1, F.lit(lookback))
        ).sortWithinPartitions(*keys, *order)
        return rows.mapInArrow(
            scan,
            StructType(
                [*rows.schema, *(StructField(name, DoubleType()) for name in figures)]
            ),
        )

    def block_step(blocks: DataFrame) -> DataFrame:
        return step(blocks, (*SERIES_KEYS, "_block"), ("_place",))

    return series.map(
        lambda rows: step(rows, SERIES_KEYS, SERIES_ORDER),
        lambda rows: apply_in_blocks(
            rows, SERIES_KEYS, SERIES_ORDER, reach, block_step, series.oversize_rows
        ),
    ).rows()


def _append_batch_column(
    batch: pa.RecordBatch, name: str, values: np.ndarray, unknown: np.ndarray
) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(values, mask=unknown)], [*batch.schema.names, name]
    )


def _scan_history(batches: Batches, lookback: int) -> Batches:
    """Welford's update, oldest point first, for all rows of a batch at once. Equal values give a spread of just 0."""
    values = np.zeros(lookback)
    for batch in batches:
        history = batch["history"].to_numpy().astype(np.float64)
        size = batch.num_rows
        values = np.concatenate([values[-lookback:], batch["value"].to_numpy()])
        total, mean, squares = np.zeros((3, size))
        with np.errstate(all="ignore"):
            for start in range(lookback):
                seen = history - (lookback - start - 1)
                value = np.where(seen > 0, values[start : start + size], 0.0)
                distance = value - mean
                shift = distance / np.maximum(seen, 1)
                total += value
                mean += shift
                squares += distance * (distance - shift)
            batch = _append_batch_column(
                batch, "baseline", total / history, history < 1
            )
            batch = _append_batch_column(
                batch, "spread", np.sqrt(squares / (history - 1)), history < 2
            )
        yield _append_batch_column(
            batch, "previous_value", values[lookback - 1 : -1], history < 1
        )


def with_history(series: Groups, lookback: int) -> DataFrame:
    """Describe the up to ``lookback`` points before each point.

    Adds their count (``history``), mean (``baseline``), sample deviation (``spread``) and the ``previous_value``.
    """
    if lookback <= _SHORT_FRAME:
        return series.looking_back(
            SERIES_ORDER,
            lookback,
            lambda rows, window: _with_window_history(rows, window, lookback),
        ).rows()
    return _apply_series_scan(
        series,
        lookback,
        lookback,
        lambda batches: _scan_history(batches, lookback),
        _HISTORY_STAT_COLUMNS,
    )


def _scan_ewma(batches: Batches, alpha: float) -> Batches:
    level, decay = 0.0, 1 - alpha
    for batch in batches:
        is_first = batch["history"].to_numpy() == 0
        expected = []
        for value, restarts in zip(
            batch["value"].to_numpy().tolist(), is_first.tolist()
        ):
            expected.append(level)
            level = value if restarts else alpha * value + decay * level
        yield _append_batch_column(batch, "expected", np.array(expected), is_first)


def with_moving_average(series: Groups, alpha: float, lookback: int) -> DataFrame:
    """:func:`with_history`, plus ``expected``: the exponentially weighted average of all earlier points.

    Both come from one scan. A block of an oversize series reaches back until the remaining weight underflows, so
    nothing is lost at double precision.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    reach = max(lookback, math.ceil(_DOUBLE_EXPONENT_RANGE / -math.log2(1 - alpha)) + 1)

    def scan(batches: Batches) -> Batches:
        return _scan_ewma(_scan_history(batches, lookback), alpha)

    return _apply_series_scan(
        series, lookback, reach, scan, (*_HISTORY_STAT_COLUMNS, "expected")
    )


def bucket_means(
    metric_samples: DataFrame, step: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Count (``points``) and mean (``value``) per series and clock-aligned bucket.

    However dense a series is, it has at most one row per ``step`` afterwards, so it fits a window or a task.
    """
    points = (
        Groups.of(filter_valid_samples(metric_samples), SERIES_KEYS).distinct().rows()
    )
    buckets = points.groupBy(
        *SERIES_KEYS, bucket_start("ts", step).alias("bucket_start")
    )
    return buckets.agg(F.count("*").alias("points"), F.avg("value").alias("value"))


def resample(metric_samples: DataFrame, step: timedelta = FIVE_MINUTES) -> DataFrame:
    """:func:`bucket_means` without gaps: an empty bucket has no points and repeats the last value."""
    next_filled = F.lead("bucket_start").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("bucket_start")
    )
    until = F.coalesce(shift_timestamp(next_filled, -step), "bucket_start")
    covered = F.sequence(
        "bucket_start", "_until", F.expr(f"INTERVAL {to_interval_string(step)}")
    )
    return (
        bucket_means(metric_samples, step)
        .withColumn("_until", until)
        .select(
            *SERIES_KEYS,
            "points",
            "value",
            F.posexplode(covered).alias("_steps", "bucket_start"),
        )
        .selectExpr(
            *SERIES_KEYS, "bucket_start", "IF(_steps = 0, points, 0) AS points", "value"
        )
    )


def is_hot(newest: Column, keep: timedelta = DAY) -> Column:
    return F.col("ts") > shift_timestamp(newest, -keep)


def get_recent_points(
    metric_samples: DataFrame, count: int, keep: timedelta = DAY
) -> DataFrame:
    """The last ``count`` points of each series that are less than ``keep`` older than the newest point of all."""
    newest = filter_valid_samples(metric_samples).agg(F.max("ts")).scalar()
    recent = (
        filter_valid_samples(metric_samples).filter(is_hot(newest, keep)).distinct()
    )
    return top_n_per_group(
        recent, SERIES_KEYS, [F.desc(name) for name in SERIES_ORDER], count, "recency"
    )


def get_last_n_points(points: DataFrame, count: int) -> DataFrame:
    """The last ``count`` distinct points of each series, however old they are.

    Points in different minutes are no copies of each other. So once a series' later hours have ``count`` occupied
    minutes, its earlier hours need not be shuffled. Series that share a slot go by the one that reaches back furthest.
    """
    minute = F.expr(
        f"shiftleft(1L, int(pmod(unix_micros(ts) div {to_micros(MINUTE)}, 60)))"
    )
    later = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(F.desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot = F.pmod(F.hash(*SERIES_KEYS), F.lit(_SERIES_SLOTS))
    needed = (
        points.groupBy(*SERIES_KEYS, bucket_start("ts", HOUR).alias("_hour"))
        .agg(F.bit_count(F.bit_or(minute)).alias("_minutes"))
        .withColumn("_later", F.sum("_minutes").over(later))
        .filter(F.zeroifnull("_later") < count)
        .groupBy(slot.alias("_slot"))
        .agg(F.min("_hour").alias("_since"))
    )
    near = (
        points.withColumn("_slot", slot)
        .join(F.broadcast(needed), "_slot")
        .filter("ts >= _since")
    )
    # Shuffling first spares each reading task a hash table of all its rows, of which only few are copies.
    near = near.select(*points.columns).repartition(*SERIES_ORDER).distinct()
    return top_n_per_group(
        near, SERIES_KEYS, [F.desc(name) for name in SERIES_ORDER], count, "_rank"
    ).drop("_rank")


def chart_series(
    metric_samples: DataFrame, tickets: DataFrame, step: timedelta
) -> DataFrame:
    """Bucket means with the mean of the same bucket a day earlier, and whether an incident touched the bucket."""
    by_time = Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_micros("bucket_start"))
    a_day_earlier = F.first("value").over(
        by_time.rangeBetween(-to_micros(DAY), -to_micros(DAY))
    )
    buckets = (
        bucket_means(metric_samples, step)
        .drop("points")
        .withColumn("previous_day_value", a_day_earlier)
    )
    occupied = (
        filter_valid_samples(metric_samples)
        .select("service", bucket_start("ts", step).alias("bucket_start"))
        .distinct()
    )
    last_instant = shift_timestamp("bucket_start", step - timedelta(microseconds=1))
    marks = flag_overlap(
        occupied, tickets, ["service"], "bucket_start", last_instant, "in_incident"
    )
    return buckets.join(marks, ["service", "bucket_start"]).select(
        *buckets.columns, "in_incident"
    )
