"""Temporal joins and aggregates that avoid a per-key cross product of probes and events.

A *probe* is a row that looks up the events around its own timestamp, such as an incident matched against deploys.
Events have their timestamp in ``ts``. All bounds are inclusive, and null keys never match.

Only :func:`band_join` and :func:`interval_join` return all matching pairs, and their cost scales with the output size.
The others are linear in the number of probes plus events, however many events a probe covers.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import is_true, all_not_null, union_all
from watchloom.functions.times import (
    DAY,
    ZERO_DURATION,
    QUARTER_HOUR,
    floor_to,
    to_micros,
)
from watchloom.operators.groups import Groups, MergeableAggregate
from watchloom.operators.joins import join_skewed, with_key_in

# Sentinel end time, in microseconds, for an open-ended interval.
OPEN_END_MICROS = 2**63 - 1


class TimeBand(NamedTuple):
    """The time range ``[at - before, at + after]``, where ``at`` names the probe's timestamp column.

    Time is divided into buckets as wide as the band, so a band always covers the end of one bucket followed by the
    start of the next.
    """

    at: str
    before: timedelta
    after: timedelta = ZERO_DURATION

    @property
    def width(self) -> int:
        return to_micros(self.before + self.after) + 1

    @property
    def start(self) -> Column:
        return F.unix_micros(self.at) - to_micros(self.before)

    @property
    def end(self) -> Column:
        return F.unix_micros(self.at) + to_micros(self.after)

    @property
    def buckets(self) -> tuple[Column, Column]:
        first = floor_to(self.start, self.width)
        return first, first + self.width

    def bucket_of(self, ts: Column | str) -> Column:
        return floor_to(F.unix_micros(ts), self.width)

    def holds(self, ts: Column | str) -> Column:
        return F.unix_micros(ts).between(self.start, self.end)

    def spread(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into two rows, one for each ``_bucket`` that its band can overlap."""
        return probes.withColumn("_bucket", F.explode(F.array(*self.buckets)))


def end_micros_or_max(end: Column | str) -> Column:
    return F.coalesce(F.unix_micros(end), F.lit(OPEN_END_MICROS))


def band_join(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], band: TimeBand
) -> DataFrame:
    """Join each probe to the events with the same key that fall within its band."""
    bucketed = events.withColumn("_bucket", band.bucket_of("ts"))
    return (
        band.spread(probes)
        .join(bucketed, [*keys, "_bucket"])
        .filter(band.holds("ts"))
        .drop("_bucket")
    )


def prefilter_events_by_band(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], band: TimeBand
) -> DataFrame:
    """Keep the events in buckets that overlap any probe's band. This is a cheap prefilter when there are few probes."""
    bucketed = events.withColumn("_bucket", band.bucket_of("ts"))
    return with_key_in(bucketed, band.spread(probes), *keys, "_bucket").drop("_bucket")


def interval_join(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    step: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Join each interval to the events of its key from ``started_at`` through ``ended_at`` (null means open-ended).

    An interval is exploded into buckets of length ``step``, which must divide a day evenly, but only for days on which
    its key has events. Open-ended intervals and outlier dates therefore add no overhead.
    """
    day_micros = to_micros(DAY)
    width = to_micros(step)
    start = F.unix_micros("started_at")
    end = end_micros_or_max("ended_at")
    event_time = F.unix_micros("ts")
    event_days = events.groupBy(*keys).agg(
        F.collect_set(floor_to(event_time, day_micros)).alias("_days")
    )
    clipped_start = F.greatest(start, "_day")
    clipped_end = F.least(end, F.col("_day") + (day_micros - 1))
    exploded = (
        join_skewed(intervals, event_days, keys)
        .withColumn("_day", F.explode("_days"))
        .filter(clipped_start <= clipped_end)
        .withColumn(
            "_bucket",
            F.explode(
                F.sequence(
                    floor_to(clipped_start, width),
                    clipped_end,
                    F.lit(width).cast("long"),
                )
            ),
        )
        .drop("_days", "_day")
    )
    bucketed = events.withColumn("_bucket", floor_to(event_time, width))
    return (
        exploded.join(bucketed, [*keys, "_bucket"])
        .filter(event_time.between(start, end))
        .drop("_bucket")
    )


def band_join_representatives(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    band: TimeBand,
    category_columns: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`band_join`, but return only one to four events for each category present in a probe's band.

    The result is exact for existence checks and distinct categories. A band that contains any event of a bucket
    also contains the bucket's first or last event, so each bucket is reduced to these two before the join.
    """
    payload_columns = [
        name for name in events.columns if name not in (*keys, *category_columns, "ts")
    ]
    event = F.struct("ts", *payload_columns)
    boundary_events = (
        events.filter(all_not_null("ts", *keys))
        .groupBy(*keys, *category_columns, band.bucket_of("ts"))
        .agg(F.array_distinct(F.array(F.min(event), F.max(event))).alias("_extremes"))
        .select(*keys, *category_columns, F.inline("_extremes"))
    )
    return band_join(probes, boundary_events, keys, band)


def totals_in_band(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    band: TimeBand,
    **totals: MergeableAggregate
) -> DataFrame:
    """Add to each probe the aggregates of its key's events within its band, or null if there are none.

    Each bucket is scanned once forwards and once backwards, and a probe merges one running aggregate from each scan.
    """
    anchors = (
        probes.filter(all_not_null(band.at, *keys)).select(*keys, band.at).distinct()
    )
    first_bucket, second_bucket = band.buckets

    def scan_key(bucket: Column, direction: int, at: Column) -> Column:
        return F.struct(
            bucket.alias("_bucket"),
            F.lit(direction).alias("_direction"),
            (at * direction).alias("_stop"),
        )

    band_bounds = F.array(
        scan_key(first_bucket, -1, band.start), scan_key(second_bucket, 1, band.end)
    )
    probe_rows = anchors.select(
        *keys, F.col(band.at).alias("_anchor"), F.inline(band_bounds)
    )
    event_scan_keys = F.array(
        *(
            scan_key(band.bucket_of("ts"), direction, F.unix_micros("ts"))
            for direction in (-1, 1)
        )
    )
    totals_by_ts = (
        events.filter(all_not_null("ts", *keys))
        .groupBy(*keys, "ts")
        .agg(*(agg.of(agg.value).alias(name) for name, agg in totals.items()))
        .select(*keys, *totals, F.inline(event_scan_keys))
    )
    raw_keys = [
        events.filter(all_not_null("ts", *keys)).select(
            *keys, F.inline(event_scan_keys)
        ),
        probes.filter(all_not_null(*keys)).select(*keys, F.inline(band_bounds)),
    ]
    band_totals = (
        Groups.of(
            union_all([totals_by_ts, probe_rows]),
            [*keys, "_bucket", "_direction"],
            counted=union_all(raw_keys),
        )
        .running(
            ["_stop", "_anchor"],
            **{
                name: MergeableAggregate(agg.function, name)
                for name, agg in totals.items()
            },
        )
        .rows()
        .filter(all_not_null("_anchor"))
        .groupBy(*keys, F.col("_anchor").alias(band.at))
        .agg(*(agg.of(name).alias(name) for name, agg in totals.items()))
    )
    return join_skewed(probes, band_totals, [*keys, band.at], "left")


def totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: Column | str,
    strict: bool = False,
    **totals: MergeableAggregate
) -> DataFrame:
    """Add to each probe the aggregates of its key's events up to and including ``at``, or before it if ``strict``.

    Using the ``max`` of a struct whose first field is the event timestamp makes this an as-of join.
    """
    probe_rows = probes.select(
        *keys,
        (F.unix_micros(at) - int(strict)).alias("_at"),
        # Non-null so a probe sorts after events with the same timestamp; hashed so a skewed timestamp can be split.
        F.xxhash64(*probes.columns).alias("_turn"),
        F.struct(*probes.columns).alias("_probe"),
    )
    totals_by_ts = (
        events.filter(all_not_null("ts", *keys))
        .groupBy(*keys, F.unix_micros("ts").alias("_at"))
        .agg(*(agg.of(agg.value).alias(name) for name, agg in totals.items()))
    )
    raw_keys = (
        events.filter(all_not_null(*keys)).select(*keys).union(probes.select(*keys))
    )
    return (
        Groups.of(union_all([totals_by_ts, probe_rows]), keys, counted=raw_keys)
        .running(
            ["_at", "_turn"],
            **{
                name: MergeableAggregate(agg.function, name)
                for name, agg in totals.items()
            },
        )
        .rows()
        .filter(all_not_null("_turn"))
        .select("_probe.*", *totals)
    )


def flag_overlap(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column | str,
    end: Column | str,
    name: str,
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether any interval with the probe's key overlaps ``[start, end]``."""
    start_events = intervals.select(*keys, F.col("started_at").alias("ts"), "ended_at")
    with_max_end = totals_as_of(
        probes,
        start_events,
        keys,
        end,
        _reach=MergeableAggregate("max", end_micros_or_max("ended_at")),
    )
    return with_max_end.withColumn(
        name, is_true(F.col("_reach") >= F.unix_micros(start))
    ).drop("_reach")
