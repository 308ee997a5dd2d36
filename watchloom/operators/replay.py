"""Backtest versions of a metric's rule against historical samples and actual incidents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import union_all
from watchloom.functions.times import seconds_between
from watchloom.operators import feedback, rules
from watchloom.operators.groups import MergeableAggregate
from watchloom.operators.series import filter_valid_samples
from watchloom.operators.temporal import end_micros_or_max, flag_overlap, totals_as_of
from watchloom.session import materialize
from watchloom.settings import Rule

OUTCOME_COLUMNS = (
    "normal_points",
    "incidents",
    "hits",
    "false_hits",
    "caught",
    "seconds_to_detect",
)


def _reverse_time(ts_col: str) -> Column:
    """Negate a timestamp so that an as-of lookup searches forward in time."""
    return F.timestamp_micros(-F.unix_micros(ts_col))


def _compute_detection_delays(
    tickets: DataFrame, hits: DataFrame, versions: list[str | None]
) -> DataFrame:
    """Return ``(service, version, delay)`` for each ticket and version with a hit in the ticket's interval.

    ``delay`` is the number of seconds from the ticket's start to the first hit.
    """
    reversed_hits = hits.withColumns({"at": F.col("ts"), "ts": _reverse_time("ts")})
    first_hit_aggs = {
        f"_first_{index}": MergeableAggregate(
            "min", F.when(F.col("version").eqNullSafe(version), F.col("at"))
        )
        for index, version in enumerate(versions)
    }
    first_hit_by_version = F.inline(
        F.arrays_zip(F.lit(versions), F.array(*first_hit_aggs))
    ).alias("version", "at")
    return (
        totals_as_of(
            tickets,
            reversed_hits,
            ["service"],
            _reverse_time("started_at"),
            **first_hit_aggs,
        )
        .select("*", first_hit_by_version)
        .filter(F.unix_micros("at") <= end_micros_or_max("ended_at"))
        .select(
            "service", "version", seconds_between("started_at", "at").alias("delay")
        )
    )


def count_outcomes(
    versions: Mapping[str, Rule],
    metric_samples: DataFrame,
    tickets: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Compute :data:`OUTCOME_COLUMNS` per ``version`` and service, without joining tickets to the samples they span.

    False alarm tickets are excluded. ``normal_points`` and ``false_hits`` count samples and hits outside every ticket.
    ``incidents`` counts tickets that contain a sample, and ``caught`` counts those that contain a hit.
    ``seconds_to_detect`` sums the delays from each ticket's start to its first hit.
    """
    metrics = {rule.conditions.get("metric") for rule in versions.values()}
    if len(metrics) > 1 or None in metrics:
        raise ValueError(
            "Only versions of a rule on one and the same metric can be compared"
        )
    samples = metric_samples.filter(F.col("metric_name") == metrics.pop())
    incidents = feedback.exclude_false_alarms(tickets, reviews).select(
        "incident_id", "service", "started_at", "ended_at"
    )
    hits = (
        rules.apply_rules(samples, None, [rule]).select(
            "service", "ts", F.lit(version).alias("version")
        )
        for version, rule in versions.items()
    )
    # Count the samples as hits of an extra null version that matches every sample.
    events = union_all(
        [filter_valid_samples(samples).distinct().select("service", "ts"), *hits]
    )
    events = materialize(
        flag_overlap(materialize(events), incidents, ["service"], "ts", "ts", "covered")
    )
    delays = _compute_detection_delays(incidents, events, [None, *versions])
    counts = materialize(
        union_all([events, delays])
        .groupBy("version", "service")
        .agg(
            F.count("covered").alias("hits"),
            F.count_if(~F.col("covered")).alias("false_hits"),
            F.count("delay").alias("caught"),
            F.sum("delay").alias("seconds_to_detect"),
        )
    )
    return (
        counts.filter("version IS NULL")
        .selectExpr("service", "false_hits AS normal_points", "caught AS incidents")
        .withColumn("version", F.explode(F.lit(list(versions))))
        .join(counts, ["version", "service"], "left")
        .fillna(0)
    )


def compute_evaluation_metrics(counts: DataFrame, *keys: str) -> DataFrame:
    """Compute the metrics used to compare rule versions from :data:`OUTCOME_COLUMNS` or their sums."""
    return counts.selectExpr(
        *keys,
        "hits",
        "false_hits",
        "try_divide(false_hits, normal_points) AS false_positive_rate",
        "incidents",
        "caught",
        "try_divide(seconds_to_detect, caught) AS mttd_seconds",
    )
