"""Delivery status of queued alerts, derived from the senders' attempt log: retries, dead letters and queue health."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchloom.functions.columns import union_all
from watchloom.functions.times import FIVE_MINUTES, bucket_start, seconds_between
from watchloom.operators.groups import top_n_per_group
from watchloom.operators.joins import join_skewed
from watchloom.settings import DeliverySettings

_KEY = ["idempotency_key"]
_COUNTS = ("queued", "attempts", "failures", "delivered", "dead_letters", "on_time")


def _distinct_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.select(*_KEY, "attempt_id", "attempted_at", "outcome").distinct()


def decide_delivery_actions(
    entries: DataFrame, attempts: DataFrame, settings: DeliverySettings
) -> DataFrame:
    """Add each entry's ``decision`` as of the latest entry or attempt: done, dead_letter, send, retry or wait."""
    now = (
        entries.select("queued_at")
        .union(attempts.select("attempted_at"))
        .agg(F.max("queued_at"))
        .scalar()
    )
    by_entry = _distinct_attempts(attempts).groupBy(*_KEY)
    attempt_stats = by_entry.agg(
        F.count("*").alias("attempts"),
        F.max(F.struct("attempted_at", "attempt_id", "outcome")).alias("last"),
        *(
            F.expr(f"bool_or(outcome = '{outcome}') AS was_{outcome}")
            for outcome in ("delivered", "rejected")
        ),
    )
    attempt_count = F.col("attempts")
    backoff_micros = F.round(
        settings.backoff_seconds
        * 1e6
        * F.pow(2.0, F.least(attempt_count, F.lit(settings.max_attempts)) - 1)
    )
    next_attempt_at = F.coalesce(
        F.timestamp_micros(
            F.unix_micros("last.attempted_at") + backoff_micros.cast("long")
        ),
        "queued_at",
    )
    dead_letter_reason = F.when(F.col("was_rejected"), "rejected").when(
        attempt_count >= settings.max_attempts, "exhausted"
    )
    decision = (
        F.when(F.col("was_delivered"), "done")
        .when(dead_letter_reason.isNotNull(), "dead_letter")
        .when(attempt_count == 0, "send")
        .when(next_attempt_at <= now, "retry")
        .otherwise("wait")
    )
    return (
        entries.distinct()
        .join(attempt_stats, _KEY, "left")
        .fillna({"attempts": 0})
        .withColumn("decision", decision)
        .select(
            *entries.columns,
            "attempts",
            F.col("last.outcome").alias("last_outcome"),
            "decision",
            F.when(
                ~F.col("decision").isin("done", "dead_letter"), next_attempt_at
            ).alias("next_attempt_at"),
            F.when(F.col("decision") == "dead_letter", dead_letter_reason).alias(
                "dead_reason"
            ),
        )
    )


def compute_queue_health(
    entries: DataFrame,
    attempts: DataFrame,
    settings: DeliverySettings,
    step: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Compute queue event counts, the resulting ``backlog`` and an ``alarm`` flag per channel and ``step``.

    An entry is dequeued when it is delivered, rejected or out of attempts. Attempt timestamps are clamped to be no
    earlier than the entry's ``queued_at``.
    """
    entries = entries.select(*_KEY, "channel", "queued_at").distinct()
    attempts = _distinct_attempts(attempts)
    is_delivered = F.col("outcome").eqNullSafe("delivered")
    attempt_ts = F.greatest("attempted_at", "queued_at")
    terminal_attempts = (
        top_n_per_group(
            attempts, _KEY, ["attempted_at", "attempt_id"], settings.max_attempts
        )
        .filter(
            F.col("outcome").isin("delivered", "rejected")
            | (F.col("rank") == settings.max_attempts)
        )
        .groupBy(*_KEY)
        .agg(F.min(F.struct("rank", "attempted_at", "outcome")).alias("first"))
        .select(*_KEY, "first.*")
    )
    is_on_time = is_delivered & (
        seconds_between("queued_at", attempt_ts) < settings.target_seconds
    )
    dequeue_columns = {
        "ts": attempt_ts,
        "delivered": is_delivered,
        "dead_letters": ~is_delivered,
        "on_time": is_on_time,
    }
    attempt_columns = {
        "ts": attempt_ts,
        "attempts": F.lit(True),
        "failures": ~is_delivered,
    }
    events = [
        entries.withColumns({"ts": F.col("queued_at"), "queued": F.lit(True)}),
        join_skewed(attempts, entries, _KEY).withColumns(attempt_columns),
        terminal_attempts.join(entries, _KEY).withColumns(dequeue_columns),
    ]
    cumulative_window = Window.partitionBy("channel").orderBy("bucket_start")
    return (
        union_all(events)
        .groupBy("channel", bucket_start("ts", step).alias("bucket_start"))
        .agg(*(F.count_if(name).alias(name) for name in _COUNTS))
        .withColumn(
            "backlog",
            F.sum(F.expr("queued - delivered - dead_letters")).over(cumulative_window),
        )
        .withColumn(
            "alarm",
            (F.col("dead_letters") > 0) | (F.col("backlog") > settings.max_backlog),
        )
    )
