"""Process operator feedback: summarize ticket reviews, derive ground truth labels and tune detection settings."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchloom.functions.columns import any_of, is_true, all_not_null, union_all
from watchloom.functions.hashing import uniform_draw, assign_weighted_class
from watchloom.functions.numbers import is_finite
from watchloom.functions.severity import SEVERITIES, severity_order
from watchloom.operators import voting
from watchloom.operators.groups import Groups, MergeableAggregate, first_row_per_group
from watchloom.operators.series import SERIES_KEYS, filter_valid_samples
from watchloom.operators.temporal import (
    TimeBand,
    flag_overlap,
    interval_join,
    prefilter_events_by_band,
    totals_as_of,
    totals_in_band,
)
from watchloom.session import materialize
from watchloom.settings import VotingSettings

SPLITS = {"train": 0.8, "validation": 0.1, "test": 0.1}
EXPERIMENT_ARMS = {"canary": 0.1, "stable": 0.9}

# Fraction of traces that get injected anomalies in a backtest, and the injected value range for each metric.
INJECTED_FRACTION = 0.07
ANOMALOUS_RANGES = {"cpu": (80, 100), "memory": (85, 100), "latency": (300, 900)}


def get_latest_reviews(feedback: DataFrame, *columns: str) -> DataFrame:
    """Return ``incident_id`` and ``columns`` from each incident's latest review."""
    latest = first_row_per_group(
        feedback, ["incident_id"], [F.desc("submitted_at"), F.desc("feedback_id")]
    )
    return latest.select("incident_id", *columns)


def with_latest_review(df: DataFrame, feedback: DataFrame, *columns: str) -> DataFrame:
    return df.join(get_latest_reviews(feedback, *columns), "incident_id", "left")


def get_mode_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``(key, value, share)`` for each key's most frequent non-null value, breaking ties by lowest value."""
    counts = df.filter(all_not_null(value)).groupBy(key, value).count()
    mode = F.min(F.struct(-F.col("count"), value))[value]
    return counts.groupBy(key).agg(
        mode.alias(value), (F.max("count") / F.sum("count")).alias("share")
    )


def summarize_reviews(tickets: DataFrame, feedback: DataFrame) -> DataFrame:
    review_columns = (
        "feedback_id",
        "is_false_positive",
        "root_cause_correct",
        "remediation_effective",
        "reason",
    )
    tickets_with_reviews = with_latest_review(
        tickets, feedback, *review_columns
    ).fillna({"incident_type": "unknown"})
    top_false_reasons = get_mode_by_key(
        tickets_with_reviews.filter("is_false_positive"), "incident_type", "reason"
    )
    summary = tickets_with_reviews.groupBy("incident_type").agg(
        F.count("*").alias("incidents"),
        F.count("feedback_id").alias("reviewed"),
        F.expr("count_if(NOT is_false_positive) AS true_alarms"),
        F.expr("count_if(is_false_positive) AS false_alarms"),
        F.expr("avg(int(root_cause_correct)) AS root_cause_accuracy"),
        F.expr("avg(int(remediation_effective)) AS remedy_success"),
    )
    return summary.join(
        top_false_reasons.selectExpr("incident_type", "reason AS top_false_reason"),
        "incident_type",
        "left",
    )


def adjust_severities(tickets: DataFrame, feedback: DataFrame) -> DataFrame:
    """Shift a ticket's severity one level if most other reviewed tickets of its service and type shifted that way.

    Uses each other ticket's latest review as of this ticket's detection time (exclusive). To do so, reviews are
    converted to deltas on the running counts, which each ticket reads with a point-in-time lookup.
    """
    group_keys = ["service", "incident_type"]
    adjustments_by_counter = {
        "reviews": ["none", "up", "down"],
        "ups": ["up"],
        "downs": ["down"],
    }

    def with_count_deltas(df: DataFrame, window: WindowSpec) -> DataFrame:
        flags = {
            name: is_true(F.col("adjustment").isin(values)).cast("int")
            for name, values in adjustments_by_counter.items()
        }
        return df.withColumns(
            {
                name: flag - F.lag(flag, 1, 0).over(window)
                for name, flag in flags.items()
            }
        )

    probes = tickets.select("incident_id", "severity", *group_keys, "detected_at")
    reviews = feedback.selectExpr(
        "incident_id",
        "feedback_id",
        "submitted_at AS ts",
        "severity_adjustment adjustment",
    )
    deltas = (
        Groups.of(reviews, ["incident_id"])
        .distinct()
        .looking_back(["ts", "feedback_id"], 1, with_count_deltas)
        .rows()
    )
    deltas = materialize(
        deltas.join(probes.filter(all_not_null(*group_keys)), "incident_id")
    )
    aggregates = {
        name: MergeableAggregate("sum", name) for name in adjustments_by_counter
    }
    group_counts = totals_as_of(
        probes, deltas, group_keys, "detected_at", strict=True, **aggregates
    )
    negated_own_deltas = deltas.filter("ts < detected_at").withColumns(
        {name: -F.col(name) for name in adjustments_by_counter}
    )
    severity_index = severity_order("severity") + F.expr(
        "int(2 * downs > reviews) - int(2 * ups > reviews)"
    )
    adjusted_severity = F.when(
        F.col("severity").isin(*SEVERITIES),
        F.get(F.lit(list(SEVERITIES)), severity_index),
    )
    return (
        union_all([group_counts, negated_own_deltas])
        .groupBy("incident_id", "detected_at", "severity")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in adjustments_by_counter)
        )
        .withColumn("adjusted_severity", F.coalesce(adjusted_severity, "severity"))
    )


def exclude_false_alarms(tickets: DataFrame, feedback: DataFrame) -> DataFrame:
    """Drop tickets whose latest review marks them as a false positive. Unreviewed tickets are kept."""
    return with_latest_review(tickets, feedback, "is_false_positive").filter(
        "is_false_positive IS NOT TRUE"
    )


def with_ground_truth(
    predictions: DataFrame, tickets: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Add ``anomalous``: whether ``ts`` falls within a ticket for the same service, excluding false alarms."""
    return flag_overlap(
        predictions,
        exclude_false_alarms(tickets, feedback),
        ["service"],
        "ts",
        "ts",
        "anomalous",
    )


def confusion_counts(
    prediction_column: str = "flagged",
    label_column: str = "anomalous",
    weight: str = "1",
) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates over two boolean columns, weighting rows by ``weight``."""
    conditions = {
        "tp": f"{prediction_column} AND {label_column}",
        "fp": f"{prediction_column} AND NOT {label_column}",
        "fn": f"NOT {prediction_column} AND {label_column}",
        "tn": f"NOT {prediction_column} AND NOT {label_column}",
    }
    return [
        F.expr(f"coalesce(sum({weight}) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in conditions.items()
    ]


def classification_rates() -> dict[str, Column]:
    """Return the rates derived from :func:`confusion_counts`. A rate is null if its denominator is zero."""
    return {
        "precision": F.expr("try_divide(tp, tp + fp)"),
        "true_positive_rate": F.expr("try_divide(tp, tp + fn)"),
        "false_positive_rate": F.expr("try_divide(fp, fp + tn)"),
    }


def f1_score() -> Column:
    return F.expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)")


def compute_daily_quality(
    signals: DataFrame, tickets: DataFrame, feedback: DataFrame
) -> DataFrame:
    predictions = signals.filter(all_not_null("service", "ts", "flagged"))
    predictions = predictions.select(
        "signal_id", "service", "ts", "detector", "flagged"
    )
    by_day = with_ground_truth(predictions.distinct(), tickets, feedback).groupBy(
        "detector", F.to_date("ts").alias("day")
    )
    return by_day.agg(*confusion_counts()).withColumns(classification_rates())


def compare_detectors(
    signals: DataFrame,
    tickets: DataFrame,
    feedback: DataFrame,
    current: str,
    canary: str,
) -> DataFrame:
    """Compare confusion counts on checks both detectors evaluated. Promote the canary if no count regresses."""
    detectors = {"old": current, "new": canary}
    flags = (
        F.bool_or(F.when(F.col("detector") == name, F.col("flagged"))).alias(variant)
        for variant, name in detectors.items()
    )
    checks = signals.filter(
        all_not_null(*voting.CHECK) & F.col("detector").isin(current, canary)
    ).groupBy(*voting.CHECK)
    shared_checks = with_ground_truth(
        checks.agg(*flags).filter(all_not_null(*detectors)), tickets, feedback
    )
    counts = (
        F.struct(F.lit(name).alias("detector"), *confusion_counts(variant)).alias(
            f"{variant}_counts"
        )
        for variant, name in detectors.items()
    )
    no_regression = "checks > 0 AND new_counts.fp <= old_counts.fp AND new_counts.tp >= old_counts.tp"
    return shared_checks.agg(F.count("*").alias("checks"), *counts).selectExpr(
        "inline(array(old_counts, new_counts))",
        f"IF({no_regression}, 'promote', 'rollback') AS decision",
    )


def rank_vote_weights(
    signals: DataFrame,
    tickets: DataFrame,
    feedback: DataFrame,
    settings: VotingSettings,
    step: int = 5,
) -> DataFrame:
    """Grid search three positive weights summing to 100, ranked by F1 and then by distance from the current weights.

    The data is pre-aggregated to the 16 combinations of votes and label, so the grid adds negligible cost. These
    are collected into a single row, which preserves the full grid even when the input is empty.
    """
    pattern_counts = (
        with_ground_truth(voting.ballots(signals), tickets, feedback)
        .groupBy(*voting.FAMILIES, "anomalous")
        .count()
    )
    weights = {family: F.col(f"{family}_weight") for family in voting.FAMILIES}
    distance = sum(
        F.abs(weights[family] - current_weight)
        for family, current_weight in settings.weights.items()
    )
    rank_window = Window.orderBy(
        F.desc("f1"), distance, F.desc("ml_weight"), F.desc("statistical_weight")
    )
    return (
        pattern_counts.agg(
            F.collect_list(F.struct(*pattern_counts.columns)).alias("patterns")
        )
        .select(F.inline_outer("patterns"))
        .withColumn(
            "ml_weight", F.expr(f"explode(sequence({step}, {100 - 2 * step}, {step}))")
        )
        .withColumn(
            "statistical_weight",
            F.expr(f"explode(sequence({step}, {100 - step} - ml_weight, {step}))"),
        )
        .withColumn("rule_weight", F.expr("100 - ml_weight - statistical_weight"))
        .withColumn("flagged", voting.is_confirmed(settings, weights))
        .groupBy("ml_weight", "statistical_weight", "rule_weight")
        .agg(*confusion_counts(weight="count"))
        .drop("tn")
        .withColumn("f1", f1_score())
        .withColumn("rank", F.row_number().over(rank_window))
    )


def tune_static_limits(
    apm_samples: DataFrame,
    metrics: Sequence[str],
    thresholds: Sequence[int],
    max_fpr: float = 0.05,
) -> DataFrame:
    """Select the lowest threshold with a false positive rate below ``max_fpr`` for each service and metric."""
    labelled = apm_samples.filter(all_not_null("service", "is_anomaly")).select(
        "sample_id", "service", "is_anomaly", *metrics
    )
    metric_values = labelled.distinct().unpivot(
        ["service", "is_anomaly"], list(metrics), "metric_name", "value"
    )
    trials = (
        F.expr(
            f"struct({threshold} AS threshold,"
            f" avg(int(value > {threshold})) FILTER (WHERE NOT is_anomaly) AS false_positive_rate,"
            f" avg(int(value > {threshold})) FILTER (WHERE is_anomaly) AS true_positive_rate)"
        )
        for threshold in sorted(thresholds)
    )
    passing_trials = F.filter(
        "trials", lambda trial: trial["false_positive_rate"] < max_fpr
    )
    return (
        metric_values.filter(is_finite("value"))
        .groupBy(*SERIES_KEYS)
        .agg(F.array(*trials).alias("trials"))
        .withColumn(
            "chosen", F.coalesce(F.get(passing_trials, 0), F.element_at("trials", -1))
        )
        .select(*SERIES_KEYS, "chosen.*")
        .filter(all_not_null("false_positive_rate"))
    )


def label_anomalies(
    anomalies: DataFrame,
    tickets: DataFrame,
    feedback: DataFrame,
    metric_samples: DataFrame,
    lookback: timedelta,
) -> DataFrame:
    """Label each anomaly within a reviewed ticket as ``TP`` or ``FP`` and add lookback features from its series."""
    reviewed_tickets = with_latest_review(
        tickets, feedback, "is_false_positive"
    ).filter(all_not_null("is_false_positive"))
    labelled = materialize(
        interval_join(
            reviewed_tickets, anomalies.select(*voting.CHECK, "votes"), ["service"]
        ).selectExpr(
            "incident_id",
            "metric_name",
            "ts",
            "service",
            "IF(is_false_positive, 'FP', 'TP') AS label",
            "votes",
        )
    )
    lookback_band = TimeBand("ts", lookback)
    samples = materialize(
        prefilter_events_by_band(
            labelled, filter_valid_samples(metric_samples), SERIES_KEYS, lookback_band
        ).distinct()
    )
    features = {
        "points": MergeableAggregate("sum", F.lit(1)),
        "total": MergeableAggregate("sum", "value"),
        "max_value": MergeableAggregate("max", "value"),
    }
    return totals_in_band(
        labelled, samples, SERIES_KEYS, lookback_band, **features
    ).selectExpr(
        *labelled.columns,
        "coalesce(points, 0) AS points",
        "total / points AS mean_value",
        "max_value",
    )


def assign_classes(
    df: DataFrame, key: Column, **class_weights: Mapping[str, float]
) -> DataFrame:
    """Add one weighted class column per keyword. Assignment is deterministic per ``key``, regardless of other rows."""
    return df.withColumns(
        {
            name: assign_weighted_class(uniform_draw(key, name), weights)
            for name, weights in class_weights.items()
        }
    )


def inject_anomalies(
    apm_samples: DataFrame, fraction: float = INJECTED_FRACTION
) -> DataFrame:
    """Inject anomalous metric values into all samples of a ``fraction`` of traces and flag them as ``injected``."""

    def draw_anomalous_value(metric: str, low: float, high: float) -> Column:
        return F.round(low + (high - low) * uniform_draw("sample_id", metric), 2)

    samples_with_flag = apm_samples.withColumn(
        "injected", uniform_draw("trace_id", "inject") < fraction
    )
    return samples_with_flag.withColumns(
        {
            metric: F.when(
                F.col("injected"), draw_anomalous_value(metric, *bounds)
            ).otherwise(F.col(metric))
            for metric, bounds in ANOMALOUS_RANGES.items()
        }
    )


def exceeds_static_limit(limits: Mapping[str, float]) -> Column:
    """Return a predicate matching APM samples with any finite metric value above its static limit."""
    return is_true(
        any_of(
            is_finite(metric) & (F.col(metric) > limit)
            for metric, limit in limits.items()
        )
    )
