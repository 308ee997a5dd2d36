"""Point anomaly detectors. Each returns a struct of ``flagged``, ``score`` and ``reason``.

Most are expressions over the columns of :func:`watchloom.operators.series.with_history`, so any number of them
share one shuffle and one sort. Insufficient history or a zero divisor gives a null score and no flag.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import is_true, lookup
from watchloom.functions.numbers import COMPARISON_DECIMALS, exceeds
from watchloom.operators.groups import Groups, apply_in_blocks, map_whole_groups
from watchloom.operators.series import POINT_COLUMNS, SERIES_KEYS, SERIES_ORDER
from watchloom.settings import DetectionSettings


def build_detection_result(flagged: Column, score: Column, reason: Column) -> Column:
    return F.struct(
        is_true(flagged).alias("flagged"),
        score.alias("score"),
        F.when(flagged, reason).alias("reason"),
    )


def _require_min_history(score: Column, settings: DetectionSettings) -> Column:
    return F.when(F.col("history") >= settings.min_history, score)


def get_metric_limit(limits: Mapping[str, float]) -> Column:
    """Return the static limit for the point's metric, or null if none is configured."""
    return lookup("metric_name", limits).cast("double")


def over_limit(limit: Column) -> Column:
    """Flag values above ``limit``. The score is the value minus the limit."""
    reason = F.format_string(
        "%s of %.2f is above its limit of %.2f", "metric_name", "value", limit
    )
    return build_detection_result(
        F.col("value") > limit, F.col("value") - limit, reason
    )


def detect_zscore_outlier(expected_column: str, settings: DetectionSettings) -> Column:
    """Flag outliers by z-score: the signed distance from ``expected_column`` in historical standard deviations."""
    score = _require_min_history(
        F.expr(f"try_divide(value - {expected_column}, spread)"), settings
    )
    reason = F.format_string(
        "%.2f is %.1f deviations from the expected %.2f",
        "value",
        score,
        expected_column,
    )
    return build_detection_result(
        exceeds(F.abs(score), settings.deviations), score, reason
    )


def detect_spike(settings: DetectionSettings) -> Column:
    """Flag spikes. The score is the ratio of the value to the baseline, or null if the baseline is not positive."""
    score = _require_min_history(
        F.expr("try_divide(value, greatest(baseline, 0))"), settings
    )
    reason = F.format_string("%.2f is %.1f times the recent mean", "value", score)
    return build_detection_result(exceeds(score, settings.spike_factor), score, reason)


def detect_sudden_rise(settings: DetectionSettings) -> Column:
    """Flag sudden increases. The score is the relative change from the previous point."""
    score = F.expr("try_divide(value - previous_value, abs(previous_value))")
    reason = F.format_string(
        "rose from %.2f to %.2f in one step", "previous_value", "value"
    )
    return build_detection_result(exceeds(score, settings.max_rise), score, reason)


def get_flagged_points(
    df: DataFrame, detector: Column, *columns: str, score: str
) -> DataFrame:
    """Return the points flagged by ``detector``, with ``columns`` and the score in a column named by ``score``."""
    return df.filter(detector["flagged"]).select(
        *POINT_COLUMNS, *columns, detector["score"].alias(score)
    )


def with_tukey_fences(series: Groups, iqr_multiplier: float) -> Groups:
    """Add Tukey's ``lower_fence`` and ``upper_fence``, computed from the exact quartiles of each series."""
    margin = (F.col("_q3") - F.col("_q1")) * iqr_multiplier
    fences = {
        "lower_fence": F.col("_q1") - margin,
        "upper_fence": F.col("_q3") + margin,
    }
    with_quartiles = series.with_quantiles("value", _q1=0.25, _q3=0.75)
    return with_quartiles.map(lambda df: df.withColumns(fences).drop("_q1", "_q3"))


def detect_iqr_outlier(tolerance: float = 1e-9) -> Column:
    """Flag values outside the bounds from :func:`with_tukey_fences`. The score is the distance beyond them."""
    score = F.expr("greatest(lower_fence - value, value - upper_fence)")
    reason = F.format_string(
        "%.2f is outside the usual range from %.2f to %.2f",
        "value",
        "lower_fence",
        "upper_fence",
    )
    return build_detection_result(score > tolerance, score, reason)


@dataclass(frozen=True)
class SeriesDetector:
    """A user-defined anomaly detector.

    Only ``judge`` is required. It receives one series as a sorted pandas DataFrame of ``event_id``, ``ts`` and
    ``value``, and returns a DataFrame of ``score``, ``flagged`` and ``reason`` with one row per point. Two optional
    fields allow a series that is too large for one task to be distributed: ``judge_oversize`` implements the same
    logic with Spark operators, and ``lookback`` declares the maximum number of preceding points a result depends on.
    """

    judge: Callable[[pd.DataFrame], pd.DataFrame]
    judge_oversize: Callable[[Groups], DataFrame] | None = None
    lookback: int | None = None


def apply_detector(series: Groups, detector: SeriesDetector) -> DataFrame:
    """Add ``score``, ``flagged`` and ``reason`` to every point, as if ``detector`` had run on each complete series."""
    result_columns = ["score", "flagged", "reason"]
    score_series = detector.judge

    def score_groups(df: DataFrame, *extra_keys: str) -> DataFrame:
        keys = [*SERIES_KEYS, *extra_keys]

        def score_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
            sorted_chunk = chunk.sort_values([*keys, *SERIES_ORDER], ignore_index=True)
            grouped = sorted_chunk.groupby(keys, sort=False)
            results = pd.concat(
                [score_series(points.reset_index(drop=True)) for _, points in grouped]
            )
            return sorted_chunk.assign(
                **{name: results[name].to_numpy() for name in result_columns}
            )

        schema = f"{df.schema.toDDL()}, score DOUBLE, flagged BOOLEAN, reason STRING"
        return map_whole_groups(df, keys, score_chunk, schema)

    def score_oversize_groups(df: DataFrame) -> DataFrame:
        if detector.judge_oversize is not None:
            return detector.judge_oversize(
                replace(series, ordinary=df.limit(0))
            ).select(*df.columns, *result_columns)
        if detector.lookback is not None:
            return apply_in_blocks(
                df,
                SERIES_KEYS,
                SERIES_ORDER,
                detector.lookback,
                lambda blocks: score_groups(blocks, "_block"),
            )
        return score_groups(df)

    return series.map(score_groups, score_oversize_groups).rows()


def median_deviation_detector(threshold: float = 3.5) -> SeriesDetector:
    """Build a detector that uses the modified z-score of Iglewicz and Hoaglin.

    It scales by the median absolute deviation (MAD), which, unlike the standard deviation, is robust to outliers.
    """
    scale = 0.6745
    reason = f"modified z-score above {threshold}"

    def score_series(series: pd.DataFrame) -> pd.DataFrame:
        values = series["value"].to_numpy()
        abs_deviation = np.abs(values - np.median(values))
        score = scale * abs_deviation / (np.median(abs_deviation) or np.nan)
        flagged = score.round(COMPARISON_DECIMALS) > threshold
        return pd.DataFrame(
            {
                "score": score,
                "flagged": flagged,
                "reason": np.where(flagged, reason, ""),
            }
        )

    def score_oversize_groups(series: Groups) -> DataFrame:
        return (
            series.with_quantiles("value", median=0.5)
            .map(lambda df: df.withColumn("distance", F.expr("abs(value - median)")))
            .with_quantiles("distance", usual_distance=0.5)
            .rows()
            .withColumn(
                "score", F.try_divide(scale * F.col("distance"), "usual_distance")
            )
            .withColumn("flagged", is_true(exceeds("score", threshold)))
            .withColumn("reason", F.when(F.col("flagged"), reason).otherwise(""))
        )

    return SeriesDetector(score_series, score_oversize_groups)
