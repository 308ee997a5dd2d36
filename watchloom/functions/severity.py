"""Classify anomaly severities, log levels and HTTP status codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchloom.functions.columns import column, lookup
from watchloom.functions.numbers import is_finite

# Both are ordered from most to least severe.
SEVERITIES = ("critical", "high", "medium", "low")
LOG_LEVELS = ("CRITICAL", "ERROR", "WARN", "INFO")

# Minimum relative deviation for each severity. Smaller deviations are classified as low.
SEVERITY_BANDS = {"critical": 2.0, "high": 1.0, "medium": 0.5}


def relative_deviation(value: Column | str, baseline: Column | str) -> Column:
    """Return ``|value - baseline| / |baseline|``, or 0 where that is undefined."""
    deviation = F.try_divide(F.abs(column(value) - column(baseline)), F.abs(baseline))
    return F.coalesce(F.when(is_finite(value, baseline), deviation), F.lit(0.0))


def classify_severity(deviation: Column | str) -> Column:
    cases = (
        F.when(column(deviation) >= threshold, name)
        for name, threshold in SEVERITY_BANDS.items()
    )
    return F.coalesce(*cases, F.lit("low"))


def severity_order(severity: Column | str) -> Column:
    """Return a sort key that puts critical first and unknown severities last."""
    return lookup(
        severity, {name: rank for rank, name in enumerate(SEVERITIES)}, len(SEVERITIES)
    )


def normalize_log_level(level: Column | str = "level") -> Column:
    return F.upper(F.trim(level))


def is_error_level(level: Column | str = "level") -> Column:
    return normalize_log_level(level).isin("ERROR", "CRITICAL")


def is_server_error(status: Column | str = "status") -> Column:
    return column(status) >= 500


def is_denied(status: Column | str = "status") -> Column:
    return column(status).isin(401, 403)
