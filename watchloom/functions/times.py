"""Timestamp, duration and time bucket functions with microsecond precision."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchloom.functions.columns import column

ZERO_DURATION = timedelta(0)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

DAY_PARTS = ("year", "month", "day")
HOUR_PARTS = (*DAY_PARTS, "hour")

_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_COMMON_PATTERN = rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_OFFSET}?\z"
# Also accepts omitted separators, a decimal comma, and hour or minute precision.
_ISO_GENERAL_PATTERN = rf"\A(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](?<part>\d+))?)?)?({_OFFSET}?)\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    return column(ts) + F.expr(f"INTERVAL {to_interval_string(duration)}")


def floor_to(value: Column, step: int) -> Column:
    return value - F.pmod(value, F.lit(step))


def bucket_start(ts: Column | str, bucket_size: timedelta) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned bucket of length ``bucket_size``."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), to_micros(bucket_size)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / 1e6


def arrived_late(allowed_lateness: timedelta) -> Column:
    """Return true where ``received_at`` is more than ``allowed_lateness`` after ``ts``."""
    return micros_between("ts", "received_at") > to_micros(allowed_lateness)


def calendar_parts(
    ts: Column | str, parts: tuple[str, ...] = DAY_PARTS
) -> dict[str, Column]:
    """Build partition columns such as ``year``, ``month`` and ``day`` for use with ``withColumns``."""
    return {part: F.date_part(F.lit(part), ts) for part in parts}


def parse_iso(text: Column, timezone: str = "UTC") -> Column:
    """Parse an ISO 8601 calendar date and time, or return null if invalid. Values with no offset use ``timezone``."""
    normalized = F.regexp_replace(
        F.regexp_replace(text, _ISO_GENERAL_PATTERN, "$1-$2-$3T$4:$5:$6.${part}0$8"),
        ":(?=[:.])",
        ":00",
    )
    parsed_ts = (
        F.when(text.rlike(_ISO_COMMON_PATTERN), text)
        .when(text.rlike(_ISO_GENERAL_PATTERN), normalized)
        .try_cast("timestamp")
    )
    if timezone != "UTC":
        parsed_ts = F.when(text.rlike(rf"T.*{_OFFSET}\z"), parsed_ts).otherwise(
            F.to_utc_timestamp(parsed_ts, timezone)
        )
    return parsed_ts
