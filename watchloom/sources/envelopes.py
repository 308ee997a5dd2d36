"""Parse broker messages and the JSON envelope that every producer wraps its telemetry in.

The functions accept batch or streaming DataFrames from any source that provides ``payload`` and ``payload_encoding``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.functions.columns import evaluate_once, is_true
from watchloom.functions.records import (
    coerce_numeric,
    as_text,
    field,
    coalesce_fields,
    parse_json_object,
)
from watchloom.functions.severity import LOG_LEVELS
from watchloom.functions.times import parse_iso
from watchloom.session import configure, spread
from watchloom.sources.store import glob_paths

# Raw zone directory for each envelope type.
ZONES = {"log": "logs", "metric": "metrics", "apm": "apm"}

# These validation errors keep an envelope out of the raw zone; other errors only invalidate its measurement.
ENVELOPE_REJECT_REASONS = ("unreadable", "event_id", "service", "timestamp", "type")

_SEQUENCE_FIELD = "_sequence_no"


def decode_payloads(messages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with the payload, base64-decoded if needed, or null if decoding fails."""
    decoded = F.try_validate_utf8(
        F.try_to_binary("payload", F.lit("base64")).cast("string")
    )
    text = F.when(F.col("payload_encoding") == "base64", decoded).otherwise(
        F.col("payload")
    )
    return messages_df.withColumn("text", text)


def parse_envelopes(df: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Parse ``text`` into typed envelope fields (null if invalid) and list sorted validation errors in ``reasons``."""

    def get_text_field(*names: str) -> Column:
        return as_text(
            coalesce_fields("record", *names)
            if len(names) > 1
            else field("record", names[0])
        )

    fields = {
        "event_id": F.nullif(get_text_field("event_id"), F.lit("")),
        "service": F.nullif(get_text_field("service", "service_name"), F.lit("")),
        "timestamp": parse_iso(F.col("_time"), timezone),
        "type": get_text_field("type"),
        "level": get_text_field("level"),
        "metric_name": get_text_field("metric_name"),
        "value": coerce_numeric(field("record", "value")),
        "unit": get_text_field("unit"),
    }
    is_measurement = F.col("type").isin("metric", "apm")
    error_conditions = {
        "event_id": F.isnull("event_id"),
        "level": (F.col("type") == "log")
        & ~is_true(F.lower("level").isin([level.lower() for level in LOG_LEVELS])),
        "metric_name": is_measurement & F.isnull("metric_name"),
        "service": F.isnull("service"),
        "timestamp": F.isnull("timestamp"),
        "type": ~is_true(F.col("type").isin(*ZONES)),
        "value": is_measurement & F.isnull("value"),
    }
    errors = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in error_conditions.items())
        )
    )
    return (
        df.withColumn("record", evaluate_once(parse_json_object(F.col("text"))))
        .withColumn("_time", get_text_field("timestamp"))
        .select(
            "*",
            F.inline(
                F.array(
                    F.struct(*(value.alias(name) for name, value in fields.items()))
                )
            ),
        )
        .withColumn(
            "reasons",
            F.when(F.isnull("record"), F.lit(["unreadable"])).otherwise(errors),
        )
        .drop("_time")
    )


def check_messages(messages_df: DataFrame) -> DataFrame:
    """Decode and parse broker messages across all cores, even if the broker's partitions are few or skewed."""
    return parse_envelopes(decode_payloads(spread(messages_df, "sequence_no")))


def has_no_filing_errors() -> Column:
    return ~F.arrays_overlap("reasons", F.lit(list(ENVELOPE_REJECT_REASONS)))


def build_raw_json_line() -> Column:
    """Return the original envelope as a single JSON line with the broker's ``sequence_no`` added.

    Line breaks are replaced with tabs, which JSON allows and forbids in the same places.
    """
    sequence_prefix = F.format_string(f'{{"{_SEQUENCE_FIELD}":%d,', "sequence_no")
    return F.regexp_replace(
        F.translate("text", "\r\n", "\t\t"), F.lit(r"\A[ \t]*\{"), sequence_prefix
    )


def read_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the JSON Lines envelopes under ``folder``, including their stored ``sequence_no``."""
    lines_df = (
        configure(spark)
        .read.text(glob_paths(spark, folder), recursiveFileLookup=True)
        .toDF("text")
    )
    return parse_envelopes(lines_df).withColumn(
        "sequence_no", field("record", _SEQUENCE_FIELD).try_cast("long")
    )
